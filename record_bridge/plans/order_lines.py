"""The engine on another record model: order lines become documents of order, customer, part and supplier.

Four lookups run on every line. The customer's key isn't in the line: it comes
from the order that the first lookup found, so a line without an order has no
customer either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.model import EnvelopeModel, Slot, record_type
from record_bridge.operators.envelope import (
    conform_schema,
    error_texts,
    filter_errors,
    filter_successes,
    init_envelope,
    project_document,
)
from record_bridge.operators.joins import as_of_now
from record_bridge.operators.translators import Translator, lookup_translator, translator_chain
from record_bridge.plans.batch import Delivery, document_bodies
from record_bridge.plans.delivery import recording_url
from record_bridge.session import new_run_dir
from record_bridge.sinks.dead_letters import write_dead_letters
from record_bridge.sinks.http import deliver
from record_bridge.sources.tables import read_table

ORDER_LINE = EnvelopeModel(
    input_column="orderLine",
    input_schema=record_type("l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double"),
    slots=(
        Slot("order", record_type("o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double")),
        Slot("customer", record_type("c_custkey long, c_name string, c_mktsegment string")),
        Slot("part", record_type("p_partkey long, p_name string, p_brand string")),
        Slot("supplier", record_type("s_suppkey long, s_name string")),
    ),
)


def order_line_lookups(orders: DataFrame, customers: DataFrame, parts: DataFrame, suppliers: DataFrame, **join_options) -> list[Translator]:
    """The four lookups in the order in which they report errors; each error is the name of the empty slot."""

    def lookup(slot: str, table: DataFrame, field: str, key: str, from_slot: str | None = None) -> Translator:
        return lookup_translator(slot, table, record_field=field, dimension_key=key, slot=slot, from_slot=from_slot,
                                 model=ORDER_LINE, **join_options)

    return [
        lookup("order", orders, "l_orderkey", "o_orderkey"),
        lookup("customer", customers, "o_custkey", "c_custkey", from_slot="order"),
        lookup("part", parts, "l_partkey", "p_partkey"),
        lookup("supplier", suppliers, "l_suppkey", "s_suppkey"),
    ]


def flat_lines(env: DataFrame) -> DataFrame:
    """One row per envelope: its outcome, the line's keys, a field of each slot and the errors."""
    line = [F.col(f"orderLine.{c}") for c in ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")]
    found = [F.col(c) for c in ("order.o_orderstatus", "customer.c_name", "part.p_name", "supplier.s_name")]
    errors = error_texts(ORDER_LINE)
    return env.select(F.when(F.size(errors) == 0, "document").otherwise("dead_letter").alias("outcome"), *line, *found, errors.alias("errors"))


def translated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line translated: documents POSTed, dead letters stored, and all lines returned with their outcome."""
    lines = conform_schema(read_table(spark, folder, "lineitem"), ORDER_LINE.input_schema)
    lookups = order_line_lookups(*[read_table(spark, folder, t) for t in ("orders", "customer", "part", "supplier")])
    env = as_of_now(translator_chain(lookups)(init_envelope(lines, ORDER_LINE)))  # three readers share one copy
    write_dead_letters(filter_errors(env, ORDER_LINE), new_run_dir(spark, "order-dead-letters"), ORDER_LINE)
    delivery = Delivery(recording_url(spark, "order-posts"))
    deliver(document_bodies(project_document(filter_successes(env, ORDER_LINE), ORDER_LINE), ORDER_LINE), delivery.url, delivery.policy)
    return flat_lines(env)


TRANSLATED_ORDER_LINES_SQL = """
SELECT CASE WHEN len(errors) = 0 THEN 'document' ELSE 'dead_letter' END AS outcome, * FROM (
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, o_orderstatus, c_name, p_name, s_name,
         list_filter([CASE WHEN o_orderkey IS NULL THEN 'order' END, CASE WHEN c_custkey IS NULL THEN 'customer' END,
                      CASE WHEN p_partkey IS NULL THEN 'part' END, CASE WHEN s_suppkey IS NULL THEN 'supplier' END],
                     lambda e: e IS NOT NULL) AS errors
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN supplier ON l_suppkey = s_suppkey)"""
