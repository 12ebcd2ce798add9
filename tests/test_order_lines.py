"""Lookups whose key comes from an earlier lookup, and lookups for some rows only, on the order-line model."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, sf_dir
from record_bridge.operators import init_envelope, translator_chain
from record_bridge.operators.envelope import conform_schema
from record_bridge.operators.joins import BroadcastLimit, SaltPolicy
from record_bridge.plans import order_lines
from record_bridge.plans.order_lines import ORDER_LINE, flat_lines, order_line_lookups


def envelopes(spark, lines):
    rows = spark.createDataFrame(lines, "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long")
    full = rows.withColumn("l_quantity", F.lit(1.0)).withColumn("l_extendedprice", F.lit(2.0))
    return init_envelope(conform_schema(full, ORDER_LINE.input_schema), ORDER_LINE)


def tables(spark, orders, customers=((10, "Ann"), (11, "Bo"))):
    return (
        spark.createDataFrame(orders, "o_orderkey long, o_custkey long").withColumns({"o_orderstatus": F.lit("O"), "o_totalprice": F.lit(1.0)}),
        spark.createDataFrame(customers, "c_custkey long, c_name string").withColumn("c_mktsegment", F.lit("m")),
        spark.createDataFrame([(5, "bolt", "b")], "p_partkey long, p_name string, p_brand string"),
        spark.createDataFrame([(7, "Acme")], "s_suppkey long, s_name string"),
    )


def test_a_customer_is_found_through_the_order(spark):
    # made-up lines: complete, order unknown, order without customer, customer unknown, null keys
    lines = [(1, 1, 5, 7), (9, 1, 5, 7), (2, 1, 5, 7), (3, 1, 5, 8), (None, 1, None, None)]
    chain = translator_chain(order_line_lookups(*tables(spark, [(1, 10), (2, None), (3, 99)])))
    got = {r.l_orderkey: (r.outcome, r.o_orderstatus, r.c_name, r.p_name, r.s_name, r.errors) for r in flat_lines(chain(envelopes(spark, lines))).collect()}
    assert got == {
        1: ("document", "O", "Ann", "bolt", "Acme", []),
        9: ("dead_letter", None, None, "bolt", "Acme", ["order", "customer"]),
        2: ("dead_letter", "O", None, "bolt", "Acme", ["customer"]),
        3: ("dead_letter", "O", None, "bolt", None, ["customer", "supplier"]),
        None: ("dead_letter", None, None, None, None, ["order", "customer", "part", "supplier"]),
    }


def test_hot_keys_of_a_filled_slot_are_spread(spark):
    # made-up orders: half of them belong to one customer, so no key of the line itself is hot
    orders = [(k, 10 if k % 2 else 1000 + k) for k in range(2000)]
    customers = [(10, "Ann"), *[(1000 + k, f"c{k}") for k in range(0, 2000, 2)]]
    env = envelopes(spark, [(k, 1, 5, 7) for k in range(2000)])
    policy = SaltPolicy(sample_fraction=0.5, min_share=0.1, buckets=8)
    lookups = order_line_lookups(*tables(spark, orders, customers), limit=BroadcastLimit(max_rows=0), salt=policy)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # its skew handling would hide the salting's effect
    try:
        found = translator_chain(lookups[:2])(env)
        tasks = found.where("customer.c_custkey = 10").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(t["count"] for t in tasks) == 1000 and len(tasks) > 2
    assert max(t["count"] for t in tasks) < 600
    assert found.where("customer is null").count() == 0


def test_a_lookup_for_some_rows_leaves_the_others_alone(spark):
    orders, *others = order_line_lookups(*tables(spark, [(1, 10)]))
    env = envelopes(spark, [(1, 1, 5, 7), (1, 2, 5, 7), (9, 1, 5, 7), (9, 2, 5, 7)])
    first = F.col("orderLine.l_linenumber") == 1
    got = {(r.orderLine.l_orderkey, r.orderLine.l_linenumber): (r.order is not None, len(r.translationErrors))
           for r in orders.only_where(first)(env).collect()}
    assert got == {(1, 1): (True, 0), (1, 2): (False, 0), (9, 1): (False, 1), (9, 2): (False, 0)}
    plan = orders.only_where(first)(env)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_lines_match_reference(spark, folder):
    got = order_lines.translated_order_lines(spark, sf_dir(folder))
    assert_same_rows(got, order_lines.TRANSLATED_ORDER_LINES_SQL, sf_dir(folder))


def test_documents_are_nested_and_dead_letters_keep_their_input(spark, tmp_path, monkeypatch):
    names = iter(["copy", "dead", "posts"])
    monkeypatch.setattr(order_lines, "new_run_dir", lambda s, n: f"{tmp_path}/{next(names)}-{n}")
    monkeypatch.setattr(order_lines, "recording_url", lambda s, n: f"file://{tmp_path}/posts")
    got = order_lines.translated_order_lines(spark, sf_dir("odd"))
    outcomes = {r.outcome: r["count"] for r in got.groupBy("outcome").count().collect()}
    posts = spark.read.json(f"{tmp_path}/posts")
    letters = spark.read.json(f"{tmp_path}/copy-order-dead-letters")
    assert (posts.count(), letters.count()) == (outcomes["document"], outcomes["dead_letter"])
    assert list(json.loads(posts.first().body)) == ["order", "customer", "part", "supplier"]
    assert {"orderLine", "translationErrors"} <= set(letters.columns)
