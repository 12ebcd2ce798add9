"""What a new delivery of the lookup tables changes: documents to send again, dead letters to rescue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.functions.json import json_body
from record_bridge.model import ADMINISTRATIVE, BRANCH, INSURANCE, EnvelopeModel
from record_bridge.operators.envelope import error_texts, filter_successes, project_document
from record_bridge.operators.translators import Translator, branch_decoder, insurance_resolver, translator_chain
from record_bridge.plans.batch import Delivery, translate_and_deliver
from record_bridge.plans.delivery import recording_url
from record_bridge.plans.sql import int32
from record_bridge.plans.translation import envelopes, lookups
from record_bridge.session import new_run_dir
from record_bridge.sinks.dead_letters import read_dead_letters
from record_bridge.sinks.http import deliver
from record_bridge.sources.csv import conform_branches, conform_insurers
from record_bridge.sources.tables import read_table

FIELDS = [*BRANCH.fieldNames(), *INSURANCE.fieldNames()]


def next_lookups(spark: SparkSession, folder: str) -> list[Translator]:
    """The insurer and branch lookups against the following delivery of both tables."""
    return [insurance_resolver(conform_insurers(read_table(spark, folder, "insurers_next"))),
            branch_decoder(conform_branches(read_table(spark, folder, "branches_next")))]


def document_changes(env: DataFrame, old: Sequence[Translator], new: Sequence[Translator]) -> DataFrame:
    """Documents whose number of copies differs between two chains: their fields, ``before`` and ``after``.

    Empty text counts as null. Both sides are counted before they meet, so a
    document with very many copies is one row for each task.
    """
    sides = []
    for chain, before, after in ((old, 1, 0), (new, 0, 1)):
        documents = project_document(filter_successes(translator_chain(chain)(env)))
        flat = documents.select("branch.*", "insurance.*")
        text = {f.name for f in (*BRANCH, *INSURANCE) if f.dataType.simpleString() == "string"}
        flat = flat.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else c for c in FIELDS])
        sides.append(flat.withColumn("before", F.lit(before)).withColumn("after", F.lit(after)))
    counted = sides[0].unionByName(sides[1]).groupBy(*FIELDS).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return counted.where("before <> after")


def deliver_changes(changes: DataFrame, delivery: Delivery) -> dict:
    """POST the copies that the new chain has more than the old one."""
    branch, insurance = (F.struct(*schema.fieldNames()).alias(name) for name, schema in (("branch", BRANCH), ("insurance", INSURANCE)))
    missing = changes.where("after > before").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("after") - F.col("before"))))
    bodies = missing.select(branch, insurance).select(json_body("branch", "insurance").alias("body"))
    return deliver(bodies, delivery.url, delivery.policy, delivery.transport_factory, delivery.partitions)


def released_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's documents that the next lookup tables change; new and changed ones are delivered."""
    changes = document_changes(envelopes(spark, folder), lookups(spark, folder), next_lookups(spark, folder))
    path = new_run_dir(spark, "document-changes")
    changes.write.parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    deliver_changes(changes, Delivery(recording_url(spark, "posts")))
    return changes


def _documents_sql(insurers: str, branches: str) -> str:
    return f"""SELECT nullif(b.code, '') AS code, nullif(b.legalName, '') AS legalName, nullif(b.town, '') AS town,
       nullif(b.country, '') AS country, i.id, nullif(i.companyName, '') AS companyName
FROM legacy_records l JOIN (SELECT {int32('id')} AS id, companyName FROM {insurers}) i ON {int32('l.insuranceId')} = i.id
JOIN {branches} b ON l.branchCode = b.code"""


RELEASED_DOCUMENTS_SQL = f"""
SELECT code, legalName, town, country, id, companyName, CAST(sum(1 - v) AS BIGINT) AS before, CAST(sum(v) AS BIGINT) AS after
FROM (SELECT *, 0 AS v FROM ({_documents_sql('insurers', 'branches')}) UNION ALL
      SELECT *, 1 AS v FROM ({_documents_sql('insurers_next', 'branches_next')}))
GROUP BY ALL HAVING sum(1 - v) <> sum(v)"""


def replay_dead_letters(
    spark: SparkSession, paths: Sequence[str], translators: Sequence[Translator], *, dead_letter_path: str, delivery: Delivery,
    model: EnvelopeModel = ADMINISTRATIVE, compression: str = "none",
) -> dict:
    """Repeat the failed lookups of stored dead letters, deliver what succeeds and store the rest in a new folder.

    A slot that was filled keeps its stored values. The old errors are
    cleared, and a lookup that misses again appends its own.
    """
    stored = read_dead_letters(spark, list(paths), model).withColumn("failed", error_texts(model))
    again = [t.only_where(F.array_contains("failed", t.description)) for t in translators]
    cleared = stored.withColumn(model.errors_column, F.array().cast(model.errors_type))
    return translate_and_deliver(cleared, again, dead_letter_path=dead_letter_path, delivery=delivery, model=model, compression=compression)
