"""Batch jobs: translate, write dead letters, then deliver documents.

The chained envelopes feed two outputs, so they are computed once and both
outputs read them: by default from a table in the session's shared work
folder, deleted when the job ends, which cuts the lineage so that a lost executor
costs no recomputation of the scan and the joins; ``stage="persist"`` keeps
them in executor memory and disk instead. ``stage="recompute"`` stages
nothing: each output runs the scan and the lookups itself. That writes no
copy of the envelopes, which at large scale can cost more than a second
pass over the input when every lookup is broadcast; a lost executor then
recomputes its partitions from the input. The chain gives the same rows on
every pass, so both outputs see the same envelopes. Dead letters are written
first, into a folder that must not exist: a rerun on the same folder stops
before any document is sent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.functions.json import json_body
from record_bridge.model import ADMINISTRATIVE, LEGACY_RECORD, EnvelopeModel
from record_bridge.operators.envelope import (
    filter_errors,
    filter_successes,
    flatten_dead_letters,
    flatten_documents,
    init_envelope,
    project_document,
)
from record_bridge.operators.scored_log import decode_log, score_range_scan
from record_bridge.operators.translators import Translator, branch_decoder, insurance_resolver, translator_chain
from record_bridge.session import new_run_dir
from record_bridge.sinks.dead_letters import read_dead_letters, write_dead_letters
from record_bridge.sinks.http import DeliveryPolicy, deliver, read_recorded_posts
from record_bridge.sources.csv import load_branches_csv, load_insurers_csv, load_legacy_csv


@dataclass(frozen=True)
class Delivery:
    """Where and how documents are delivered."""

    url: str
    policy: DeliveryPolicy = field(default_factory=DeliveryPolicy)
    transport_factory: Callable | None = None
    partitions: int | None = None


def document_bodies(documents: DataFrame, model: EnvelopeModel = ADMINISTRATIVE) -> DataFrame:
    return documents.select(json_body(*[s.name for s in model.slots]).alias("body"))


def translate_and_deliver(
    envelopes: DataFrame,
    translators: Sequence[Translator],
    *,
    dead_letter_path: str,
    delivery: Delivery,
    model: EnvelopeModel = ADMINISTRATIVE,
    stage: str = "checkpoint",
    compression: str = "none",
) -> dict:
    """Run the chain, write the dead letters with the given ``compression``, then POST every document."""
    if stage not in ("checkpoint", "persist", "recompute"):
        raise ValueError("stage must be 'checkpoint', 'persist' or 'recompute'")
    spark = envelopes.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(dead_letter_path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(f"the dead-letter folder {dead_letter_path} already exists")
    chained = translator_chain(translators)(envelopes)
    staged = None
    if stage == "checkpoint":
        staged = new_run_dir(spark, "envelopes")
        chained.write.parquet(staged)
        chained = spark.read.schema(chained.schema).parquet(staged)
    elif stage == "persist":
        chained = chained.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_dead_letters(filter_errors(chained, model), dead_letter_path, model, compression)
        documents = project_document(filter_successes(chained, model), model)
        stats = deliver(
            document_bodies(documents, model),
            delivery.url,
            delivery.policy,
            delivery.transport_factory,
            delivery.partitions,
        )
    finally:
        if staged:
            written = spark._jvm.org.apache.hadoop.fs.Path(staged)
            written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)
        else:
            chained.unpersist()
    return {"dead_letter_path": dead_letter_path, **stats}


def batch_translation_job(
    spark: SparkSession,
    *,
    extract_path: str,
    insurers_path: str,
    branches_path: str,
    dead_letter_path: str,
    delivery: Delivery,
    join_strategy: str = "auto",
    stage: str = "checkpoint",
    multi_line: bool = True,
    compression: str = "none",
) -> dict:
    """CSV extracts in; insurer then branch lookup; dead letters to JSON, documents over HTTP.

    Extract and lookups are read as text by header and conformed, so codes
    keep their leading zeros. ``multi_line=False`` reads large extract files in
    many tasks; quoted values then can't span lines.
    """
    records = load_legacy_csv(spark, extract_path, multi_line=multi_line)
    chain = [
        insurance_resolver(load_insurers_csv(spark, insurers_path), strategy=join_strategy),
        branch_decoder(load_branches_csv(spark, branches_path), strategy=join_strategy),
    ]
    return translate_and_deliver(
        init_envelope(records), chain, dead_letter_path=dead_letter_path, delivery=delivery, stage=stage, compression=compression
    )


def log_translation_job(
    log: DataFrame,
    insurers: DataFrame,
    branches: DataFrame,
    *,
    dead_letter_path: str,
    delivery: Delivery,
    key_pattern: str | None = None,
    start: float | None = None,
    end: float | None = None,
    join_strategy: str = "auto",
    stage: str = "checkpoint",
) -> dict:
    """Backfill or replay: translate scored-log messages in one batch, same chain and outputs.

    With ``key_pattern``, ``start`` and ``end`` only the members of matching
    keys with scores in the closed range are translated (a replay after a
    lookup fix).
    """
    if key_pattern is not None:
        log = score_range_scan(log, key_pattern, start, end)
    records = decode_log(log, LEGACY_RECORD, keep=())
    chain = [insurance_resolver(insurers, strategy=join_strategy), branch_decoder(branches, strategy=join_strategy)]
    return translate_and_deliver(
        init_envelope(records), chain, dead_letter_path=dead_letter_path, delivery=delivery, stage=stage
    )


def read_outputs(spark: SparkSession, dead_letter_path: str, posts_url: str, model: EnvelopeModel = ADMINISTRATIVE) -> DataFrame:
    """Both outputs of a run read back as flat rows tagged ``document`` or ``dead_letter``."""
    posted = read_recorded_posts(spark, posts_url)
    documents = posted.select(F.from_json("body", model.document_schema).alias("d")).select("d.*")
    return flatten_documents(documents, model).unionByName(flatten_dead_letters(read_dead_letters(spark, dead_letter_path, model), model))
