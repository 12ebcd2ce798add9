"""Streaming jobs: the translation chain on a stream, with its two outputs.

The chain keeps no state and runs on each micro-batch, so hot keys are found
anew in every batch. Documents are POSTed; dead letters are written as JSON
files into a folder for the batch, which a replayed batch replaces, so every
failed envelope is stored exactly once. Each output is its own query with its
own checkpoint; a restart resumes each from its committed position, and if one
fails both are stopped and the failure is raised.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from record_bridge.model import ADMINISTRATIVE, EnvelopeModel
from record_bridge.operators.envelope import filter_errors, filter_successes, project_document
from record_bridge.operators.translators import Translator, translator_chain
from record_bridge.plans.batch import Delivery, document_bodies
from record_bridge.session import make_folder
from record_bridge.sinks.http import deliver
from record_bridge.streaming.arrivals import Arrivals, batch_folder

DEAD_LETTER_TRIGGER = "2 seconds"


@dataclass
class StreamGroup:
    """Queries that run together: when one fails, all are stopped and the failure is raised."""

    queries: dict[str, StreamingQuery]
    look: Callable[[], None] = field(default=lambda: None)

    def _raise_if_failed(self) -> None:
        for name, q in self.queries.items():
            exc = q.exception()
            if exc is not None:
                self.stop()
                raise RuntimeError(f"streaming output {name!r} failed; all outputs stopped") from exc

    def await_termination(self, timeout: float | None = None, poll: float = 2.0) -> bool:
        """Wait until every query has ended, looking for new input meanwhile; True if they did within ``timeout``."""
        deadline = None if timeout is None else time.monotonic() + timeout
        while True:
            self._raise_if_failed()
            if not any(q.isActive for q in self.queries.values()):
                return True
            if deadline is not None and time.monotonic() > deadline:
                return False
            time.sleep(poll)
            self.look()

    def process_available(self) -> None:
        """Block until every query has processed all data available now."""
        try:
            for q in self.queries.values():
                q.processAllAvailable()
        except Exception:
            self.stop()
            raise
        self._raise_if_failed()

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()


def run_to_end(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait until ``query`` ends; its failure is raised.

    With a ``timeout`` in seconds, a query still running then is stopped and
    :class:`TimeoutError` is raised: what it wrote so far is not its result.
    """
    try:
        ended = query.awaitTermination(timeout) if timeout is not None else query.awaitTermination() or True
    finally:
        if query.isActive:
            query.stop()
    if not ended:
        raise TimeoutError(f"stream {query.name or query.id} was stopped after {timeout} seconds, before its end")


def chained(envelopes: Arrivals, translators: Sequence[Translator]) -> Arrivals:
    """The chain applied to each batch, against the lookup tables as they are now."""
    for t in translators:
        if t.lookup is not None:
            t.lookup.keep_rows()
    return envelopes.map(translator_chain(translators))


def start_table_sink(
    rows: Arrivals, path: str, checkpoint: str, trigger: dict | None = None, file_format: str = "parquet", name: str | None = None
) -> StreamingQuery:
    """Append each batch to the files under ``path``, exactly once; read them with ``recursiveFileLookup``."""
    make_folder(rows.stream.sparkSession, path)

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").option("ignoreNullFields", "true").format(file_format).save(batch_folder(path, batch, number))

    return rows.start(write, checkpoint, trigger, name)


def start_dead_letter_sink(
    envelopes: Arrivals,
    path: str,
    checkpoint: str,
    trigger: str = DEAD_LETTER_TRIGGER,
    model: EnvelopeModel = ADMINISTRATIVE,
    name: str | None = None,
) -> StreamingQuery:
    """Append the failed ones of chained envelopes to JSON-lines files on a processing-time trigger, exactly once."""
    failed = envelopes.map(lambda env: filter_errors(env, model).select(*model.envelope_columns))
    return start_table_sink(failed, path, checkpoint, {"processingTime": trigger}, "json", name)


def start_document_sink(
    envelopes: Arrivals,
    delivery: Delivery,
    checkpoint: str,
    model: EnvelopeModel = ADMINISTRATIVE,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """POST the document of every error-free envelope, at least once (a replayed batch posts again)."""

    def send(env: DataFrame, number: int) -> None:
        bodies = document_bodies(project_document(filter_successes(env, model), model), model)
        deliver(bodies, delivery.url, delivery.policy, delivery.transport_factory, delivery.partitions)

    return envelopes.start(send, checkpoint, trigger, name)


def start_stream_translation(
    envelopes: Arrivals,
    translators: Sequence[Translator],
    *,
    dead_letter_path: str,
    dead_letter_checkpoint: str,
    documents_checkpoint: str,
    delivery: Delivery,
    dead_letter_trigger: str = DEAD_LETTER_TRIGGER,
    model: EnvelopeModel = ADMINISTRATIVE,
) -> StreamGroup:
    """Start both outputs of the streaming translation and return them as one group."""
    translated = chained(envelopes, translators)
    dead = start_dead_letter_sink(translated, dead_letter_path, dead_letter_checkpoint, dead_letter_trigger, model)
    try:
        docs = start_document_sink(translated, delivery, documents_checkpoint, model)
    except Exception:
        dead.stop()
        raise
    return StreamGroup({"dead_letters": dead, "documents": docs}, envelopes.look)


def start_refreshing_translation(
    envelopes: Arrivals,
    load_translators: Callable[[], Sequence[Translator]],
    *,
    dead_letter_path: str,
    delivery: Delivery,
    checkpoint: str,
    model: EnvelopeModel = ADMINISTRATIVE,
) -> StreamingQuery:
    """Translate each micro-batch with lookups loaded afresh for that batch.

    Lookup rows added while the stream runs are used from the next batch on.
    Both outputs are written from the batch: dead letters into its own folder,
    which a replay replaces, and documents POSTed.
    """
    make_folder(envelopes.stream.sparkSession, dead_letter_path)

    def run(batch: DataFrame, number: int) -> None:
        env = translator_chain(list(load_translators()))(batch).persist()
        try:
            failed = filter_errors(env, model).select(*model.envelope_columns)
            failed.write.mode("overwrite").option("ignoreNullFields", "true").json(batch_folder(dead_letter_path, batch, number))
            docs = project_document(filter_successes(env, model), model)
            deliver(document_bodies(docs, model), delivery.url, delivery.policy, delivery.transport_factory, delivery.partitions)
        finally:
            env.unpersist()

    return envelopes.start(run, checkpoint)


def start_running_counts(counts: Arrivals, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep totals current: each batch's counts are stored under its number, and :func:`running_totals` adds them up."""
    return start_table_sink(counts.map(lambda batch: batch.coalesce(1)), path, checkpoint, trigger)


def running_totals(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Totals over all batches that :func:`start_running_counts` stored, by ``keys``."""
    parts = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in schema.names if c not in keys])
