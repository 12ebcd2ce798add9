"""Operators on a scored log: members of scored sorted sets as a table.

The log has one row per member: ``key`` (the sorted-set key), ``member`` (a
message, normally JSON), ``score`` (its position, epoch milliseconds) and
``addedAt`` (when the producer wrote it). A stream reads the log in score
order; these operators answer the same questions over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from record_bridge.functions.json import decode_messages, is_blank, with_items, with_records
from record_bridge.functions.text import key_matches
from record_bridge.functions.time import epoch_micros, utc_instant
from record_bridge.model import LEGACY_RECORD


def score_range_scan(log: DataFrame, pattern: str, start: float, end: float) -> DataFrame:
    """Members of keys matching the glob whose score lies in ``[start, end]``.

    The key test is a LIKE pattern and the range a pair of comparisons, so
    both reach the Parquet scan as pushed filters.
    """
    return log.where(key_matches("key", pattern) & (F.col("score") >= start) & (F.col("score") <= end)).select(
        "key", "member", "score"
    )


def high_water_mark(log: DataFrame, position: float) -> DataFrame:
    """One row: the highest score at or above ``position`` and how many members lie there."""
    return log.where(F.col("score") >= position).agg(
        F.max("score").alias("max_score"), F.count(F.lit(1)).alias("members")
    )


def high_water_mark_per_key(log: DataFrame, position: float) -> DataFrame:
    """Per key with a backlog: members at or above ``position`` and their highest score."""
    return (
        log.where(F.col("score") >= position)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("members"), F.max("score").alias("max_score"))
    )


def key_summary(log: DataFrame) -> DataFrame:
    """Per key: member count, score range and first and last write time."""
    added = utc_instant(F.col("addedAt"), log.schema["addedAt"].dataType)
    return log.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.min(added).alias("first_added"),
        F.max(added).alias("last_added"),
    )


def tied_scores(log: DataFrame) -> DataFrame:
    """Scores held by more than one member, over all keys."""
    return log.groupBy("score").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)


def late_arrivals(log: DataFrame, rows_per_range: int = 1_000_000, min_ranges: int = 64, max_ranges: int = 100_000) -> DataFrame:
    """Members written after a higher score was already in the log.

    ``prior_max`` is the largest score among members written strictly
    earlier, so it depends only on the write time. The members are first
    reduced to one row per distinct write time with its highest score (a
    partial aggregation, so a write time shared by a third of the log is one
    row). The write-time axis is cut at approximate quantiles into ranges of
    about ``rows_per_range`` members (their number grows with the log). The
    prior maximum of a write time is the larger of the running maximum inside
    its range (a window partitioned by range, over distinct times only) and
    the maximum of all earlier ranges (a prefix over one row per range,
    broadcast back). The members then meet their write time's prior maximum
    in an equi-join on range and write time.
    """
    from pyspark.ml.feature import Bucketizer

    added_type = log.schema["addedAt"].dataType
    micros = epoch_micros(F.col("addedAt"), added_type)
    rows = log.select(
        "key", "member", "score", utc_instant(F.col("addedAt"), added_type).alias("addedAt"), micros.cast("double").alias("__t")
    )
    n = max(min_ranges, min(max_ranges, -(-log.count() // rows_per_range)))
    cuts = sorted(set(rows.approxQuantile("__t", [i / n for i in range(1, n)], 0.25 / n)))
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]  # an empty log has no quantiles
    rows = Bucketizer(splits=splits, inputCol="__t", outputCol="__b", handleInvalid="keep").transform(rows)
    per_time = rows.groupBy("__b", "__t").agg(F.max("score").alias("__tm"))
    within = Window.partitionBy("__b").orderBy("__t").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("__in", F.max("__tm").over(within))
    per_range = per_time.groupBy("__b").agg(F.max("__tm").alias("__m"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select("__b", F.max("__m").over(earlier).alias("__before"))
    priors = per_time.join(F.broadcast(prefix), "__b").select(
        "__b", "__t", F.greatest(F.col("__in"), F.col("__before")).alias("prior_max")
    )
    joined = rows.join(priors.where(F.col("prior_max").isNotNull()), ["__b", "__t"])
    return joined.where(F.col("score") < F.col("prior_max")).select("key", "member", "score", "addedAt", "prior_max")


def late_arrivals_per_key(log: DataFrame, **ranges) -> DataFrame:
    """Per key with late members: how many, and the largest score gap to what was already in the log."""
    late = late_arrivals(log, **ranges)
    return late.groupBy("key").agg(
        F.count(F.lit(1)).alias("late_members"), F.max(F.col("prior_max") - F.col("score")).alias("max_gap")
    )


def skipped_members(log: DataFrame) -> DataFrame:
    """Members that a stream with half-open ranges, run every midnight (UTC), never reads.

    A run sees what was written before its midnight and reads the scores above
    the highest one that it saw before (the first run those from 0 on). What a
    member meets depends on its day alone, so one row per day is enough: the
    highest score written on all earlier days.
    """
    added = epoch_micros(F.col("addedAt"), log.schema["addedAt"].dataType)
    log = log.withColumn("__day", F.floor(added / F.lit(86_400_000_000)))
    days = log.where("score >= 0").groupBy("__day").agg(F.max("score").alias("__top"))
    days = days.unionByName(log.select("__day", F.lit(None).cast("double").alias("__top")).distinct()).groupBy("__day").agg(F.max("__top").alias("__top"))
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    committed = days.select("__day", F.max("__top").over(earlier).alias("__committed"))
    met = log.join(F.broadcast(committed), "__day")
    return met.where((F.col("score") < 0) | (F.col("score") <= F.col("__committed"))).drop("__day", "__committed")


# Names of JSON value types in a profile, by the beginning of the type that Spark finds.
_JSON_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def message_shapes(log: DataFrame) -> DataFrame:
    """Per key: which fields the messages' objects have, with which JSON types, and in how many objects.

    Objects are messages or elements of a message that is an array; text that
    isn't valid JSON counts nowhere. ``int`` is a number without fraction or
    exponent within 32 bits, ``number`` any other one.
    """
    explode = log.sparkSession.tvf.variant_explode
    items = with_items(log.where(~is_blank("member")), "member", "__items").select(F.col("key").alias("__set"), "__items")
    items = items.lateralJoin(explode(F.col("__items").outer())).select("__set", F.col("value").alias("__item"))
    objects = items.where(F.schema_of_variant("__item").startswith("OBJECT"))
    fields = objects.lateralJoin(explode(F.col("__item").outer())).select("__set", F.col("key").alias("field"), "value")
    found = F.schema_of_variant("value")
    kind = F.when((found == "BIGINT") & F.try_variant_get("value", "$", "long").between(-(1 << 31), (1 << 31) - 1), "int")
    for start, name in _JSON_TYPES.items():
        kind = kind.when(found.startswith(start), name)
    typed = fields.select(F.col("__set").alias("key"), "field", kind.otherwise("number").alias("type"))
    return typed.groupBy("key", "field", "type").agg(F.count(F.lit(1)).alias("records"))


def _any_field(record, schema: T.StructType):
    """True when at least one field of the record is not null (a null record has none)."""
    out = F.lit(False)
    for f in schema:
        out = out | record[f.name].isNotNull()
    return F.coalesce(out, F.lit(False))


def lag_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per key: member count and approximate 50th, 95th and 99th percentiles of write lag.

    Lag is ``addedAt`` in epoch milliseconds minus the score. The percentile
    sketch is merged from per-task partial sketches, so a hot key costs no
    more than any other.
    """
    lag = epoch_micros(F.col("addedAt"), log.schema["addedAt"].dataType) / F.lit(1000.0) - F.col("score")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return log.groupBy("key").agg(F.count(F.lit(1)).alias("members"), q.alias("__q")).select(
        "key", "members", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99")
    )


def decode_log(log: DataFrame, schema: T.StructType = LEGACY_RECORD, keep=("key", "score")) -> DataFrame:
    """Records carried by the log's messages, each with its member's ``keep`` columns."""
    return decode_messages(log, "member", schema, keep)


def message_problems(log: DataFrame, schema: T.StructType = LEGACY_RECORD) -> DataFrame:
    """Members that yield no usable record, with the first problem found.

    ``empty``: no record at all (blank text or ``[]``); ``malformed``: not
    valid JSON; ``no_fields``: some record it gives has every field null.
    """
    log, parsed = with_records(log, "member", schema, "__records"), F.col("__records")
    no_field = F.exists(parsed, lambda r: ~_any_field(r, schema))
    problem = (
        F.when(is_blank("member"), "empty")
        .when(parsed.isNull(), "malformed")
        .when(F.size(parsed) == 0, "empty")
        .when(no_field, "no_fields")
    )
    return log.select("key", "member", "score", problem.alias("problem")).where(F.col("problem").isNotNull())
