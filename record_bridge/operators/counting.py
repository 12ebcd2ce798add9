"""Counting the chain's envelopes without building them.

A record that matches ``k_ins`` insurer rows and ``k_br`` branch rows gives
``max(k_ins, 1) * max(k_br, 1)`` envelopes; it is a document when both
counts are positive. Joining the records with one row per lookup key (its
number of rows) therefore yields every count of the chain while each record
stays a single row: the join side is narrow, nothing fans out, and repeated
lookup keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_bridge.operators.joins import (
    DEFAULT_LIMIT,
    DEFAULT_SALT,
    DRAWN,
    BroadcastLimit,
    SaltPolicy,
    as_of_now,
    bounded_size,
    draw_salt,
    hot_keys_of,
    salted_left_join,
)


def key_counts(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """One row per non-null key of a lookup with its number of rows."""
    return dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{name}_key")).agg(
        F.count(F.lit(1)).alias(f"__{name}_k")
    )


def _count_join(records: DataFrame, side: DataFrame, record_key: str, side_key: str, small: bool, hot: list, salt) -> DataFrame:
    if small:
        return records.join(F.broadcast(side), F.col(record_key) == F.col(side_key), "left")
    return salted_left_join(records, side, F.col(record_key), side_key, hot, salt)


def with_match_counts(
    records: DataFrame,
    insurers_conformed: DataFrame,
    branches: DataFrame,
    limit: BroadcastLimit = DEFAULT_LIMIT,
    salt: SaltPolicy = DEFAULT_SALT,
) -> DataFrame:
    """Conformed records with ``k_ins`` and ``k_br``: how many insurer and branch rows each matches.

    Key counts are broadcast when proven small; otherwise the join is
    shuffled with hot record keys salted, as in the lookups.
    """
    ins = key_counts(insurers_conformed, "id", "ins")
    br = key_counts(branches, "code", "br")
    if records.isStreaming:
        ins, br = as_of_now(ins), as_of_now(br)
    small = {"insuranceId": bounded_size(ins, limit) is not None, "branchCode": bounded_size(br, limit) is not None}
    shuffled = [k for k, fits in small.items() if not fits]
    hot = {}
    if shuffled and not records.isStreaming:
        hot = dict(zip(shuffled, hot_keys_of(records, [F.col(k) for k in shuffled], salt)))
    out = _count_join(draw_salt(records, salt), ins, "insuranceId", "__ins_key", small["insuranceId"], hot.get("insuranceId", []), salt)
    out = _count_join(out, br, "branchCode", "__br_key", small["branchCode"], hot.get("branchCode", []), salt)
    return out.withColumn("k_ins", F.coalesce("__ins_k", F.lit(0))).withColumn("k_br", F.coalesce("__br_k", F.lit(0))).drop(
        "__ins_key", "__ins_k", "__br_key", "__br_k", DRAWN
    )


def envelopes() -> Column:
    """Envelopes the chain makes from one record."""
    return F.greatest(F.col("k_ins"), F.lit(1)) * F.greatest(F.col("k_br"), F.lit(1))


def is_document() -> Column:
    return (F.col("k_ins") > 0) & (F.col("k_br") > 0)


def outcome_of_counts() -> Column:
    """The outcome shared by all envelopes of a record."""
    ins, br = F.col("k_ins") > 0, F.col("k_br") > 0
    return (
        F.when(ins & br, "document")
        .when(~ins & ~br, "both")
        .when(~ins, "insurance_only")
        .otherwise("branch_only")
    )


def outcome_counts(counted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes per outcome (and per ``by`` columns), from records with match counts."""
    return counted.groupBy(*by, outcome_of_counts().alias("outcome")).agg(F.sum(envelopes()).alias("envelopes"))
