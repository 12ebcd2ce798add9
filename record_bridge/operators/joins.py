"""Join-side selection for lookups: broadcast only what is proven small, salt hot keys.

A dimension is broadcast only after a probe shows that it fits both a row
and a byte limit. The probe counts rows first, reading only what the
dimension's filters need; only a dimension within the row limit is then
measured in bytes. Both are partial aggregations, so no rows leave their
partitions. Beyond the limits the lookup is a shuffle join. There, keys that hold a large
share of the records (found in a sample), and the null keys that would all
hash to one partition, are salted: their records are spread over several
salt values and their dimension rows are copied once per salt, so no single
task receives a hot key's records. Adaptive execution can split what
remains skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from record_bridge.session import new_run_dir


@dataclass(frozen=True)
class BroadcastLimit:
    """Largest dimension that a lookup may broadcast to every executor."""

    max_rows: int = 2_000_000
    max_bytes: int = 64 * 1024 * 1024


DEFAULT_LIMIT = BroadcastLimit()


def bounded_size(df: DataFrame, limit: BroadcastLimit = DEFAULT_LIMIT) -> tuple[int, int] | None:
    """Row count and approximate byte size of ``df`` when within ``limit``, else None.

    The byte size is the length of each row rendered as JSON plus eight bytes
    per column, close to Spark's in-memory row size for string-heavy rows.
    Counting first keeps a large dimension cheap to reject: the count reads
    no column beyond those its filters use, and each partition sends one row.
    """
    rows = int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])
    if rows > limit.max_rows:
        return None
    per_row = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))) + 8 * len(df.columns)
    size = int(df.agg(F.sum(per_row).alias("b")).first()["b"] or 0)
    if size > limit.max_bytes:
        return None
    return rows, size


def as_of_now(dimension: DataFrame) -> DataFrame:
    """A copy of ``dimension`` in the shared work folder, for a stream that must keep the rows it started with."""
    path = new_run_dir(dimension.sparkSession, "lookup")
    dimension.write.parquet(path)
    return dimension.sparkSession.read.schema(dimension.schema).parquet(path)


STRATEGIES = ("auto", "broadcast", "shuffle", "salted")


def lookup_side(dimension: DataFrame, strategy: str = "auto", limit: BroadcastLimit = DEFAULT_LIMIT) -> DataFrame:
    """Prepare the dimension side of a lookup join.

    ``auto`` broadcasts when :func:`bounded_size` proves it small and otherwise
    leaves the choice to the optimizer; ``broadcast`` insists, failing when the
    dimension is over the limit; ``shuffle`` and ``salted`` add no hint.
    """
    if strategy in ("shuffle", "salted"):
        return dimension
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    if bounded_size(dimension, limit) is not None:
        return F.broadcast(dimension)
    if strategy == "broadcast":
        raise ValueError(f"dimension exceeds the broadcast limit {limit}")
    return dimension


@dataclass(frozen=True)
class SaltPolicy:
    """How hot keys are found and spread in a shuffle lookup.

    A key is hot when it holds at least ``min_share`` of a ``sample_fraction``
    sample of the records; at most ``1 / min_share`` keys can qualify. Hot
    keys and null keys are spread over ``buckets`` salt values.
    """

    sample_fraction: float = 0.01
    min_share: float = 0.01
    buckets: int = 32
    seed: int = 17


DEFAULT_SALT = SaltPolicy()


def hot_keys(records: DataFrame, key: Column, policy: SaltPolicy = DEFAULT_SALT) -> list:
    """Non-null key values holding at least ``policy.min_share`` of a sample of ``records``.

    One pass over the records: the sample is counted per key, the most
    frequent keys are taken (no more than ``1 / min_share`` keys can hold that
    share, plus one place for the null key), and the sample's total is
    observed on the way. Each partition's top keys are merged on the driver,
    so only about a hundred rows per partition leave the executors.
    """
    sampled = records.select(key.alias("__k")).sample(fraction=policy.sample_fraction, seed=policy.seed)
    sample_size = Observation()
    counts = sampled.groupBy("__k").count().observe(sample_size, F.sum("count").alias("total"))
    top = counts.orderBy(F.desc("count")).limit(int(1 / policy.min_share) + 2).collect()
    total = sample_size.get["total"] or 0
    return [r["__k"] for r in top if r["__k"] is not None and r["count"] >= policy.min_share * total]


def hot_keys_of(records: DataFrame, keys: list[Column], policy: SaltPolicy = DEFAULT_SALT) -> list[list]:
    """:func:`hot_keys` of several key columns of the same records, in one pass.

    The sample is counted per key column with grouping sets. Each column can
    have at most ``1 / min_share`` hot keys and one null group, so the
    overall most frequent rows hold every hot key of every column.
    """
    if len(keys) == 1:
        return [hot_keys(records, keys[0], policy)]
    names = [f"__k{i}" for i in range(len(keys))]
    sample_size = Observation()
    sampled = (
        records.select(*[k.alias(n) for k, n in zip(keys, names)])
        .sample(fraction=policy.sample_fraction, seed=policy.seed)
        .observe(sample_size, F.count(F.lit(1)).alias("total"))
    )
    counts = sampled.groupingSets([[F.col(n)] for n in names], *names).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("__set")
    )
    top = counts.orderBy(F.desc("count")).limit(len(keys) * (int(1 / policy.min_share) + 2)).collect()
    total = sample_size.get["total"] or 0
    # grouping_id sets a bit for every column left out of the set, the first column highest
    full = (1 << len(keys)) - 1
    column_of = {full - (1 << (len(keys) - 1 - i)): i for i in range(len(keys))}
    found: list[list] = [[] for _ in keys]
    for r in top:
        i = column_of[r["__set"]]
        if r[names[i]] is not None and r["count"] >= policy.min_share * total:
            found[i].append(r[names[i]])
    return found


#: Holds a random number for each record, drawn before the first shuffle of a chain.
DRAWN = "__drawn_salt"


def draw_salt(records: DataFrame, policy: SaltPolicy = DEFAULT_SALT) -> DataFrame:
    """Add the random number that every salted join of these records uses.

    It is drawn where the row order is still that of the scan. Drawn after a
    shuffle, a task that is run again could give its rows other numbers and
    send them to other partitions than before.
    """
    return records.withColumn(DRAWN, F.floor(F.rand(policy.seed) * (1 << 30)).cast("int"))


def salted_left_join(
    records: DataFrame,
    side: DataFrame,
    record_key: Column,
    side_key: str,
    hot: list,
    policy: SaltPolicy = DEFAULT_SALT,
) -> DataFrame:
    """``records`` left-joined to ``side`` on ``record_key == side_key``, hot keys salted.

    Records of hot or null keys are spread by the number from
    :func:`draw_salt`, which is drawn here if they have none; every dimension
    row of a hot key is copied once per salt value. Results equal the plain join.
    """
    n = policy.buckets
    drawn = DRAWN in records.columns
    if not drawn:
        records = draw_salt(records, policy)
    spread = record_key.isNull() | (record_key.isin(hot) if hot else F.lit(False))
    salted = records.withColumn("__salt", F.when(spread, F.col(DRAWN) % n).otherwise(F.lit(0)))
    copies = F.when(F.col(side_key).isin(hot), F.sequence(F.lit(0), F.lit(n - 1))) if hot else None
    if copies is not None:
        side = side.withColumn("__side_salt", F.explode(copies.otherwise(F.array(F.lit(0)))))
    else:
        side = side.withColumn("__side_salt", F.lit(0))
    joined = salted.join(side, (record_key == F.col(side_key)) & (F.col("__salt") == F.col("__side_salt")), "left")
    return joined.drop("__salt", "__side_salt", *([] if drawn else [DRAWN]))
