"""Running totals over a range-sorted table, without a window that puts a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from record_bridge.llm.scratch import Scratch


def running_totals(df: DataFrame, scratch: Scratch, *, groups: list[str], order: list[str], size: str,
                   total: str = "before", table: str = "sorted") -> DataFrame:
    """Add ``total``: the sum of ``size`` over the rows of the same group that come earlier in ``order``.

    The rows are range-partitioned by group and order, so a group of any size spreads over many
    tasks. Each partition sums its own rows; the partitions' totals (one row per partition and
    group) are added up separately and joined back. The sorted rows are written once, because range
    bounds are sampled and must not differ between the two reads. Rows tied in ``order`` must be
    told apart by its last columns if the result is to be repeatable. Null groups form one group.
    """
    keys = [F.col(c).asc_nulls_last() for c in [*groups, *order]]
    placed = scratch.write(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), table, compression="none")
    own = [F.col(c) for c in groups]
    parts = placed.groupBy("_part", *own).agg(F.sum(size).alias("_sum"))
    ahead = Window.partitionBy(*own).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *[F.col(c).alias(f"_g_{c}") for c in groups],
                         F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_base"))
    inside = (Window.partitionBy("_part", *own).orderBy(*[F.col(c).asc_nulls_last() for c in order])
              .rowsBetween(Window.unboundedPreceding, -1))
    same = placed["_part"] == parts["_part"]
    for c in groups:
        same &= placed[c].eqNullSafe(parts[f"_g_{c}"])
    local = F.coalesce(F.sum(size).over(inside), F.lit(0))
    return (placed.join(parts, same).drop(parts["_part"])
            .withColumn(total, (F.col("_base") + local).cast("long"))
            .drop("_part", "_base", *[f"_g_{c}" for c in groups]))
