"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from record_bridge.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``id, component_id`` for every id in ``links(a, b)``; the component's id is its smallest member.

    Alternating stars: every id first links its larger neighbours to its smallest one, then its smaller
    neighbours and itself. The links of a component shrink to a star around its smallest member in a
    logarithmic number of rounds. Each round is a grouped minimum and a join, written to the work folder.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = scratch.write(edges, f"{name}-0")
    before, step = state(edges), 0
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = scratch.write(large, f"{name}-{step}-large")
        low = smallest(large)
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(low.select("a", F.col("low").alias("b"))).distinct()
        edges = scratch.write(small, f"{name}-{step + 1}")
        after = state(edges)
        scratch.drop(f"{name}-{step}", f"{name}-{step}-large")
        step += 1
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
