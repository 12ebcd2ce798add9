"""Near-duplicate embeddings: every pair above a cosine threshold, found by walking two cover trees at once.

Vectors are scaled to length one, where a cosine is a distance. A node of the tree is a centre and the
vectors around it; its children cover it with half the radius. For two nodes, the distance of their
centres and their radii tell whether no pair, or every pair, can be close enough. Only the nodes in
between are opened, and vectors are multiplied only at the leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.llm.graph import components
from record_bridge.llm.scratch import Scratch
from record_bridge.sources.tables import read_table

THRESHOLD = 0.9
#: Vectors in a block, the part of the top level that one task holds.
BLOCK = 8192
LEAF = 48
#: Room for rounding in the bounds on distances.
_SLACK = 1e-9


class Node:
    """A centre, the members (positions in the block's matrix) and the largest distance between the two."""

    def __init__(self, x: np.ndarray, members: np.ndarray, centre: int, level: float):
        self.members, self.centre, self.level = members, centre, level
        self.radius = float(np.sqrt(np.maximum(0, 2 - 2 * (x[members] @ x[centre])).max()))
        self.children: list[Node] | None = None

    def open(self, x: np.ndarray) -> list[Node]:
        """The children at half the radius; none where the members don't gather around a few centres."""
        if self.children is None:
            self.children = []
            rest, level = self.members, min(self.level, self.radius) / 2
            centre = self.centre
            while len(self.members) > LEAF and len(rest):
                near = 2 - 2 * (x[rest] @ x[centre]) <= level * level
                near[rest == centre] = True
                self.children.append(Node(x, rest[near], centre, level))
                rest = rest[~near]
                if len(self.children) == 8 and len(rest) > 0.9 * len(self.members):
                    break
                if len(self.children) == 64 or len(rest) <= LEAF:
                    break
                centre = rest[len(rest) // 2] if len(rest) else 0
            if self.children and len(rest):
                scattered = Node(x, rest, rest[0], level)
                scattered.children = [] if len(rest) > 0.9 * len(self.members) else None
                self.children.append(scattered)
            if len(self.children) == 1:
                self.children = self.children[0].open(x) if self.children[0].radius < self.radius else []
        return self.children


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions the same, smallest label."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def close_pairs(x: np.ndarray, weights: np.ndarray, split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors ``x``: the weight of each one's links, and a label shared by linked ones.

    With ``split`` 0 all pairs count, otherwise those between the vectors before ``split`` and the rest.
    """
    limit = np.sqrt(2 - 2 * threshold)
    links, labels = np.zeros(len(x)), np.arange(len(x))

    def meet(a: Node, b: Node) -> None:
        if a is b:
            if 2 * a.radius < limit - _SLACK:
                links[a.members] += weights[a.members].sum() - weights[a.members]
                join_labels(labels, a.members, np.full(len(a.members), a.members[0]))
                return
            parts = a.open(x)
            for k, p in enumerate(parts):
                for q in parts[k:]:
                    meet(p, q)
            if not parts:
                multiply(a.members, a.members, True)
            return
        apart = np.sqrt(max(0.0, 2 - 2 * float(x[a.centre] @ x[b.centre])))
        if apart > a.radius + b.radius + limit + _SLACK:
            return
        if apart + a.radius + b.radius < limit - _SLACK:
            links[a.members] += weights[b.members].sum()
            links[b.members] += weights[a.members].sum()
            both = np.concatenate((a.members, b.members))
            join_labels(labels, both, np.full(len(both), both[0]))
            return
        small = len(a.members) * len(b.members) <= LEAF * LEAF
        first, other = (a, b) if a.radius >= b.radius else (b, a)
        parts = [] if small else first.open(x)
        if not parts and not small:
            first, other = other, first
            parts = first.open(x)
        for p in parts:
            meet(p, other)
        if not parts:
            multiply(a.members, b.members, False)

    def multiply(a: np.ndarray, b: np.ndarray, same: bool) -> None:
        for at in range(0, len(a), 512):
            rows = a[at:at + 512]
            close = x[rows] @ x[b].T >= threshold
            if same:
                close[np.arange(len(rows)), at + np.arange(len(rows))] = False
            i, j = np.nonzero(close)
            if len(i):
                links[rows] += close @ weights[b]
                if not same:
                    links[b] += weights[rows] @ close
                join_labels(labels, rows[i], b[j])

    everything = np.arange(len(x))
    if split:
        meet(Node(x, everything[:split], 0, 2.0), Node(x, everything[split:], split, 2.0))
    elif len(x):
        meet(root := Node(x, everything, 0, 2.0), root)
    return links, labels


def _unit(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.array([np.frombuffer(v.as_buffer(), float) for v in column]).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _pad(width: int):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [np.pad(np.array(v, float) + 0.0, (0, width - len(v))).tobytes() for v in part.column("v").to_pylist()]
            keys = [hashlib.blake2b(v, digest_size=16).digest() for v in rows]
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(keys, pa.binary()), pa.array(rows, pa.binary())], ["vec_id", "same", "v"])
    return batches


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: the other vectors with a cosine of at least ``threshold``,
    the smallest id reachable over such links, and whether the vector has that id.

    Equal vectors become one with a weight. The rest is assigned to the nearest of as many centres as
    there are blocks, which forms the tree's top level; a crowded centre gets several blocks. Block pairs
    that the radii cannot rule out are sent to one task each. A task returns sums and one label for each
    vector, never its pairs.

    Vectors that are null, empty or zero, or hold a null or non-finite number, link with nothing. Shorter
    vectors are filled up with zeros. Rows that repeat an id count as separate vectors with that id. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull()
    width = rows.where(usable).agg(F.max(F.size("v"))).first()[0] or 1
    known = scratch.write(rows.where(usable).mapInArrow(_pad(width), "vec_id long, same binary, v binary"), "known")
    groups = known.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").cast("double").alias("weight"))
    groups = scratch.write(groups, "groups")
    distinct = groups.join(known.select("same", "v", F.col("vec_id").alias("id")).dropDuplicates(["same", "id"]), ["same", "id"]).drop("same")

    blocks = -(-groups.count() // BLOCK)
    centres = distinct.orderBy(F.xxhash64("id")).limit(blocks).select("v").toArrow()
    shared = spark.sparkContext.broadcast(_unit(centres.column("v"), width))

    def assign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                cosine = _unit(part.column("v"), width) @ shared.value.T
                cell = cosine.argmax(axis=1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * cosine[np.arange(len(cell)), cell]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(apart)], [*part.schema.names, "cell", "apart"])

    placed = scratch.write(distinct.select("id", "weight", "v").mapInArrow(assign, "id long, weight double, v binary, cell long, apart double"), "placed")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).toArrow()  # one row for each block or fewer
    cell, radius = cells.column("cell").to_numpy(), cells.column("radius").to_numpy()
    parts_of = np.maximum(1, -(-cells.column("n").to_numpy() // BLOCK))
    block_cell = np.repeat(np.arange(len(cell)), parts_of)
    limit = np.sqrt(2 - 2 * threshold)

    def partners(first: int) -> list[int]:
        c = block_cell[first]
        centre = shared.value[cell]
        gap = np.sqrt(np.maximum(0, 2 - 2 * centre @ centre[c])) - radius - radius[c]
        return [int(b) for b in np.flatnonzero(gap[block_cell] <= limit + _SLACK) if b >= first]

    firsts = np.concatenate(([0], np.cumsum(parts_of)))[:-1]
    of_cell = spark.createDataFrame([(int(c), int(f), int(n)) for c, f, n in zip(cell, firsts, parts_of, strict=True)], "cell long, first int, parts int")
    pairs = spark.createDataFrame([(a, b) for a in range(len(block_cell)) for b in partners(a)], "a int, b int")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    blocked = placed.join(of_cell, "cell").withColumn("block", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int"))

    def compare(table: pa.Table) -> pa.Table:
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        split = int((table.column("block").to_numpy() == a).sum())
        ids = table.column("id").to_numpy()
        if a != b and split in (0, len(ids)):
            ids = ids[:0]
            links = labels = np.zeros(0, int)
        else:
            links, labels = close_pairs(_unit(table.column("v"), width), table.column("weight").to_numpy(), 0 if a == b else split, threshold)
        linked = np.flatnonzero(links > 0)
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[labels[linked]]})

    found = blocked.select("block", "id", "weight", "v").join(sides, "block").groupBy("a", "b").applyInArrow(compare, "id long, links long, root long")
    found = scratch.write(found, "found")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch).withColumnRenamed("id", "_id")
    summed = groups.join(linked, "id", "left").join(roots, F.col("id") == F.col("_id"), "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (known.select("vec_id", "same").join(summed, "same").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors(read_table(spark, folder, "embeddings"))
