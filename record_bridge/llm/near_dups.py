"""Near-duplicate documents: an inverted join over MinHash coordinates, confirmed on the full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_bridge.llm.graph import components
from record_bridge.llm.scratch import Scratch
from record_bridge.llm.words import mix, shingle_sets
from record_bridge.sources.tables import read_table

#: MinHash coordinates of a document, and how many of them two linked documents must share. At a
#: similarity of 0.8 a pair shares 51 on average and fewer than 36 in 4 of a million pairs.
COORDINATES = 64
MATCHES = 36
#: Postings carry two bits of each coordinate. At a similarity of 0.8 both agree in 54 coordinates on
#: average and in fewer than 40 in 2 to 3 of a million pairs; unrelated texts stay far below.
SAME_BITS = 40
#: Times that the groups found so far are joined by their most typical members before all is compared.
HUB_ROUNDS = 2
#: Cells of the table that estimates how common a coordinate's value is.
CELLS = 1 << 20
_SLICE = 1 << 14

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, (COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (COORDINATES, 1), dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash over the set, as 32-bit numbers."""
    low = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 2048):
        hashed = (_FACTORS * shingles[at:at + 2048] + _SHIFTS) >> np.uint64(32)
        np.minimum(low, hashed.min(axis=1).astype(np.uint32), out=low)
    return low


def _coordinate_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each coordinate and value."""
    return mix(signatures.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _signatures(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array([np.frombuffer(x.as_buffer(), np.uint32) for x in column]).reshape(-1, COORDINATES)


def _sign(width: int):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, ids, signs = [], [], []
            for shingles in shingle_sets(part.column("text"), width):
                sizes.append(len(shingles))
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signs.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "signature"])
    return batches


def _count_cells(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for part in parts:
        if part.num_rows:
            counts += np.bincount((_coordinate_keys(_signatures(part.column("signature"))) % np.uint64(CELLS)).astype(np.int64).ravel(), minlength=CELLS)
    if counts.any():
        slices = counts.reshape(-1, _SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array([x.tobytes() for x in slices], pa.binary())], ["slice", "counts"])


def _add_cells(key, parts):
    total = np.zeros(_SLICE, np.int64)
    for x in parts.column("counts"):
        total += np.frombuffer(x.as_buffer(), np.int64)
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def _post(cells):
    """Each document under its rarest coordinate values: two that share enough coordinates share one of these."""
    prefix = COORDINATES - MATCHES + 1
    weights = np.uint64(1) << np.arange(COORDINATES, dtype=np.uint64)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = cells.value
        for part in parts:
            if not part.num_rows:
                continue
            signs = _signatures(part.column("signature"))
            keys = _coordinate_keys(signs)
            seen = common[(keys % np.uint64(CELLS)).astype(np.int64)]
            rarest = np.take_along_axis(keys, np.lexsort((keys, seen), axis=1)[:, :prefix], 1)
            low, high = (((signs >> bit & 1).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64).view(np.int64) for bit in (0, 1))
            fame = np.log2(seen).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rarest.ravel().view(np.int64)), part.column("doc_id").take(pa.array(np.repeat(np.arange(len(keys)), prefix))),
                 *[pa.array(np.repeat(x, prefix)) for x in (low, high, part.column("n_shingles").to_numpy(zero_copy_only=False), fame)]],
                ["key", "doc_id", "low", "high", "n", "fame"])
    return batches


def _count_matches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        if part.num_rows:
            matches = (_signatures(part.column("x")) == _signatures(part.column("y"))).sum(axis=1)
            yield part.select(["a", "b"]).filter(pa.array(matches >= MATCHES))


def _sets(width: int):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [x.tobytes() for x in shingle_sets(part.column("text"), width)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.large_binary())], ["doc_id", "shingles"])
    return batches


def _confirm(percent: int):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = []
            for x, y in zip(part.column("x"), part.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return batches


def _compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each document shares with its hub, and those that the hub lacks."""
    for part in parts:
        n, hub_n, extra = [], [], []
        for x, y in zip(part.column("x"), part.column("y"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            n.append(len(x))
            hub_n.append(len(y))
            extra.append(x[~np.isin(x, y, assume_unique=True)].view(np.int64))
        shared = [size - len(e) for size, e in zip(n, extra, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("a"), part.column("b"), part.column("component_id"), pa.array(n, pa.int64()), pa.array(hub_n, pa.int64()),
             pa.array(shared, pa.int64()), pa.array(extra, pa.list_(pa.int64()))],
            ["doc_id", "hub", "component_id", "n", "hub_n", "shared", "extra"])


def family_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the documents of one hub that can be linked, for ``compared(doc_id, hub, component_id, n, shared, linked, extra)``.

    Two documents share at most as many of the hub's shingles as the one with fewer of them has. Only if
    those are too few for a link, the documents must share others too, and they are found by these. So a
    crowd of copies is not compared in pairs with the documents that just miss the threshold. Two
    documents that are both linked to the hub need no link of their own.
    """
    p, q = compared.alias("p"), compared.alias("q")
    apart = (F.col("p.hub") == F.col("q.hub")) & (F.col("p.component_id") != F.col("q.component_id")) & ~(F.col("p.linked") & F.col("q.linked"))
    wanted = percent * (F.col("p.n") + F.col("q.n"))  # of 100 + percent times the shared shingles
    common = (100 + percent) * F.least("p.shared", "q.shared")

    def band(n):
        return F.floor(50 * F.log(n))

    low, high = F.col("n") * percent / 100, (100 + percent) * F.col("shared") / percent - F.col("n")
    lone = compared.where(~F.col("linked") & (high >= low)).withColumn("band", F.explode(F.sequence(band(low), band(high)))).drop("extra")
    by_hub = (lone.alias("p").join(compared.drop("extra").withColumn("band", band(F.col("n"))).alias("q"), ["hub", "band"])
              .where(apart & (common >= wanted)).select(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b")))

    extra = compared.withColumn("n_extra", F.size("extra")).withColumn("shingle", F.explode("extra")).drop("extra")
    held = extra.groupBy("hub", "shingle").agg(F.count("*").alias("docs"), F.min("component_id").alias("first"), F.max("component_id").alias("last"))
    rarest = Window.partitionBy("hub", "doc_id").orderBy("docs", "shingle")
    extra = extra.join(held, ["hub", "shingle"]).withColumn("place", F.row_number().over(rarest)).where("first < last")
    # The smaller document of a link shares at least so many of its extra shingles, so also one of its rarest.
    least = F.greatest(F.lit(1), F.ceil(2 * percent * F.col("n") / (100 + percent) - 1e-6) - F.col("shared"))
    smaller = extra.withColumn("unseen", least - 1).where(F.col("place") <= F.col("n_extra") - F.col("unseen"))
    p, q = smaller.alias("p"), extra.alias("q")
    ordered = F.struct("p.n", "p.doc_id") < F.struct("q.n", "q.doc_id")
    by_extra = (p.join(q, ["hub", "shingle"]).where(apart & ordered & (100 * F.col("p.n") >= percent * F.col("q.n")))
                .groupBy(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b"))
                .agg(F.count("*").alias("found"), F.first(F.col("p.unseen")).alias("unseen"), F.first(wanted - common).alias("missing"))
                .where((100 + percent) * (F.col("found") + F.col("unseen")) >= F.col("missing")).select("a", "b"))
    return by_hub.union(by_extra)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` % of their shingle sets.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the set of ``width``-word shingles,
    the smallest id reachable over links, and whether the document is that one.

    1. Documents with the same set become one. Each gets a MinHash signature.
    2. A document is posted under its rarest coordinate values only (prefix filter). How common a value
       is comes from counts over all documents, in a table of fixed size.
    3. In each posting list every document meets the most typical one, if their signatures agree often
       enough. Collisions are counted over all lists, and a document's most frequent partner is confirmed
       on the full sets. The same is done once more between the groups found. That joins a group of any
       size without its pairs.
    4. In lists that still hold several groups, each document is compared with the hub that it meets most
       often. Documents with the same hub are paired by what they have beyond it (:func:`family_pairs`), the
       others by joining the lists with themselves across groups, so that no link is lost.

    Texts with fewer words than ``width`` are one shingle. Documents without words (null, empty or
    blank) and null ids link with nothing. Rows with equal ids should not occur: they share a group
    but stay separate rows. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-dups")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = scratch.write(docs.mapInArrow(_sign(width), "doc_id long, n_shingles long, set_id binary, signature binary"), "signed")
    originals = signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    originals = scratch.write(originals, "originals")
    distinct = signed.join(originals.select("doc_id", "set_id"), ["doc_id", "set_id"]).dropDuplicates(["doc_id"])
    distinct = scratch.write(distinct.select("doc_id", "n_shingles", "signature"), "distinct")

    cells = np.zeros(CELLS, np.int64)
    counted = (distinct.select("signature").mapInArrow(_count_cells, "slice int, counts binary")
               .groupBy("slice").applyInArrow(_add_cells, "slice int, counts binary"))
    for row in counted.collect():
        cells[row["slice"] * _SLICE:(row["slice"] + 1) * _SLICE] = np.frombuffer(row["counts"], np.int64)
    shared = spark.sparkContext.broadcast(cells)
    postings = distinct.select("doc_id", "n_shingles", "signature").mapInArrow(
        _post(shared), "key long, doc_id long, low long, high long, n long, fame double")
    postings = scratch.write(postings, "postings")
    common = postings.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1").select("key")
    postings = scratch.write(postings.join(common, "key"), "shared")
    scratch.drop("postings")

    def alike(x: str, y: str):
        differ = F.col(f"{x}.low").bitwiseXOR(F.col(f"{y}.low")).bitwiseOR(F.col(f"{x}.high").bitwiseXOR(F.col(f"{y}.high")))
        return ((F.bit_count(differ) <= COORDINATES - SAME_BITS)
                & (100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n")))

    def with_sets(pairs: DataFrame, step: str) -> tuple[DataFrame, DataFrame]:
        """The full sets of the documents in ``pairs(a, b)``, as ``a, x`` and as ``b, y``."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles binary")
        sets = scratch.write(sets, f"sets-{step}")
        return tuple(sets.select(F.col("doc_id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "x"), ("b", "y")))

    def confirmed(pairs: DataFrame, step: str) -> DataFrame:
        """The pairs ``a, b`` that share enough coordinates and whose full sets are similar enough."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        x, y = (distinct.select(F.col("doc_id").alias(i), F.col("signature").alias(s)) for i, s in (("a", "x"), ("b", "y")))
        pairs = scratch.write(pairs.join(x, "a").join(y, "b").mapInArrow(_count_matches, "a long, b long"), f"pairs-{step}")
        x, y = with_sets(pairs, step)
        links = scratch.write(pairs.join(x, "a").join(y, "b").mapInArrow(_confirm(percent), "a long, b long"), f"links-{step}")
        scratch.drop(f"pairs-{step}", f"sets-{step}")
        return links

    def open_lists(groups: DataFrame | None) -> DataFrame:
        """The postings with their documents' groups, where a list holds more than one."""
        if groups is None:
            return postings.withColumn("component_id", F.col("doc_id"))
        grouped = (postings.join(groups.select(F.col("id").alias("doc_id"), "component_id"), "doc_id", "left")
                   .withColumn("component_id", F.coalesce("component_id", "doc_id")))
        mixed = grouped.groupBy("key").agg(F.min("component_id").alias("first"), F.max("component_id").alias("last")).where("first < last")
        return grouped.join(mixed.select("key"), "key")

    links, groups = None, None
    for step in range(HUB_ROUNDS):
        typical = F.struct("fame", (-F.col("doc_id")).alias("minus_id"), "low", "high", "n")
        members = open_lists(groups).groupBy("key", "component_id").agg(F.max(typical).alias("m")).select("key", "component_id", "m.*")
        members = scratch.write(members, f"members-{step}")
        hubs = members.groupBy("key").agg(F.max(F.struct("fame", "minus_id", "low", "high", "n", "component_id")).alias("h")).select("key", "h.*")
        votes = (members.alias("p").join(hubs.alias("h"), "key").where((F.col("p.component_id") != F.col("h.component_id")) & alike("p", "h"))
                 .groupBy("p.component_id", (-F.col("p.minus_id")).alias("a"), (-F.col("h.minus_id")).alias("b")).agg(F.count("*").alias("votes")))
        best = votes.groupBy("component_id").agg(F.max(F.struct("votes", "a", "b")).alias("best"))
        found = confirmed(best.select("best.a", "best.b"), f"hub-{step}")
        links = found if links is None else links.union(found)
        groups = scratch.write(components(links, scratch, f"groups-{step}"), f"grouped-{step}")
        scratch.drop(f"members-{step}")

    rest = scratch.write(open_lists(groups), "rest")
    hubs = rest.groupBy("key").agg(F.max(F.struct("fame", (-F.col("doc_id")).alias("minus_id"), "low", "high", "n", "component_id")).alias("h"))
    meetings = (rest.alias("p").join(hubs.select("key", "h.*").alias("h"), "key").where((F.col("p.doc_id") != -F.col("h.minus_id")) & alike("p", "h"))
                .groupBy("p.doc_id", "p.component_id", (-F.col("h.minus_id")).alias("hub"), F.col("h.component_id").alias("hub_component"))
                .agg(F.count("*").alias("times")))
    families = scratch.write(meetings.groupBy("doc_id", "component_id").agg(F.max(F.struct("times", "hub", "hub_component")).alias("m"))
                             .select("doc_id", "component_id", "m.hub", "m.hub_component"), "families")
    mixed = (families.groupBy("hub").agg(F.min(F.least("component_id", "hub_component")).alias("first"),
                                         F.max(F.greatest("component_id", "hub_component")).alias("last")).where("first < last").select("hub"))
    members = families.join(mixed, "hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"), "component_id")
    x, y = with_sets(members, "families")
    compared = members.join(x, "a").join(y, "b").mapInArrow(
        _compare, "doc_id long, hub long, component_id long, n long, hub_n long, shared long, extra array<long>")
    linked = 100 * F.col("shared") >= percent * (F.col("n") + F.col("hub_n") - F.col("shared"))
    compared = scratch.write(compared.withColumn("linked", linked), "compared")

    own = families.select("doc_id", "hub")
    rest = rest.drop("fame").join(own, "doc_id", "left").withColumn("hub", F.coalesce("hub", "doc_id"))
    across = (rest.alias("p").join(rest.alias("q"), (F.col("p.key") == F.col("q.key")) & (F.col("p.hub") != F.col("q.hub"))
                                   & (F.col("p.component_id") < F.col("q.component_id")) & alike("p", "q"))
              .select(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b")))
    more = confirmed(across.union(family_pairs(compared, percent)), "rest")
    more = more.union(compared.where("linked").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    if not more.isEmpty():
        groups = components(links.union(more), scratch, "all-groups")

    of_set = (originals.join(groups, originals["doc_id"] == groups["id"], "left")
              .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id")))
    of_set = scratch.write(of_set, "set-groups")
    scratch.drop("shared", "rest", "families", "sets-families", "compared", "originals", "distinct")
    return (signed.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2)
