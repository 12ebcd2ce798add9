"""Document fingerprints from closed syncmers of words.

A run of five words is an anchor when the smallest hash among its four word pairs belongs to the first
or the last pair. That depends on the five words alone, so a passage has the same anchors wherever it
stands, and an edit changes only the anchors that touch it. All anchors are kept with their positions, and
two texts are matched on them in order, which also locates a passage that they share. The printed
fingerprint lists the anchors' hashes in that order. Everything is a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_bridge.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: An anchor is one number: its hash in the upper half, the position of its first word in the lower 31 bits.
PLACE = (1 << 31) - 1


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read instead of repeating its computation, as a projection would."""
    return df.withColumn(name, F.explode(F.array(value)))


def _packed(high: Column, low: Column) -> Column:
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(PLACE))


def with_anchors(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: all anchors of the text in their order, as ``array<long>`` (see ``PLACE``).

    A text too short for an anchor, or without one, is a single anchor. Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = _computed(df, "_words", F.transform(F.split(text, WHITE_SPACE), lambda w: F.xxhash64(w)))
    df = _computed(df, "_pairs", F.zip_with("_words", F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))
    size = F.size("_pairs")
    runs = F.arrays_zip(F.col("_pairs").alias("a"), F.slice("_pairs", F.lit(2), size).alias("b"),
                        F.slice("_pairs", F.lit(3), size).alias("c"), F.slice("_pairs", F.lit(4), size).alias("d"))
    closed = F.transform(runs, lambda r, at: F.when(r["d"].isNotNull() & (F.least(r["a"], r["d"]) <= F.least(r["b"], r["c"])),
                                                    _packed(F.hash(r["a"], r["b"], r["c"], r["d"]), at)))
    df = _computed(df, "_anchors", F.array_compact(closed))
    whole = F.when(text == "", F.array().cast("array<long>")).otherwise(F.array(_packed(F.hash(text), F.lit(0))))
    return _computed(df, name, F.when(F.size("_anchors") > 0, F.col("_anchors")).otherwise(whole)).drop("_words", "_pairs", "_anchors")


def _chain(blocks: Column) -> Column:
    """The heaviest choice of ``blocks`` (``at, rank, n``, by ``at``) whose ranks also rise."""
    none = F.array().cast("array<struct<rank:long,n:long,blocks:array<struct<at:long,n:long>>>>")

    def step(ends: Column, block: Column) -> Column:
        # Of the chains found so far, only those stay that no other beats in both rank and weight.
        def added(before: Column) -> Column:
            last = F.get(before, F.size(before) - 1)
            weight = F.coalesce(last["n"], F.lit(0).cast("long")) + block["n"]
            blocks = F.concat(F.coalesce(last["blocks"], F.array().cast("array<struct<at:long,n:long>>")),
                              F.array(F.struct(block["at"].alias("at"), block["n"].alias("n"))))
            return F.concat(before, F.array(F.struct(block["rank"].alias("rank"), weight.alias("n"), blocks.alias("blocks"))),
                            F.filter(ends, lambda e: (e["rank"] > block["rank"]) & (e["n"] > weight)))
        return F.get(F.transform(F.array(F.filter(ends, lambda e: e["rank"] < block["rank"])), added), F.lit(0))

    return F.aggregate(blocks, none, step, lambda ends: F.get(ends, F.size(ends) - 1)["blocks"])


def with_matches(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add ``name``: the most anchors that columns ``a`` and ``b`` share in the same order.

    Each is a struct of the word positions ``a`` and ``b``. Where an anchor repeats, its first occurrences
    belong together, then its second ones, and so on.
    """
    def same(x: Column, y: Column) -> Column:
        return F.coalesce(F.shiftright(x.bitwiseXOR(y), 32) == 0, F.lit(False))

    second = F.transform(F.coalesce(b, F.array().cast("array<long>")), lambda x: x.bitwiseOR(F.lit(PLACE + 1)))
    df = _computed(df, "_both", F.sort_array(F.concat(F.col(a), second)))
    both = F.col("_both")
    df = _computed(df, "_again", F.filter(both, lambda x, i: same(x, F.get(both, i + 1)) | same(x, F.get(both, i - 1)))).drop("_both")
    again = F.col("_again")
    df = _computed(df, "_starts", F.array_compact(F.transform(again, lambda x, i: F.when(~same(x, F.get(again, i - 1)), i))))

    def occurrences(start: Column, k: Column) -> Column:
        run = F.slice(again, start + 1, F.coalesce(F.get("_starts", k + 1), F.size(again)) - start)
        of_a = F.filter(run, lambda x: x.bitwiseAND(F.lit(PLACE + 1)) == 0)
        of_b = F.filter(run, lambda x: x.bitwiseAND(F.lit(PLACE + 1)) != 0)
        return F.zip_with(of_a, of_b, lambda x, y: _packed(_place(x), _place(y)))

    df = _computed(df, "_pairs", F.sort_array(F.array_compact(F.flatten(F.transform("_starts", occurrences))))).drop("_again", "_starts")
    # Pairs that follow each other on both sides, other pairs left out, are one block: a best chain has all of it or none.
    by_b = F.sort_array(F.transform("_pairs", lambda p, i: _packed(_place(p), i)))
    df = _computed(df, "_ranks", F.sort_array(F.transform(by_b, lambda p, rank: _packed(_place(p), rank))))
    ranks = F.col("_ranks")
    heads = F.transform(ranks, lambda x, i: F.when((i == 0) | (x != F.get(ranks, i - 1) + F.lit((1 << 32) + 1)), x))
    df = _computed(df, "_heads", F.array_compact(heads))
    blocks = F.transform("_heads", lambda x, k: F.struct(
        F.shiftright(x, 32).alias("at"), _place(x).alias("rank"),
        (F.coalesce(F.shiftright(F.get("_heads", k + 1), 32), F.size(ranks).cast("long")) - F.shiftright(x, 32)).alias("n")))
    df = _computed(df, "_chain", _chain(blocks)).drop("_ranks", "_heads")
    chosen = F.flatten(F.transform(F.coalesce("_chain", F.array().cast("array<struct<at:long,n:long>>")),
                                   lambda c: F.slice("_pairs", (c["at"] + 1).cast("int"), c["n"].cast("int"))))
    places = F.transform(chosen, lambda p: F.struct(F.shiftright(p, 32).cast("int").alias("a"), _place(p).cast("int").alias("b")))
    return _computed(df, name, places).drop("_pairs", "_chain")


def likeness(a: Column, b: Column, matches: Column) -> Column:
    """The share of anchors that two texts have in common and in order, from 0 to 1; two empty texts are alike."""
    union = F.size(a) + F.size(b) - F.size(matches)
    return F.when(union == 0, 1.0).otherwise(F.size(matches) / union)


def printed(anchors: Column) -> Column:
    """The fingerprint as text: the hash of every anchor in order, as eight hexadecimal digits."""
    return F.array_join(F.transform(anchors, lambda x: F.lpad(F.hex(F.shiftrightunsigned(x, 32)), 8, "0")), "")


def with_next(docs: DataFrame, id_col: str, columns: list[str], ids: DataFrame) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller id; the smallest id is followed by the largest.

    The ids are cut into ranges at their quantiles. Each range is ordered on its own and also gets a copy
    of the row that follows it, so the wide columns move once and no task holds the whole order. ``ids``
    holds the same ids alone: the ranges are found in it, without computing the other columns. Rows that
    repeat an id follow each other in no fixed order.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = ids.agg(F.percentile_approx(id_col, [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] or []
    cuts = F.array(*[F.lit(x) for x in sorted(set(bounds))]).cast("array<long>")
    place = F.size(F.filter(cuts, lambda x: x < F.col(id_col)))
    placed = docs.withColumn("_range", place)
    heads = sorted(ids.withColumn("_range", place).groupBy("_range").agg(F.max(id_col)).collect())  # two numbers for each range
    guests = [(head, heads[(k + 1) % len(heads)][0]) for k, (_, head) in enumerate(heads)]
    guests = F.broadcast(spark.createDataFrame(guests, "_head long, _guest int"))
    rows = (
        placed.join(guests, placed[id_col] == guests["_head"], "left")
        .withColumn("_place", F.explode(F.array_compact(F.array(
            F.struct(F.lit(False).alias("guest"), F.col("_range").alias("range")),
            F.when(F.col("_guest").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("_guest").alias("range")))))))
    )
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.col(id_col).desc_nulls_last())
    return (rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not _place.guest")
            .drop("_range", "_head", "_guest", "_place"))


def fingerprint_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, anchors`` for each row; null text counts as empty, other columns are ignored."""
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return with_anchors(plain, "text", "anchors")


def edit_resistance(docs: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """How much of a text is still matched when its second half is replaced by another document's start.

    ``docs`` comes from :func:`fingerprint_documents`. Returns the text's length, the edited text's
    digest, both fingerprints, and the likeness to the edited text and to the document that follows.
    ``ids`` may hold the same ``doc_id`` column without the anchors, which saves computing them for the order.
    """
    pairs = with_next(docs, "doc_id", ["text", "anchors"], docs.select("doc_id") if ids is None else ids).withColumn("n_chars", F.char_length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    compared = with_anchors(_computed(pairs, "edited", edited).drop("text", "next_text"), "edited", "edited_anchors")
    compared = _computed(compared, "edited_sha256", F.sha2("edited", 256)).drop("edited")
    for other in ("edited", "next"):
        compared = with_matches(compared, "anchors", f"{other}_anchors", "_matches")
        compared = _computed(compared, f"near_{other}", likeness(F.col("anchors"), F.col(f"{other}_anchors"), F.col("_matches"))).drop("_matches")
    return compared.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        printed(F.col("anchors")).alias("fingerprint"), printed(F.col("edited_anchors")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited text and the next document."""
    docs = read_table(spark, folder, "documents")
    return edit_resistance(fingerprint_documents(docs), docs.select(F.col("doc_id").cast("long")))
