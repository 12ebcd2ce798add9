"""Mix sources to target weights: a hash-random sample of each source, cut at its exact budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_bridge.llm.running import running_totals
from record_bridge.llm.scratch import Scratch
from record_bridge.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources take the ``weights`` in turn, in code-point order with null last, and share the words of
    the whole table by them. A source that would be repeated more than ``max_epochs`` times stops
    there, and the others share what it leaves by their weights. The source that reaches its limit
    first is the one with the smallest limit per weight, so in that order the sources at their limit
    are a prefix, and the share per weight of the rest follows from running sums over the sources.
    """
    everything = Window.partitionBy()
    names = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))) + 1
    per_source = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
        .withColumn("_share", F.col("_left") / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    )
    share = F.min(F.when(F.col("_ratio") >= F.col("_share"), F.struct("_ratio", "_share"))).over(everything)["_share"]
    target = F.least(F.col("_limit"), F.coalesce(share * F.col("_weight"), F.col("_limit")))
    return per_source.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, source, size, source_size, target, taken``.

    Every document of a source is taken as many whole times as the target holds the source. The rest
    of the target is filled in the order of a random key hashed from the id: the documents before the
    cut are taken once more, and the one at the cut gives just the words still missing. The same ids
    and seed give the same mix.

    Null text has size 0; null sources form one source; rows with equal ids and texts are mixed as
    separate documents; an empty table gives no rows. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("_key"),
    )
    ordered = running_totals(sizes, scratch, groups=["source"], order=["_key", "doc_id", "size"], size="size")
    targets = source_targets(scratch.spark.read.parquet(f"{scratch.root}/sorted"), weights, max_epochs)
    targets = targets.withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("_epochs") * F.col("source_size")
    taken = F.col("_epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_epochs", epochs)
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as the mix takes them: one row per time, the last one cut after its last taken word.

    ``plan`` is :func:`mix_plan` of the same documents. A document without words is kept once. Where
    an id occurs on several rows, each of them gets the mean of what the plan takes of that id.
    """
    taken = plan.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("size").alias("_size"), F.floor(F.avg("taken")).cast("long").alias("_taken"))
    words = F.when(F.col("_size") == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_EPOCHS)),
                             lambda i: F.least(F.col("_size"), F.col("_taken") - i * F.col("_size"))), lambda n: n > 0))
    # Splitting where a word starts keeps the white space with the word before it.
    pieces = F.split(F.col("text"), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]+[^\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (F.col("_words") + leading).cast("int")), "")
    text = F.when(F.col("_words") < F.col("_size"), cut).otherwise(F.col("text"))
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(F.col("_id"))).withColumn("_words", F.explode(words))
    return (rows.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by the default weights."""
    return mix_plan(read_table(spark, folder, "documents"))
