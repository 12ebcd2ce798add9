"""From crawled documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.llm import line_dedup, mixing, near_dups, packing, toxicity
from record_bridge.llm.scratch import Scratch
from record_bridge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the chain, fitted on the labelled ones, finds toxic."""
    chain = toxicity.fit_chain(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))  # whatever the other columns are called
    return toxicity.score_toxicity(rows, chain).where("not is_toxic").select("row.*")


#: From this likeness to one earlier document on, a document is a copy with changes, not one that quotes a passage.
CHANGED_COPY = 0.6


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds; documents with nothing left go, empty ones stay.

    A copy with changes keeps its text: the few sentences left of it would be no document, and the next
    stage could not recognise them. That stage decides on it as a whole.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    left = line_dedup.dedup_lines(rows, likeness="likeness").where("deleted_lines = 0 or trim(deduped_text) <> ''")
    text = F.when(F.col("likeness") >= CHANGED_COPY, F.col("text")).otherwise(F.col("deduped_text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, documents sharing 80 % of their five-word shingles, the one with the smallest id stays."""
    groups = near_dups.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(groups, docs["doc_id"] == groups["_dropped"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that each source comes to its target share of words."""
    return mixing.mixed_documents(docs, mixing.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, with similar documents side by side."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; every stage but the last is written and reread."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
