"""Toxicity by a classifier chain: one linear model per category, each fed the probabilities of the earlier ones.

The features are byte n-grams of the whole text, so that insults count in any language and also where
they are glued to other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from record_bridge.sources.tables import read_table

#: The chain's order: whether a text is proper prose is told first and helps to tell insults from noise.
CATEGORIES = ("quality", "toxic")
#: Labelled documents that the models are fitted on, drawn by a hash of their id.
TRAINING_ROWS = 12_000
GRAMS = (4, 6)
CELLS = 1 << 19
FEATURES = 768
FOLDS = 4
THRESHOLD = 0.5
_BLOCK = 1 << 20


def _cells(text: np.ndarray) -> Iterator[np.ndarray]:
    """The hash cells of all n-grams of one lower-cased text, block by block."""
    for at in range(0, len(text), _BLOCK):
        block = text[at:at + _BLOCK + max(GRAMS) - 1]
        for n in GRAMS:
            if len(block) >= n:
                h = np.full(len(block) - n + 1, n, np.uint32)
                for k in range(n):
                    h *= np.uint32(0x01000193)
                    h ^= block[k:len(block) - n + 1 + k]
                h ^= h >> np.uint32(15)
                h *= np.uint32(0x2C1B3C6D)
                yield (h >> np.uint32(13)).astype(np.int32)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    lowered = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")).cast(pa.large_binary())
    for x in lowered:
        yield np.frombuffer(x.as_buffer(), np.uint8)


def _count_cells(categories: tuple[str, ...]):
    """How many sampled documents have each cell: all of them, and those of each category."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(categories) + 1, CELLS), np.int32)
        for part in parts:
            labels = np.array([part.column(c).to_numpy(zero_copy_only=False) for c in categories], bool).T
            for text, row in zip(_texts(part.column("text")), labels, strict=True):
                present = np.zeros(CELLS, bool)
                for cells in _cells(text):
                    present[cells] = True
                counts[0] += present
                counts[1:][row] += present
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])
    return batches


def _present(column: pa.Array, slots: np.ndarray) -> np.ndarray:
    """Which of the chosen cells each text has; ``slots`` gives a cell's feature number or the spare last one."""
    out = np.zeros((len(column), FEATURES + 1), bool)
    for row, text in zip(out, _texts(column), strict=True):
        for cells in _cells(text):
            row[slots[cells]] = True
    return out[:, :FEATURES]


def _featurize(slots: np.ndarray, categories: tuple[str, ...]):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = np.packbits(_present(part.column("text"), slots), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in bits], pa.binary()), *[part.column(c) for c in categories]], ["bits", *categories])
    return batches


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 2.0, steps: int = 250) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    y = y.astype(np.float32)
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # the largest eigenvalue bounds the step
        direction = x.T @ (x @ direction)
        size = float(np.linalg.norm(direction))
        direction /= size or 1.0
    rate = 1 / (0.25 * size + penalty)
    held = np.full(x.shape[1], penalty, np.float32)
    held[-1] = 0
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (p - y) + held * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: the feature number of each cell, and each category's weights."""

    categories: tuple[str, ...]
    slots: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        x = _present(column, self.slots).astype(np.float32)
        for w in self.weights:
            x = np.hstack([x, _probability(x, w)[:, None].astype(np.float32)])
        return x[:, FEATURES:]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, *, training_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Fit the chain on ``docs(doc_id, text)`` and ``labels(doc_id, <categories>)``, whose categories hold 0 or 1.

    At most ``training_rows`` labels are used; those with a null are left out. The sample is small enough
    to be sent to every task, so the documents don't move. The features are the
    n-gram cells whose presence tells most about a category. A later model is trained on probabilities
    that models of the other folds gave, so it learns how far to trust them on new texts. Without
    labelled rows every probability is 0.5.
    """
    drawn = (labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").drop("doc_id").repartition(8)
    sample = sample.persist()
    try:
        counts = np.zeros((len(categories) + 1, CELLS), np.int64)
        for row in sample.mapInArrow(_count_cells(categories), "counts binary").toLocalIterator():
            counts += np.frombuffer(row["counts"], np.int32).reshape(counts.shape)
        rows = np.array(sample.agg(F.count("*"), *[F.sum(c) for c in categories]).first(), float)
        slots = _choose(counts, rows)
        table = sample.mapInArrow(_featurize(slots, categories), "bits binary, " + ", ".join(f"{c} int" for c in categories)).toArrow()
    finally:
        sample.unpersist()
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(-1, FEATURES // 8)
    order = np.lexsort(bits.T)  # the same models whatever order the rows come in
    x = np.unpackbits(bits[order], axis=1).astype(np.float32)
    fold = np.arange(len(x)) % FOLDS
    weights = []
    for c in categories:
        y = table.column(c).to_numpy()[order]
        weights.append(fit_linear(x, y) if len(x) else np.zeros(x.shape[1] + 1, np.float32))
        unseen = np.zeros((len(x), 1), np.float32)
        if c != categories[-1]:
            for k in range(FOLDS):
                if (fold == k).any() and (fold != k).any():
                    unseen[fold == k, 0] = _probability(x[fold == k], fit_linear(x[fold != k], y[fold != k]))
        x = np.hstack([x, unseen])
    return ToxicityChain(tuple(categories), slots, tuple(weights))


def _choose(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Give feature numbers to the cells with the highest chi-squared statistic, the same share for each category."""
    slots = np.full(CELLS, FEATURES, np.int16)
    taken = 0
    for k in range(1, len(counts)):
        total, positive = rows[0], rows[k] or 0
        expected = counts[0] * positive / max(total, 1)
        spread = expected * (1 - positive / max(total, 1)) * (1 - counts[0] / max(total, 1))
        score = np.where(counts[0] > 2, (counts[k] - expected) ** 2 / np.maximum(spread, 0.5), 0)
        score[slots < FEATURES] = -1
        share = FEATURES * k // (len(counts) - 1) - taken
        best = np.argsort(-score, kind="stable")[:share]
        slots[best] = np.arange(taken, taken + share)
        taken += share
    return slots


def score_toxicity(docs: DataFrame, chain: ToxicityChain, *, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``<category>_probability`` for each category and ``is_toxic``, whether the last one reaches ``threshold``.

    Whole texts are read. A null text counts as empty. All other columns and all rows stay as they are;
    columns of the input with the new names are replaced. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    added = [f"{c}_probability" for c in chain.categories]
    docs = docs.drop(*added, "is_toxic")
    schema = StructType([*docs.schema.fields, *[StructField(c, DoubleType()) for c in added], StructField("is_toxic", BooleanType())])
    names = [f.name for f in schema]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            p = shared.value.probabilities(part.column(text_col)).astype(float)
            yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(x) for x in p.T], pa.array(p[:, -1] >= threshold)], names)

    return docs.mapInArrow(batches, schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's category probabilities, and whether it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, fit_chain(docs, read_table(spark, folder, "labels"))).drop("text")
