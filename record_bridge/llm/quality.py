"""Text quality by naive Bayes support vectors: a linear classifier on n-grams scaled by how much each tells alone.

An n-gram's presence counts as the logarithm of the ratio in which good and bad training texts have it. On
these scaled indicators a linear model with hinge loss is fitted by dual coordinate descent. The n-grams
are those of the words, and those of the words' shapes: letter case, digits and signs, and whether a word
repeats the one before it. Shapes recognise tables, shouting and stuttering in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from record_bridge.llm.words import mix, word_hashes
from record_bridge.sources.tables import read_table

#: Labelled texts that the model is fitted on, drawn by a hash of their id.
TRAINING_ROWS = 6000
CELLS = 1 << 18
WORD_GRAMS, SHAPE_GRAMS = 2, 3
#: How much one training text may pull on the model.
COST = 1.0
FOLDS = 4
THRESHOLD = 0.3
#: Rows whose words are hashed together.
_ROWS = 500

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = 1
_SHAPE[ord("0"):ord("9") + 1] = ord("0")
_SHAPE[[0x20, *range(0x09, 0x0E)]] = ord(" ")


def _shapes(column: pa.Array) -> pa.Array:
    """Each text with every run of letters, digits, spaces or equal signs as one character."""
    column = pa.concat_arrays([column])  # without an offset
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1)
    data = _SHAPE[np.frombuffer(column.buffers()[2] or b"", np.uint8)[: ends[-1]]]
    kept = np.ones(len(data), bool)
    kept[1:] = data[1:] != data[:-1]
    kept[ends[:-1][ends[:-1] < len(data)]] = True
    places = np.append(0, np.cumsum(kept))[ends]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[kept]))


def _grams(tokens: np.ndarray, last: np.ndarray, longest: int, salt: int) -> list[np.ndarray]:
    """The hash cell of the n-gram that begins at each token, for each length; -1 where the text ends before it does."""
    out, joined = [], tokens.copy()
    for n in range(1, longest + 1):
        if n > 1:
            joined[: len(tokens) - n + 1] = mix(joined[: len(tokens) - n + 1] * np.uint64(3) + tokens[n - 1:])
        cells = (mix(joined + np.uint64(salt + n)) % np.uint64(CELLS)).astype(np.int32)
        out.append(np.where(np.arange(len(tokens)) + n <= last, cells, -1))
    return out


def text_cells(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hash cells of its n-grams, each once; none for null texts and texts without words."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    for at in range(0, len(column), _ROWS):
        part = column.slice(at, _ROWS)
        words, begins = word_hashes(part)
        shapes, _ = word_hashes(_shapes(part))
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[begins[:-1][begins[:-1] < len(words)]] = False
        last = np.repeat(begins[1:], np.diff(begins))
        grams = np.stack([*_grams(words, last, WORD_GRAMS, 0), *_grams(shapes + again, last, SHAPE_GRAMS, 100)])
        for low, high in zip(begins[:-1].tolist(), begins[1:].tolist()):
            cells = np.unique(grams[:, low:high])
            yield cells[np.searchsorted(cells, 0):]


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Each cell's share of good texts over its share of bad ones, as a logarithm; 0 for cells that no text has."""
    share = []
    for label in (True, False):
        counts, rows = np.zeros(CELLS), max(int((good == label).sum()), 1)
        for cells, g in zip(texts, good):
            if g == label:
                counts[cells] += 1
        share.append((counts + rows / len(good)) / rows)
    return np.log(share[0] / share[1])


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, cost: float = COST, rounds: int = 40) -> np.ndarray:
    """The weights with the least hinge loss on sparse ``rows`` (cells, values), by dual coordinate descent.

    One training text's multiplier is solved for at a time. The last weight is the constant.
    """
    w, pull = np.zeros(CELLS + 1), np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    size = np.array([values @ values + 1 for _, values in rows])
    draw = np.random.default_rng(5)
    for _ in range(rounds):
        largest = 0.0
        for i in draw.permutation(len(rows)):
            cells, values = rows[i]
            slope = sign[i] * (w[cells] @ values + w[-1]) - 1
            new = min(max(pull[i] - slope / size[i], 0.0), cost)
            change = new - pull[i]
            if change:
                w[cells] += change * sign[i] * values
                w[-1] += change * sign[i]
                pull[i] = new
                largest = max(largest, abs(change))
        if largest < 1e-3 * cost:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights of the cells, and the curve from a text's margin to its probability."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    constant: float

    def scale(self, cells: np.ndarray) -> np.ndarray:
        """The text's indicators times their ratios, as a vector of length one, so that long texts don't weigh more."""
        values = self.ratios[cells]
        return values / (np.sqrt(values @ values) or 1.0)

    def margin(self, cells: np.ndarray) -> float:
        return float(self.weights[cells] @ self.scale(cells) + self.weights[-1])

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.constant, -30, 30)))


def _fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    model = QualityModel(log_count_ratios(texts, good), np.zeros(CELLS + 1), 1.0, 0.0)
    return QualityModel(model.ratios, fit_hinge([(cells, model.scale(cells)) for cells in texts], good), 1.0, 0.0)


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and constant of the logistic curve through the margins, with targets drawn in so that it stays finite."""
    above = good.sum()
    target = np.where(good, (above + 1) / (above + 2), 1 / (len(good) - above + 2))
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        at += step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, *, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, quality)``, where 1 is good; rows with a null label are left out.

    At most ``training_rows`` labels are used, and what the driver receives of a text is never longer than
    one bit per cell. The margins that the probabilities rest on come from models that have
    not seen the text. Without labelled texts every probability is 0.5.
    """
    drawn = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            packed = []
            for cells in text_cells(part.column("text")):
                bits = np.zeros(CELLS // 8 if len(cells) * 32 > CELLS else 0, np.uint8)
                if len(bits):
                    np.bitwise_or.at(bits, cells >> 3, (1 << (cells & 7)).astype(np.uint8))
                packed.append(b"b" + bits.tobytes() if len(bits) else b"c" + cells.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column("quality")], ["cells", "quality"])

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    table = sample.mapInArrow(read, "cells binary, quality int").toArrow()
    rows = sorted(zip(table.column("cells").to_pylist(), table.column("quality").to_pylist()))  # the same model in any order
    good = np.array([q == 1 for _, q in rows], bool)
    texts = [np.frombuffer(c, np.int32, offset=1) if c[:1] == b"c"
             else np.flatnonzero(np.unpackbits(np.frombuffer(c, np.uint8, offset=1), bitorder="little")).astype(np.int32) for c, _ in rows]
    if not texts:
        return QualityModel(np.zeros(CELLS), np.zeros(CELLS + 1), 0.0, 0.0)
    fold = np.random.default_rng(7).permutation(len(texts)) % FOLDS
    unseen = np.zeros(len(texts))
    for k in range(FOLDS):
        if (fold == k).any() and (fold != k).any():
            model = _fit([t for t, f in zip(texts, fold) if f != k], good[fold != k])
            unseen[fold == k] = [model.margin(t) for t, f in zip(texts, fold) if f == k]
    model = _fit(texts, good)
    return QualityModel(model.ratios, model.weights, *_curve(unseen, good))


def score_quality(docs: DataFrame, model: QualityModel, *, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability that the whole text is good.

    Null and empty texts get that of a text without any n-gram. All rows and other columns stay as they
    are; a column that is already called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(*[c for c in docs.columns if c != name])
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            margins = np.array([shared.value.margin(cells) for cells in text_cells(part.column(text_col))], float)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.probability(margins))], schema.names)

    return docs.mapInArrow(batches, schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels; the documents of the others are held out.

    The fifth is chosen by a checksum of the id. A null id counts as held out.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
