"""Embedding whitening: principal components by Golub-Kahan-Lanczos bidiagonalisation.

Each step multiplies the centred vectors X by a direction v and the result back by X transposed, in one
pass over the rows. A direction on the row side is always X times a short vector, so only numbers as
long as an embedding reach the driver, and both sides can be kept orthogonal to all earlier directions there.
The steps turn X into a small matrix with two diagonals, whose singular values are the deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from record_bridge.llm.scratch import Scratch
from record_bridge.sources.tables import read_table

COMPONENTS = 32
#: A component whose variance is a smaller share of the largest one's is rounding noise and is left out.
NEGLIGIBLE = 1e-12


def usable(vector: Column) -> Column:
    """True for a vector with entries that are all present and finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column without nulls, all of one length, as a matrix of doubles."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _summed(table: DataFrame, value: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``value(batch)`` over a table: one array of ``size`` doubles leaves each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += value(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = table.mapInArrow(add, "total binary").toArrow().column("total").to_pylist()
    # the same sum in whatever order the tasks end
    return np.sum(sorted((np.frombuffer(p) for p in parts), key=lambda p: p.tobytes()), axis=0) if parts else np.zeros(size)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: subtract ``shift`` and then ``rest``, project on ``components``, divide by ``deviations``.

    The mean has two parts so that large numbers lose no digits. ``explained`` is each component's share of
    the total variance, ``identity_error`` how far the whitened rows' covariance is from the identity.
    """

    rows: int
    shift: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.shift) - self.rest) @ (self.components / self.deviations)


def _bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Right directions V and the upper bidiagonal B with X V = U B, given ``product(w)``, which is X'(X w)."""
    draw = np.random.default_rng(11)
    v, w, back = np.zeros((size, steps)), np.zeros((size, steps)), np.zeros((size, steps))  # U = X w, back = X'U
    b = np.zeros((steps, steps))
    ahead, link, scale = draw.standard_normal(size), 0.0, 0.0
    for k in range(steps):
        for _ in range(2):
            ahead -= v[:, :k] @ (v[:, :k].T @ ahead)
        v[:, k] = ahead / np.linalg.norm(ahead)
        step = v[:, k] - (link * w[:, k - 1] if k else 0)
        image = product(step)
        for _ in range(2):
            along = w[:, :k].T @ image
            step, image = step - w[:, :k] @ along, image - back[:, :k] @ along
        length = np.sqrt(max(step @ image, 0.0))
        scale = max(scale, length)
        if length > 1e-13 * scale:
            w[:, k], back[:, k], b[k, k] = step / length, image / length, length
        ahead = back[:, k] - b[k, k] * v[:, k]
        ahead -= v[:, : k + 1] @ (v[:, : k + 1].T @ ahead)
        link = np.linalg.norm(ahead)
        if link <= 1e-13 * scale:  # these directions are complete: go on with a new one
            ahead, link = draw.standard_normal(size), 0.0
        if k + 1 < steps:
            b[k, k + 1] = link
    return v, b


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS, steps: int | None = None) -> Whitening | None:
    """Fit on all of ``column``, whose vectors must be :func:`usable` and of one length; None for an empty table.

    As many steps as a vector has entries give every component to double precision. For very long vectors
    fewer ``steps`` give the leading components approximately. Components without variance are left out,
    so there may be fewer than asked for, and none where all vectors are equal.
    """
    spark = vectors.sparkSession
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    size = first[0]
    sums = _summed(vectors.select(column), lambda b: np.append(_matrix(b.column(0)).sum(0), b.num_rows), size + 1)
    n = int(sums[-1])
    shift = (sums[:-1] / n).astype(np.float32).astype(np.float64)  # few digits, so that subtracting it is exact

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([(_matrix(batch.column(0)) - shift).tobytes()], pa.binary())], ["block"])

    scratch = Scratch(spark, "whitening")
    shifted = scratch.write(vectors.select(column).mapInArrow(blocks, "block binary"), "blocks", compression="none")

    def over_blocks(value: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
        def each(batch: pa.RecordBatch) -> np.ndarray:
            return sum(value(np.frombuffer(x.as_buffer()).reshape(-1, size)) for x in batch.column(0))
        return _summed(shifted, each, length)

    rest = over_blocks(lambda x: x.sum(0), size) / n

    def product(w: np.ndarray) -> np.ndarray:
        def value(x: np.ndarray) -> np.ndarray:
            x = x - rest
            return (x @ w) @ x
        return over_blocks(value, size)

    v, b = _bidiagonalise(product, size, min(steps or size, size))
    _, singular, right = np.linalg.svd(b)
    kept = singular[:components] ** 2 > NEGLIGIBLE * max(singular[0] ** 2, np.finfo(float).tiny)
    directions = (v @ right.T)[:, :components][:, kept]
    deviations = singular[:components][kept] / np.sqrt(n)
    k = len(deviations)

    def moments(x: np.ndarray) -> np.ndarray:
        x = x - rest
        z = x @ (directions / deviations)
        return np.concatenate([(z.T @ z).ravel(), z.sum(0), [np.square(x).sum()]])

    found = over_blocks(moments, k * k + k + 1)
    scratch.drop("blocks")
    mean = found[k * k:-1] / n
    error = np.abs(found[:k * k].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max(initial=0.0)
    return Whitening(n, shift, rest, directions, deviations, deviations ** 2 / max(found[-1] / n, np.finfo(float).tiny), float(error))


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add ``name``: the coordinates of ``column`` on the components, as an array of doubles with unit variance each.

    The vectors must be usable and as long as those that the model was fitted on. Rows and other columns
    stay as they are; a column that is already called ``name`` is replaced.
    """
    vectors = vectors.select(*[c for c in vectors.columns if c != name])
    schema = StructType([*vectors.schema.fields, StructField(name, ArrayType(DoubleType()))])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            z = model.apply(_matrix(part.column(column))) if part.num_rows else np.zeros((0, len(model.deviations)))
            ends = pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(z.ravel()))], schema.names)

    return vectors.mapInArrow(batches, schema)


RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened coordinates, one row per component, with the figures of the fit.

    The entries are counted in whole 64ths, with a large offset that whitening must take out again.
    ``deviation`` is the vector's exact squared distance from the mean, times the square of the row count;
    one beyond 64 bits is an error. Null vectors and those with missing or non-finite entries are left out,
    and so are vectors of another length than most. Repeated ids are separate rows.
    """
    rows = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    length = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return spark.createDataFrame([], RESULT)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    points = rows.where(F.size("embedding") == length["size"]).select("vec_id", whole.alias("x"))
    model = fit_whitening(points, "x")
    sums = points.agg(*[F.sum(F.col("x")[i]) for i in range(length["size"])]).first()
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: x * model.rows - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    coordinates = whiten(points.select("vec_id", "x", deviation.alias("deviation")), "x", model).drop("x")
    return coordinates.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
