"""Pack documents into training sequences, with similar documents side by side.

A document's token counts are hashed and projected to three dimensions. A Hilbert curve through that
space visits neighbouring points one after the other, so the order along the curve brings documents of
one language or subject together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from record_bridge.llm.running import running_totals
from record_bridge.llm.scratch import Scratch
from record_bridge.llm.tokens import encoder, text_bytes
from record_bridge.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_ID = 2
DIMENSIONS = 3
BITS = 16
_HASHED = 4096
_PROJECTION = np.random.default_rng(5).standard_normal((_HASHED, DIMENSIONS)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position along the Hilbert curve of each row of whole-number coordinates below ``2**bits``.

    From the top bit down, the curve's cell at each level is reflected or has two axes exchanged to
    match its neighbour; undoing this leaves a Gray code, whose bits interleave into the position.
    """
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(axes):
            mirrored = (x[axis] & bit) > 0
            exchanged = np.where(mirrored, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(mirrored, below, exchanged)
            x[axis] ^= exchanged
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def _place(ids: np.ndarray) -> np.ndarray:
    """The hashed token vector's mean projection, squeezed into the curve's cube."""
    counts = np.bincount(ids % _HASHED, minlength=_HASHED).astype(np.float32)
    centre = counts @ _PROJECTION / max(1, len(ids))
    return ((0.5 + np.arctan(4 * centre) / np.pi) * ((1 << BITS) - 1)).astype(np.int64)


def _tokenize(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for part in parts:
            ids = [encode(text) + end for text in text_bytes(part.column("text"))]
            points = np.array([_place(np.frombuffer(x, "<u4")) for x in ids], np.int64).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(hilbert_keys(points)), pa.array(ids, pa.binary())],
                ["doc_id", "doc_tokens", "curve", "token_ids"])
    return batches


def pack(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
         sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut the documents, in curve order, into sequences of ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id, start, length, token_ids, doc_tokens, sequence_id, offset``.
    ``token_ids`` holds little-endian unsigned 32-bit numbers. Every document ends with ``end_id``. A
    document that meets the end of a sequence continues in the next, so only the last sequence can be
    short. Its place follows from a running total of tokens over the whole range-sorted table.

    The name of a special token in a text gives that token. Null and empty texts consist of the end token. Each row is packed, also where ids or whole rows
    repeat or an id is null. An empty table gives no pieces. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    tokenized = plain.mapInArrow(_tokenize(tokenizer_path, end_id), "doc_id long, doc_tokens long, curve long, token_ids binary")
    tokenized = scratch.write(tokenized.withColumn("row", F.monotonically_increasing_id()), "tokenized")
    placed = running_totals(tokenized.drop("token_ids"), scratch, groups=[], order=["curve", "doc_id", "row"],
                            size="doc_tokens", total="position")
    room = F.lit(sequence_length)
    first = F.floor(F.col("position") / room)
    last = F.floor((F.col("position") + F.col("doc_tokens") - 1) / room)
    begin = F.greatest(F.col("position"), F.col("sequence_id") * room)
    finish = F.least(F.col("position") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * room)
    return (
        placed.select("row", "position").join(tokenized, "row")
        .withColumn("sequence_id", F.explode(F.sequence(first, last)))
        .withColumn("start", begin - F.col("position")).withColumn("length", finish - begin)
        .select("doc_id", "start", "length",
                F.substring("token_ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("token_ids"),
                "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * room).alias("offset"))
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, with a checksum in place of the token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
