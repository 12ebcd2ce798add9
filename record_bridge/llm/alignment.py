"""Cross-tokenizer alignment: which tokens of one tokenizer cover which tokens of another, by merge-path partitioning.

Both tokenizers cut the same bytes, so their tokens are two increasing lists of end offsets. Merging them
gives every overlap: between two neighbouring ends lies exactly one pair of tokens. The merge is cut on diagonals,
where a binary search tells how many ends of either list come first. The pieces are equal in work, however the
tokens fall, and need nothing from each other. Where both lists end together a group of tokens is complete;
groups that reach over a cut are put together by those common ends.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from record_bridge.llm.scratch import Scratch
from record_bridge.llm.tokens import text_bytes
from record_bridge.sources.tables import read_table

#: Ends merged at once.
PIECE = 1 << 16
#: Text bytes tokenized at once; a longer text is one chunk.
CHUNK = 1 << 20
#: Token pairs whose counts are sent to every task; the counts of all others are joined.
FREQUENT = 1_000_000
#: Characters of words whose tokens a worker remembers.
REMEMBERED = 10_000_000
#: Links counted together before their sums are passed on.
_COUNTED = 1 << 21


class ByteLevelTokens:
    """Tokens of a byte-level ``tokenizers`` file, which stands for each byte by a printable character."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # the others follow from U+0100 on
        others = [b for b in range(256) if b not in plain]
        byte_of = {**{chr(b): b for b in plain}, **{chr(0x100 + k): b for k, b in enumerate(others)}}
        size = self.tokenizer.get_vocab_size()
        self.bytes = [bytes(byte_of[c] for c in self.tokenizer.id_to_token(i) if c in byte_of) for i in range(size)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, which begins with a space."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """Tokens of a ``sentencepiece`` model that begins every text with a space itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, which begins with a space."""
        return self.model.encode([t[1:] for t in texts], num_threads=1)


#: Where a single space stands between other characters, both tokenizers begin a new token.
_WORD = re.compile(r"(?<=\S)(?= \S)")


class TokenizerPair:
    """The ids that two tokenizers give the same texts, each word being tokenized once."""

    def __init__(self, a: str, b: str):
        self.a, self.b = ByteLevelTokens(a), PieceTokens(b)
        self.printer = _Printer(len(self.a.bytes), len(self.b.bytes))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        for word, x, y in zip(words, self.a.encode(words), self.b.encode(words)):
            same = b"".join([self.a.bytes[t] for t in x]) == word.encode() == b"".join([self.b.bytes[t] for t in y])
            self.known[word] = (array("I", x).tobytes(), array("I", y).tobytes()) if same else None
            self.size += len(word)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Both lists of ids for each text with a space before it; None if either doesn't stand for the same bytes."""
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        words = [_WORD.split(" " + t) for t in texts]
        self._learn([w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.known])
        out = []
        for text in words:
            ids = [self.known[w] for w in text]
            out.append(None if None in ids else tuple(np.frombuffer(b"".join([i[k] for i in ids]), np.uintc).astype(np.int64) for k in (0, 1)))
        return out


_loaded: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(a: str, b: str) -> TokenizerPair:
    """This worker's tokenizers, kept between tasks."""
    if (a, b) not in _loaded:
        _loaded[a, b] = TokenizerPair(a, b)
    return _loaded[a, b]


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """How many ends of ``a`` come before each cut of the merge into pieces of ``piece`` ends; equal ends of ``a`` go first."""
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(cuts - len(b), 0), np.minimum(cuts, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(cuts - middle - 1, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low


@dataclass(frozen=True)
class Overlaps:
    """The links of two token lists: for each token of ``a`` the ``b`` token at its end, and for each token of
    ``b`` the ``a`` token at its end. Where both end together (``common``) that is the same link, counted once."""

    b_at: np.ndarray
    a_at: np.ndarray
    common: np.ndarray


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> Overlaps:
    """Merge two increasing lists of ends that finish at the same offset, piece by piece."""
    b_at, a_at = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    common = np.zeros(len(b), bool)
    at = merge_path(a, b, piece)
    size = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    for i, to_i, j, to_j in zip(at[:-1], at[1:], (size - at)[:-1], (size - at)[1:]):
        b_at[i:to_i] = j + np.searchsorted(b[j:to_j], a[i:to_i], "left")
        a_at[j:to_j] = i + np.searchsorted(a[i:to_i], b[j:to_j], "right")
        before = a_at[j:to_j] - 1  # may lie in the piece before
        common[j:to_j] = (before >= 0) & (a[before] == b[j:to_j])
    return Overlaps(b_at, a_at, common)


class _Printer:
    """Writes groups as ``a1,a2|b1;a3|b2``: a token's text depends on its id and on whether its side of the group ends."""

    def __init__(self, a: int, b: int):
        self.a = a
        ids = [f"{i}{end}".encode() for size, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(size)]
        self.texts = np.array(ids, object)
        self.b = b

    def write(self, a_ids: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray, a_group: np.ndarray) -> bytes:
        """``a_group`` and ``b_group`` number each token's group; both are sorted."""
        out = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_last, b_last = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
        out[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group, "left")] = a_ids + self.a * a_last
        out[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = 2 * self.a + b_ids + self.b * b_last
        return b"".join(self.texts[out].tolist())[:-1]


ALIGNED = StructType([StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [StructField("groups_sha256", StringType())])


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, at
            start, size = at, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def _align(texts: list[bytes], pair: TokenizerPair) -> list[tuple[tuple, bytes]]:
    """Each text's figures and its links, as 32-bit codes of the token pair."""
    a, b = pair.a, pair.b
    whole = [i for i, t in enumerate(texts) if t]
    ids = [(i, found) for i, found in zip(whole, pair.encode([texts[i].decode("utf-8", "replace") for i in whole])) if found]
    used, a_ids, b_ids = [i for i, _ in ids], [x for _, (x, _) in ids], [y for _, (_, y) in ids]
    out: list[tuple[tuple, bytes]] = [((0, 0, 0, 0, ""), b"")] * len(texts)
    if not used:
        return out
    a_all, b_all = np.concatenate(a_ids), np.concatenate(b_ids)
    a_size, b_size = (np.fromiter(map(len, side.bytes), np.int64, len(side.bytes)) for side in (a, b))
    found = overlaps(np.cumsum(a_size[a_all]), np.cumsum(b_size[b_all]))  # the texts one after another: all end together
    at_a = a_all * len(b.bytes) + b_all[found.b_at]
    at_b = a_all[np.minimum(found.a_at, len(a_all) - 1)] * len(b.bytes) + b_all
    b_group = np.cumsum(found.common) - found.common
    a_group = b_group[found.b_at]
    i = j = 0
    for text, x, y in zip(used, a_ids, b_ids):
        to_i, to_j = i + len(x), j + len(y)
        alone = ~found.common[j:to_j]
        links = np.concatenate([at_a[i:to_i], at_b[j:to_j][alone]])
        groups = pair.printer.write(x, y, b_group[j:to_j], a_group[i:to_i])
        figures = (len(x), len(y), len(y) - int(alone.sum()), len(links), hashlib.sha256(groups).hexdigest())
        out[text] = figures, links.astype("<u4").tobytes()
        i, j = to_i, to_j
    return out


def align_texts(docs: DataFrame, byte_level_path: str, piece_path: str, *, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by the alignment of the two tokenizers: the fields of ``ALIGNED`` and ``links``.

    ``links`` holds one unsigned 32-bit number per overlapping pair of tokens: the first tokenizer's id times the
    second one's vocabulary size, plus the second one's id. Null and empty texts, and those that either
    tokenizer doesn't give back byte for byte, have no tokens. Rows and other columns stay as they are.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text_col, *ALIGNED.names, "links")]
    schema = StructType([*kept, *ALIGNED.fields, StructField("links", BinaryType())])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level_path, piece_path)
        for part in parts:
            texts = text_bytes(part.column(text_col))
            for low, high in _chunks(texts):
                rows = _align(texts[low:high], pair)
                figures = [pa.array(x, t) for x, t in zip(zip(*[f for f, _ in rows]), [pa.int64()] * 4 + [pa.string()])]
                others = [part.column(f.name).slice(low, high - low) for f in kept]
                yield pa.RecordBatch.from_arrays([*others, *figures, pa.array([x for _, x in rows], pa.binary())], schema.names)

    return docs.mapInArrow(batches, schema)


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token pair is linked, summed over many texts at a time."""
    waiting, size = [], 0

    def sums() -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times.astype(np.int64))], ["pair", "times"])

    for part in parts:
        for links in part.column(0):
            waiting.append(np.frombuffer(links.as_buffer(), "<u4"))
            size += len(waiting[-1])
            if size > _COUNTED:
                yield sums()
                waiting, size = [], 0
    if size:
        yield sums()


def pair_counts(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """``pair, times, best``: each linked pair's count in all texts, and whether no pair with the same second id has more.

    ``vocabulary`` is the second tokenizer's size, which also bounds the number of rows that are joined back.
    """
    counts = aligned.select("links").mapInArrow(_count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    counts = counts.withColumn("second", F.col("pair") % vocabulary)
    most = counts.groupBy("second").agg(F.max("times").alias("most"))
    return counts.join(F.broadcast(most), "second").select("pair", "times", (F.col("times") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, limit: int) -> int:
    """The smallest power of two that at most ``limit`` pairs reach with their counts."""
    sizes = counts.groupBy(F.floor(F.log2("times")).cast("int").alias("size")).count().collect()
    total = 0
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > limit:
            return 1 << (row["size"] + 1)
    return 1


def add_link_counts(aligned: DataFrame, counts: DataFrame, scratch: Scratch, *, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``: its links to a best pair, and the sum of all links' counts.

    ``counts`` comes from :func:`pair_counts`. At most ``frequent`` of them are sent to every task; links to
    rarer pairs meet their counts in a join.
    """
    least = _frequent(counts, frequent)
    known = counts.where(F.col("times") >= least).toArrow().sort_by("pair")
    head = aligned.sparkSession.sparkContext.broadcast(tuple(known.column(c).to_numpy() for c in ("pair", "times", "best")))
    kept = [f for f in aligned.schema.fields if f.name != "links"]
    schema = StructType([*kept, StructField("_best", LongType()), StructField("_sum", LongType())])
    rare_schema = "_row long, pair long, links long"

    def look_up(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = head.value[0]
        at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
        return at, pairs[at] == links if len(pairs) else np.zeros(len(links), bool)

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, times, best = head.value
        for part in parts:
            sums = []
            for links in part.column("links"):
                at, found = look_up(np.frombuffer(links.as_buffer(), "<u4").astype(np.int64))
                sums.append((int(best[at[found]].sum()), int(times[at[found]].sum())))
            columns = [pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], *columns], schema.names)

    def rare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row, links in zip(part.column("_row").to_pylist(), part.column("links")):
                links = np.frombuffer(links.as_buffer(), "<u4").astype(np.int64)
                pairs, n = np.unique(links[~look_up(links)[1]], return_counts=True)
                if len(pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row)), pa.array(pairs), pa.array(n.astype(np.int64))], ["_row", "pair", "links"])

    out = aligned.mapInArrow(add, schema)
    if least > 1:
        left = aligned.select("_row", "links").mapInArrow(rare, rare_schema).join(counts.where(F.col("times") < least), "pair")
        rest = left.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("_more"), F.sum(F.col("links") * F.col("times")).alias("_rest"))
        out = out.join(rest, "_row", "left")
    else:
        out = out.withColumns({"_more": F.lit(0), "_rest": F.lit(0)})
    total = {"n_best": F.col("_best") + F.coalesce("_more", F.lit(0)), "count_sum": F.col("_sum") + F.coalesce("_rest", F.lit(0))}
    return out.withColumns(total).drop("_best", "_sum", "_more", "_rest")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary cover each other in every document.

    Repeated documents count as often as they occur.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    scratch = Scratch(spark, "alignment")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = scratch.write(align_texts(docs, *files).withColumn("_row", F.monotonically_increasing_id()), "links")
    counts = scratch.write(pair_counts(aligned, len(tokenizer_pair(*files).b.bytes)), "counts")
    figures = add_link_counts(aligned, counts, scratch)
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
