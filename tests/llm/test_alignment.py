"""Token alignment against a byte-by-byte version, cuts of the merge, and odd texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from helpers import sf_dir
from record_bridge.llm import alignment
from record_bridge.llm.alignment import add_link_counts, align_texts, aligned_tokens, merge_path, overlaps, pair_counts
from record_bridge.llm.scratch import Scratch

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("piece", [1, 3, 7, 1000])
def test_every_cut_gives_the_same_overlaps(piece):
    # made-up ends that finish together
    draw = np.random.default_rng(piece)
    for _ in range(50):
        a, b = (np.append(np.sort(draw.choice(99, draw.integers(0, 60), replace=False)), 99) for _ in range(2))
        found = overlaps(a, b, piece)
        assert (found.b_at == [np.flatnonzero(b >= x)[0] for x in a]).all()
        assert (found.common == np.isin(b, a)).all()
        assert (found.a_at[~found.common] == [np.flatnonzero(a >= x)[0] for x in b[~found.common]]).all()
        sizes = np.diff(merge_path(a, b, piece))
        assert (sizes >= 0).all() and (sizes <= piece).all()


def plain(text):
    """A text's token pairs and groups, found by marking every byte."""
    pair = alignment.tokenizer_pair(*FILES)
    a, b = pair.a, pair.b
    if not text:
        return [], ""
    x, y = a.encode([" " + text])[0], b.encode([" " + text])[0]
    marks = [[k for k, t in enumerate(ids) for _ in side.bytes[t]] for side, ids in ((a, x), (b, y))]
    whole = " " + text
    if any(b"".join(side.bytes[t] for t in ids) != whole.encode() for side, ids in ((a, x), (b, y))):
        return [], ""
    pairs = sorted(set(zip(*marks)))
    groups, i, j = [], 0, 0
    for at in range(len(marks[0])):
        if at + 1 == len(marks[0]) or (marks[0][at] != marks[0][at + 1] and marks[1][at] != marks[1][at + 1]):
            groups.append(",".join(map(str, x[i:marks[0][at] + 1])) + "|" + ",".join(map(str, y[j:marks[1][at] + 1])))
            i, j = marks[0][at] + 1, marks[1][at] + 1
    return [(x[i], y[j]) for i, j in pairs], ";".join(groups)


# made-up texts: other scripts, special tokens' names, control characters, white space, a repeated and a long one
TEXTS = ["Hello, world!", "Hello, world!", "", None, " ", "\n\n\tx  y ", "naïve Straße 東京 🙂 ▁ <s> <|endoftext|> <0x41>", "a\x00b", "ﬁ ́", "word " * 3000,
         "it's  two \u00a0 spaces\u2003here \x1c x\n y\r\n  z", " 'll we'll ' s"]


def test_cutting_texts_into_words_changes_no_token(spark):
    pair = alignment.tokenizer_pair(*FILES)
    texts = [r.text for r in spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").collect() if r.text] + [t for t in TEXTS if t]
    whole = [(x, y) for x, y in zip(pair.a.encode([" " + t for t in texts]), pair.b.encode([" " + t for t in texts]))]
    for (x, y), got in zip(whole, pair.encode(texts)):
        assert got is None or (x == got[0].tolist() and y == got[1].tolist())


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 5, 0])
def test_figures_equal_a_byte_by_byte_version(spark, frequent):
    docs = spark.createDataFrame([(k % 9, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    scratch = Scratch(spark, "test")
    aligned = scratch.write(align_texts(docs.repartition(3), *FILES).selectExpr("*", "monotonically_increasing_id() as _row"), "links")
    counts = scratch.write(pair_counts(aligned, 32_000), "counts")
    got = sorted(tuple(r) for r in add_link_counts(aligned, counts, scratch, frequent=frequent).select(
        "doc_id", "n_links", "n_groups", "n_best", "count_sum", "groups_sha256").collect())
    links = [plain(t) for t in TEXTS]
    times = Counter(p for pairs, _ in links for p in pairs)
    most = {b: max(n for (_, y), n in times.items() if y == b) for _, b in times}
    want = [(k % 9, len(pairs), len(groups.split(";")) if groups else 0, sum(times[p] == most[p[1]] for p in pairs), sum(times[p] for p in pairs),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for k, (pairs, groups) in enumerate(links)]
    assert got == sorted(want)


def test_the_query_returns_every_document(spark):
    got = aligned_tokens(spark, sf_dir("odd"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert got.count() == spark.read.parquet(sf_dir("odd") + "/documents.parquet").count()


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_tokens(spark, str(tmp_path)).count() == 0
