import hashlib
import random

from record_bridge.llm.fingerprints import edit_resistance, fingerprint_documents, with_matches


def test_edits_and_neighbours(spark):
    random.seed(2)
    words = [f"word{k}" for k in range(500)]
    rows = [(k * 7 % 101, " ".join(random.choices(words, k=random.choice([1, 3, 5, 40, 400])))) for k in range(101)]
    rows += [(200, None), (201, ""), (202, "é😀"), (203, rows[0][1]), (204, "very long text " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in edit_resistance(fingerprint_documents(docs)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(order):
        following = order[(k + 1) % len(order)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        if text == following:
            assert got[i].near_next == 1
        if len(text.split()) == 400:
            assert 0.15 < got[i].near_edited < 0.65 and got[i].near_next < 0.1
    assert got[203].fingerprint == got[rows[0][0]].fingerprint
    assert got[200].fingerprint == got[201].fingerprint == ""
    assert len(got[204].fingerprint) > 8 * 49_000  # every anchor of the text


def plain_anchors(text):
    """Runs of five words whose least pair stands at an end, found word by word; words stand for their hashes' order."""
    words = text.split()
    return [k for k in range(len(words) - 4) if min(PAIRS[words[k], words[k + 1]], PAIRS[words[k + 3], words[k + 4]])
            <= min(PAIRS[words[k + 1], words[k + 2]], PAIRS[words[k + 2], words[k + 3]])]


PAIRS = {}


def test_anchors_equal_a_word_by_word_version(spark):
    random.seed(8)
    words = [f"w{k}" for k in range(30)]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    PAIRS.update({(r.a, r.b): r.h for r in pairs.selectExpr("a", "b", "xxhash64(xxhash64(a), xxhash64(b)) h").collect()})
    texts = [" ".join(random.choices(words, k=n)) for n in (5, 6, 60, 700)]
    rows = fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert [x & ((1 << 31) - 1) for x in r.anchors] == (plain_anchors(texts[r.doc_id]) or [0])


def test_few_rows(spark):
    one = spark.createDataFrame([(5, "only this text")], "doc_id long, text string")
    row = edit_resistance(fingerprint_documents(one)).first()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"only thonly th").hexdigest()
    assert edit_resistance(fingerprint_documents(one.limit(0))).count() == 0


def test_shared_passages_are_located_in_order(spark):
    random.seed(3)
    a, b, first, second = ([f"{name}{random.random()}" for _ in range(n)] for name, n in (("a", 20_000), ("b", 20_000), ("p", 40), ("q", 60)))
    texts = [a[:9000] + first + a[9000:] + second, b[:50] + first + b[50:15_000] + second + b[15_000:], second + b[:500] + first]
    docs = fingerprint_documents(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"))
    x, y = (docs.selectExpr(f"doc_id {i}", f"anchors {i}_anchors") for i in "xy")
    got = {(r.x, r.y): r.m for r in with_matches(x.join(y, x.x < y.y), "x_anchors", "y_anchors", "m").collect()}
    assert {m.b - m.a for m in got[0, 1]} == {50 - 9000, 15_040 - 20_040}
    assert [m.a for m in got[0, 1]] == sorted(m.a for m in got[0, 1]) and len(got[0, 1]) > 25
    assert {m.b - m.a for m in got[0, 2]} == {-20_040}  # the passages are swapped, so only the longer one is in order
