import random
import re
from math import comb

import pyarrow as pa

from record_bridge.llm.near_dups import COORDINATES, MATCHES, SAME_BITS, family_pairs, near_duplicates
from record_bridge.llm.words import shingle_sets


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if len(words) >= width else {tuple(words)}


def brute_groups(rows, width):
    sets = [(i, shingles(t, width)) for i, t in rows]
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for k, (i, a) in enumerate(sets):
            for j, b in sets[:k]:
                if a and b and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), label[i], label[i] == i) for i, s in sets}


def test_groups_match_all_pairs(spark):
    random.seed(4)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(40):
        base = random.choices(words, k=random.choice([3, 12, 60, 250]))
        for _ in range(random.choice([1, 1, 2, 6])):
            copy = list(base)
            for at in random.sample(range(len(copy)), len(copy) // random.choice([12, 20, 40])):
                copy[at] = random.choice(words)
            rows.append((len(rows), " ".join(copy)))
    crowd = random.choices(words, k=120)
    for _ in range(60):  # copies that are nearer to their original than to each other
        copy = list(crowd)
        for at in random.sample(range(120), 6):
            copy[at] = random.choice(words)
        rows.append((len(rows), " ".join(copy)))
    for width in (2, 5):
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_groups(rows, width)


def test_a_crowd_is_not_paired_with_documents_that_just_miss_the_threshold(spark):
    random.seed(6)
    hub = set(range(150))
    sets = {}
    for i in range(1, 401):
        gone = random.choice([3, 8, 15, 18, 22])
        kept = set(random.sample(sorted(hub), 150 - gone - random.choice([0, 0, 0, 10])))
        sets[i] = kept | set(random.choices(range(1000, 5000), k=gone))
    for i in range(401, 441):  # near copies of documents that miss the threshold
        sets[i] = set(random.sample(sorted(sets[i - 400]), len(sets[i - 400]) - 5)) | {10_000 + i}

    def alike(x, y):
        return 100 * len(x & y) >= 80 * len(x | y)

    linked = {i: alike(s, hub) for i, s in sets.items()}
    rows = [(i, -1, 0 if linked[i] else i, len(s), len(s & hub), linked[i], sorted(s - hub)) for i, s in sets.items()]
    compared = spark.createDataFrame(rows, "doc_id long, hub long, component_id long, n long, shared long, linked boolean, extra array<long>")
    got = {(min(r), max(r)) for r in family_pairs(compared, 80).collect()}
    apart = [(i, j) for i in sets for j in sets if i < j and not (linked[i] and linked[j])]
    links = {(i, j) for i, j in apart if alike(sets[i], sets[j])}
    assert links and links <= got
    assert len(got) < len(apart) / 10


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "long " * 30_000), (7, "long " * 40_000), (8, "É"), (9, "é")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width=2).collect()}
    assert got == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6), 8: (1, 8), 9: (1, 9)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_word_rules():
    texts = ["a b c", "A b\x0bC ", None, "", "x y", "a b"]
    found = [tuple(s) for s in shingle_sets(pa.array(texts), 2)]
    assert found[0] == found[1] and len(found[0]) == 2
    assert [len(s) for s in found] == [2, 2, 0, 0, 1, 1]
    assert found[5][0] in found[0]


def test_links_at_the_threshold_are_rarely_lost():
    def fewer(least, share):
        return sum(comb(COORDINATES, k) * share**k * (1 - share)**(COORDINATES - k) for k in range(least))

    assert fewer(MATCHES, 0.8) + fewer(SAME_BITS, 0.8 + 0.2 / 4) < 1 / 100_000
