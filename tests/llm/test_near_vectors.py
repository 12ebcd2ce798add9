import numpy as np

from record_bridge.llm.near_vectors import close_pairs, near_vectors


def brute(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    label = np.arange(len(x))
    while True:
        new = np.minimum(label, np.where(close, label[None, :], len(x)).min(axis=1))
        if (new == label).all():
            return close.sum(axis=1), label
        label = new


def clustered(seed, n, width=16):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((n // 10, width))
    spread = random.choice([0.01, 0.2, 0.35, 1], (n, 1))
    return centres[random.integers(0, len(centres), n) // 2] + spread * random.standard_normal((n, width))


def test_tree_walk_finds_exactly_the_close_pairs():
    x = clustered(1, 1500)
    x[:400] = x[0] + 0.02 * np.random.default_rng(0).standard_normal((400, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links, labels = close_pairs(unit, np.ones(len(x)), 0, 0.9)
    want_links, want_labels = brute(x)
    assert (links == want_links).all() and (labels == want_labels).all()
    across, _ = close_pairs(unit, np.ones(len(x)), 600, 0.9)
    close = unit @ unit.T >= 0.9
    assert (across == np.concatenate((close[:600, 600:].sum(axis=1), close[600:, :600].sum(axis=1)))).all()


def test_groups_match_all_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("record_bridge.llm.near_vectors.BLOCK", 100)
    x = clustered(3, 600).astype(np.float32)
    x[500:560] = x[7]
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<float>, v int")
    links, labels = brute(x.astype(float))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect()}
    assert got == {k: (int(links[k]), int(labels[k]), labels[k] == k) for k in range(len(x))}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [2.0]), (9, [1e200, 1.0]), (10, [0.0, -1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    assert got == {**{k: (0, k) for k in (1, 2, 3, 4, 5, 6, 10)}, 7: (2, 7), 8: (2, 7), 9: (2, 7)}
    assert near_vectors(vectors.limit(0)).count() == 0
    assert near_vectors(vectors.where("vec_id < 4")).count() == 3
