from collections import defaultdict

from pyspark.sql import functions as F

from record_bridge.llm.mixing import mix_plan, mixed_documents


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    capped, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return {**capped, **share}
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]


def test_each_source_meets_its_target(spark):
    rows = [(k, "word " * (k % 7 + 1), f"s{k % 5}" if k % 5 else None) for k in range(400)]
    rows += [(1000 + k, "more words here " * 40, "s2") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mix_plan(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = brute_targets(sizes)
    for r in plan:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(plan) == sorted(mix_plan(docs.repartition(3)).collect())

    mixed = mixed_documents(docs, mix_plan(docs))
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).collect()}
    assert all(abs(words[s] - want[s]) <= 1 for s in want)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, size string, n_chars long"
    docs = spark.createDataFrame([(1, None, None, "x", 0), (2, "", "a", "x", 0), (3, "b c", "a", "x", 3), (3, "b c", "a", "x", 3)], schema)
    got = mix_plan(docs).collect()
    assert [r.size for r in sorted(got, key=lambda r: r.doc_id)] == [0, 0, 2, 2]
    assert mixed_documents(docs, mix_plan(docs)).columns == docs.columns
    assert {r.doc_id for r in mixed_documents(docs, mix_plan(docs)).collect()} == {1, 2, 3}
    assert mix_plan(docs.limit(0)).count() == 0
    assert mix_plan(docs.where("size = 'y' or doc_id = 1")).first().taken == 0
