"""Quality scores: solver and ratios against plain versions, held-out accuracy, odd rows."""

import zlib

import numpy as np
import pyarrow as pa

from helpers import sf_dir
from record_bridge.llm.quality import fit_hinge, fit_quality, log_count_ratios, quality_scores, score_quality, text_cells


def test_cells_count_presence_and_see_whole_texts():
    # made-up texts: repeated, empty, missing, white space only, and one longer than a batch of words
    texts = ["a b c", "a b c", "", None, " \t\n", "a b c " * 3, "x " * 50_000 + "end!!"]
    cells = list(text_cells(pa.array(texts)))
    assert [len(c) for c in cells[2:5]] == [0, 0, 0]
    assert (cells[0] == cells[1]).all() and set(cells[0]) <= set(cells[5])
    short = next(text_cells(pa.array(["x x x end!!"])))
    assert set(short) <= set(cells[6])
    assert not (set(cells[0]) ^ set(next(text_cells(pa.array(["skipped", "a b c"]).slice(1)))))


def test_ratios_equal_a_plain_count():
    texts, good = [np.array([1, 2]), np.array([1]), np.array([2, 3])], np.array([True, True, False])
    got = log_count_ratios(texts, good)
    assert np.isclose(got[1], np.log((2 + 2 / 3) / 2) - np.log((0 + 1 / 3) / 1))
    assert np.isclose(got[2], np.log((1 + 2 / 3) / 2) - np.log((1 + 1 / 3) / 1))
    assert got[7] == 0


def test_the_hinge_solver_finds_the_minimum():
    # made-up points that no line separates
    draw = np.random.default_rng(2)
    x = draw.standard_normal((60, 4))
    good = x @ [1, -2, 0.5, 0] + draw.standard_normal(60) > 0
    w = fit_hinge([(np.arange(4), v) for v in x], good, rounds=3000)
    w = np.append(w[:4], w[-1])

    def loss(w):
        return 0.5 * w @ w + np.maximum(0, 1 - np.where(good, 1, -1) * (x @ w[:4] + w[4])).sum()

    assert all(loss(w) <= loss(w + d) + 1e-3 for d in draw.standard_normal((500, 5)) * 0.01)


def test_held_out_documents_are_judged_well(spark):
    folder = sf_dir("sf0.1")
    got = quality_scores(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"] and got.count() == 10_000
    rows = got.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.predicted == (r.score >= 0.3) for r in rows)
    bad, fine = ([r.score for r in rows if r.quality == q] for q in (0, 1))
    assert np.mean(np.array(bad) < 0.3) > 0.95 and np.mean(np.array(fine) >= 0.3) > 0.99


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good words here", 9.0), (1, "good words here", 9.0), (2, None, None), (None, "", 1.0), (3, "BAD!! BAD!!", 2.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (9, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    rows = score_quality(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert rows[0].score == rows[1].score and rows[2].score == rows[3].score
    unlabelled = fit_quality(docs, labels.where("false"))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}
    assert score_quality(docs.where("false"), model).count() == 0
    only_good = fit_quality(docs, labels.where("quality = 1"))
    assert 0 < score_quality(docs, only_good).first().score <= 1
