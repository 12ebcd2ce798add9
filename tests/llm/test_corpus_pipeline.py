import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")),
                                reason="needs the tokenizer file")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, is_toxic string, deleted_lines int"


def made_up():
    """Invented documents: proper ones, copies, near copies and some with an invented insult."""
    random.seed(5)
    words = [f"{a}{b}" for a in ("gar", "ri", "win", "let", "mor", "ta", "mu", "pa", "sto", "clou") for b in ("den", "ver", "dow", "ter", "ning", "ble", "sic")]
    texts = [" ".join(random.choices(words, k=80)) + "." for _ in range(120)]
    for k in range(0, 60, 3):
        texts[k] = texts[k].replace(" ", " blorkhead ", 2)
    near = texts[70].split()
    near[40] = "changed"
    texts += [texts[61], " ".join(near), None, ""]
    return [(k, t, "en", f"s{k % 4}" if k % 9 else None, len(t or ""), "x", 7) for k, t in enumerate(texts)]


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rows = made_up()
    labels = [(r[0], 1, int("blorkhead" in (r[1] or ""))) for r in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = {r.doc_id for r in docs.collect()}
    clean = {i for i, _, toxic in labels if not toxic}
    assert seen["toxicity"] == clean
    assert seen["line_dedup"] == clean - {120}
    assert seen["near_duplicates"] == clean - {120, 121}
    assert seen["packing"] == seen["source_mixing"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_table(spark, tmp_path, name, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0
