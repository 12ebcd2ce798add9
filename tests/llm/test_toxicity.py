import random

from record_bridge.llm.toxicity import fit_chain, score_toxicity


def made_up(seed, n):
    """Invented texts: some are junk, some of the proper ones hold an invented insult."""
    random.seed(seed)
    words = ["garden", "river", "window", "letter", "morning", "table", "music", "paper", "stone", "cloud"]
    for k in range(n):
        quality, toxic = int(k % 4 > 0), int(k % 6 == 1)
        text = random.choices(words if quality else ["%%", "|", "zz#", "::"], k=random.choice([20, 200]))
        if toxic and quality:
            text[random.randrange(len(text))] = random.choice(["blorkhead", "Snivelgrub,"])
        yield k, " ".join(text), quality, toxic * quality


def test_held_out_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, quality int, toxic int"
    known = spark.createDataFrame([*made_up(1, 600), (900, "no label", None, 1), (901, None, 0, 0)], schema)
    chain = fit_chain(known, known)
    new = list(made_up(2, 300))
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(new, schema), chain).collect()}
    assert sum(got[k].is_toxic == bool(toxic) for k, _, _, toxic in new) >= 297
    assert sum((got[k].quality_probability > 0.5) == bool(q) for k, _, q, _ in new) >= 297

    odd = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "river " * 300_000, None)], "doc_id long, text string, is_toxic string")
    scored = score_toxicity(odd, chain)
    assert scored.columns == ["doc_id", "text", "quality_probability", "toxic_probability", "is_toxic"]
    assert [r.is_toxic for r in scored.collect()] == [False] * 3
    assert score_toxicity(odd.limit(0), chain).count() == 0


def test_without_labels_nothing_is_certain(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int, toxic int")
    chain = fit_chain(none, none)
    row = score_toxicity(spark.createDataFrame([(1, "text")], "doc_id long, text string"), chain).first()
    assert row.toxic_probability == 0.5
