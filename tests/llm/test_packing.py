import os

import numpy as np
import pytest

from helpers import sf_dir
from record_bridge.llm.packing import hilbert_keys, pack
from record_bridge.llm.tokens import WordEncoder, encoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_curve_visits_each_cell_once_and_moves_to_a_neighbour():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_ids_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    plain, words = Tokenizer.from_file(TOKENIZER), encoder(TOKENIZER)
    texts = [r.text for r in spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").collect() if r.text]
    for text, whole in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == whole.ids


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_new_words_of_a_text_are_tokenized_in_one_call():
    words = WordEncoder(TOKENIZER, plain_names=False)
    plain, calls = words.tokenizer, []

    class Counting:
        def __getattr__(self, name):
            def call(texts, **options):
                calls.extend([texts] if isinstance(texts, str) else texts)
                return getattr(plain, name)(texts, **options)
            return call

    words.tokenizer = Counting()
    text = "Some new words, e\u0301t\u00c9 \u0301 3.5. <|endoftext|> it's \u0130! \x00 \u00a0 end."
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(calls) == 1
    words.encode(text.encode())
    assert len(calls) == 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_pieces_restore_every_document_and_leave_no_gap(spark):
    from tokenizers import Tokenizer

    rows = [(1, None), (2, ""), (3, "Hello,  World! it's 42 é ü\n"), (4, "many words " * 700), (4, "many words " * 700), (None, "no id"), (5, "x" * 5000),
            (6, "End.<|endoftext|>Next, <|ENDOFTEXT|> It's, \u0130, E\u0301t\u00c9! (a), b?! c.\x1c d"), (7, "plain < | text|> A<|startoftext|>")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, offset int")
    pieces = pack(docs, TOKENIZER, sequence_length=512).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    want = sorted((i or 0, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in rows)
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert len(p.token_ids) == 4 * p.length
        ids.setdefault(p.doc_id or 0, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
    merged = {}
    for i, t in want:
        merged[i] = merged.get(i, ()) + t
    assert {i: tuple(x) for i, x in ids.items()} == merged
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 512 + p.offset == at and p.offset + p.length <= 512
        at += p.length
    assert pack(docs.limit(0), TOKENIZER).count() == 0
