"""Subword ids of whole texts, with each white-space separated word tokenized once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

#: Words remembered per worker process (about 150 bytes each); the memory starts anew when full.
REMEMBERED = 1_000_000
_encoders: dict[tuple[str, bool], WordEncoder] = {}


def _holds(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


_LETTER, _SIGN, _SPACE = _holds(b"abcdefghijklmnopqrstuvwxyz"), _holds(b".,!?"), _holds(b" \t\n\x0b\x0c\r")


def _part_signs(text: bytes) -> bytes:
    """The lower-case text with a space between an ASCII letter and the sign that ends its word."""
    x = np.frombuffer(text, np.uint8)
    at = np.flatnonzero(_SIGN[x[1:-1]]) + 1
    at = at[_LETTER[x[at - 1]] & _SPACE[x[at + 1]]]
    return np.insert(x, at, ord(" ")).tobytes()


class WordEncoder:
    """Token ids by a ``tokenizers`` file that lower-cases and whose tokens span neither white space nor letters and signs.

    With ``plain_names``, the special tokens' names in a text are ordinary text; otherwise they give the
    special tokens, as the tokenizer does by default.
    """

    def __init__(self, path: str, plain_names: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_names
        self.names = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; none are added to it."""
        folded = text.lower()  # ASCII letters only: fewer words to tokenize, with the same tokens
        if b"<|" in text and any(name in folded for name in self.names):
            words = text.split()  # a special token's name counts only as it is written
        else:
            words = _part_signs(folded).split()
        known = self.known
        distinct = set(words)
        new = distinct.difference(known)
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = distinct
            self._learn(list(new))
        return b"".join([known[w] for w in words])

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize the words as one text, which costs half as much as one by one, and cut the ids at their places."""
        texts = [w.decode("utf-8", "replace") for w in words]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = np.searchsorted([first for first, _ in encoded.offsets], ends) * 4
        at = 0
        for word, to in zip(words, cuts.tolist(), strict=True):
            self.known[word] = ids[at:to]
            at = to


def encoder(path: str, plain_names: bool = False) -> WordEncoder:
    """This worker's encoder for the file, kept between tasks."""
    if (path, plain_names) not in _encoders:
        _encoders[path, plain_names] = WordEncoder(path, plain_names)
    return _encoders[path, plain_names]


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives empty bytes."""
    return [x or b"" for x in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
