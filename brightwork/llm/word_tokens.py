"""Token ids by a word-level tokenizer file, each distinct word encoded once.

The tokenizer never joins characters across white space, nor a letter with the sentence mark after
it, so the ids of a text are those of its words and marks in turn.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from brightwork.llm.known_words import KnownWords

TOKENIZER_FILE = "word_bpe_49k.json"
#: Encoded words that a task remembers, twice as many at most.
KNOWN_WORDS = 200_000
#: Words that go to the tokenizer at once.
ENCODED_WORDS = 10_000
#: Text that is split into words at once, in bytes; a longer text is split alone.
PIECE_BYTES = 1 << 22


def word_tokenizer_path(folder: str | None = None) -> str:
    """The word-level tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """A tokenizer that drops white space, given as the text of its file."""

    def __init__(self, described: str):
        self.tokenizer = Tokenizer.from_str(described)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = KnownWords(self._encode, KNOWN_WORDS)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For some rows at a time: the first one's number, all their ids, and where each row's begin; nulls are empty."""
        ends, first = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)), 0
        while first < len(column):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            marked = pc.replace_substring_regex(column.slice(first, last - first).fill_null(""), r"(\pL)([.,;:!?])", r"\1 \2")
            yield first, *self.known.join(pc.ascii_split_whitespace(marked))
            first = last

    def _encode(self, words: list[str]) -> Iterator[np.ndarray]:
        # Capitals make no difference, except in special tokens and before an accent.
        plain = [word.lower() if word.isascii() and "<" not in word else word for word in words]
        distinct, found = list(dict.fromkeys(plain)), {}
        for at in range(0, len(distinct), ENCODED_WORDS):
            some = distinct[at:at + ENCODED_WORDS]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found.update((word, np.array(x.ids, np.int32)) for word, x in zip(some, encoded))
        return map(found.__getitem__, plain)


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(described: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, with the words that it knows by then."""
    key = hashlib.md5(described.encode()).hexdigest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(described)
    return _tokenizers[key]
