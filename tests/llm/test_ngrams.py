"""Fingerprints of very long words."""

import numpy as np
import pyarrow as pa
import pytest

from brightwork.llm.ngrams import FOLDED_SYMBOLS, NOT_SPACE, texts, word_fingerprints, words


@pytest.mark.parametrize("size", [512, 1024, 4096])
def test_different_long_words_differ(size):
    # Two sequences whose polynomials agree modulo powers of two.
    one = "".join("ab"[i.bit_count() % 2] for i in range(size))
    other = one.translate(str.maketrans("ab", "ba"))
    some, = texts(pa.array([f"{one} {other} {one}", one.upper()]))
    keys = word_fingerprints(some, words(some, NOT_SPACE), FOLDED_SYMBOLS)
    assert len(np.unique(keys)) == 2 and keys[0] == keys[2] == keys[3]
