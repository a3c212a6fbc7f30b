"""Language predictions: sums over segmentations against enumeration, and held-out accuracy."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brightwork.llm.language_id import (BYTE_FACTOR, _distinct, _forward, _piece_numbers, _shares, fit_languages,
                                        identify_languages, read_pieces, vocabulary_path)
from brightwork.llm.ngrams import FOLDED_SYMBOLS, fingerprints, texts
from brightwork.plans.tables import table


def test_sums_over_all_segmentations():
    pieces = ["a", "b", "c", "ab", "bc", "abc", "ca"]
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    ends = np.cumsum([len(x) for x in pieces])
    keys = fingerprints(FOLDED_SYMBOLS[data], np.r_[0, ends[:-1]], ends)
    order = np.argsort(keys)
    chance = dict(zip(pieces, np.linspace(0.05, 0.3, len(pieces))))
    probabilities = np.array([[chance[pieces[i]]] for i in order])

    some = next(texts(pa.array(["Abcab cab abd"])))
    own = _distinct(some)
    found = _piece_numbers(own, keys[order])
    whole = _forward(own, found, probabilities)[own.sizes, np.arange(len(own.sizes)), 0]
    expected, counts = [], dict.fromkeys(pieces, 0.0)
    for word in ("abcab", "cab", "abd"):
        total, shares = 0.0, []
        for n in range(len(word)):
            for cuts in combinations(range(1, len(word)), n):
                parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
                p = np.prod([chance.get(x, 0) for x in parts])
                total += p
                shares.append((p, parts))
        expected.append(total * BYTE_FACTOR ** len(word))
        for p, parts in shares:
            for x in parts:
                if p:
                    counts[x] += p / total
    assert np.allclose(whole[own.number], expected)
    got = _shares(own, found, probabilities, np.bincount(own.number), len(pieces))
    assert np.allclose(got, [counts[pieces[i]] for i in order])


def test_held_out_accuracy(spark, mid_dir):
    documents = table(spark, mid_dir, "documents")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_languages(documents.where(~held_out), vocabulary_path())
    found = identify_languages(documents.where(held_out), model).select("lang", "lang_pred", "score").collect()
    assert len(found) > 150 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_odd_rows(spark):
    rows = [(1, "der Hund und die Katze " * 5, "de", 0.5), (2, "the dog and the cat " * 5, "en", 0.5), (3, None, "en", 0.5),
            (4, "", None, None), (5, "123 €! 。", "de", 0.5), (6, "Ж" * 4000, None, 0.5), (None, "die Katze", None, 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents, fit_languages(documents, vocabulary_path())).collect()}
    assert [found[i][0] for i in (1, 2, None)] == ["de", "en", "de"]
    assert [found[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert found[6][0] in ("de", "en")
    nothing = read_pieces(vocabulary_path())
    assert {r.lang_pred for r in identify_languages(documents, nothing).collect()} == {"und"}
    assert fit_languages(documents.limit(0), vocabulary_path()).languages == []
    assert identify_languages(documents.limit(0), nothing).count() == 0
