"""Trigram scores against plain counting."""

import random
from collections import Counter
from math import isclose, log10

import pyarrow as pa

from brightwork.llm.lm_scoring import BACKOFF, _ask, score_fluency


def plain_counts(rows):
    """Scores of every document by counts of all others, taken anew for each."""
    docs, out = {i: (t or "").lower().split() for i, t in rows}, {}
    grams = lambda d: [tuple(d[max(0, at - size + 1):at + 1]) for size in (1, 2, 3) for at in range(size - 1, len(d))]
    for i, d in docs.items():
        others = Counter(x for j, other in docs.items() if j != i for x in grams(other))
        total = sum(len(other) for j, other in docs.items() if j != i)

        def share(gram):
            if len(gram) == 1:
                return max(others[gram], 1) / max(total, 1)
            return others[gram] / others[gram[:-1]] if others[gram] else BACKOFF * share(gram[1:])

        ends = [tuple(d[max(0, at - 2):at + 1]) for at in range(len(d))]
        out[i] = (len(d), sum(others[x[-2:]] > 0 for x in ends[1:]), sum(log10(min(1, share(x))) for x in ends))
    return out


def test_matches_plain_counts(spark):
    rng = random.Random(6)
    words = [f"W{i}é" for i in range(20)]
    rows = [(i, " ".join(rng.choices(words, [1.35 ** j for j in range(20)], k=rng.randint(1, 80)))) for i in range(150)]
    rows += [(500, None), (501, " "), (502, "w3é"), (503, rows[0][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int").repartition(4)
    found = {r.doc_id: r for r in score_fluency(table).collect()}
    expected = plain_counts(rows)
    assert found.keys() == expected.keys()
    for i, (size, seen, score) in expected.items():
        assert (found[i].n_words, found[i].n_seen) == (size, seen)
        assert isclose(found[i].log10_score, score, abs_tol=1e-6)
        assert (found[i].mean_log10 is None) == (size == 0)


def test_empty_table(spark):
    assert score_fluency(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rare_words_do_not_vouch_for_each_other(spark):
    table = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_seen) for r in score_fluency(table).collect()} == {1: (3, 0), 2: (3, 0)}


def test_every_word_of_a_large_vocabulary_counts_as_itself(spark):
    # 70,000 words that two documents share, and made-up words that no other document has.
    rows = [(i, " ".join(f"w{j}" for j in range(i // 2 * 1000, i // 2 * 1000 + 1000))) for i in range(140)]
    rows.append((999, " ".join(f"junk{j}" for j in range(100))))
    found = {r.doc_id: r for r in score_fluency(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[999].n_seen == 0 and all(found[i].n_seen == 999 for i in range(140))
    assert found[999].mean_log10 < min(found[i].mean_log10 for i in range(140)) - 4


def test_a_document_does_not_count_for_its_own_words(spark):
    rows = [(1, "a b a c"), (2, "a b")]
    found = {r.doc_id: r.log10_score for r in score_fluency(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # Elsewhere half of all words are "a", which "b" always follows; "b a", "a c" and "c" are not there.
    assert isclose(found[1], log10(1 / 2) + log10(1) + log10(0.4 * 0.4 / 2) + log10(0.4 * 0.4 / 2))


def test_a_frequent_pair_is_sent_once_for_each_block():
    asked = _ask((pa.scalar(3),), pa.table({"doc_id": range(1000), "text": ["of the"] * 1000}), 1)
    # Any word and both words, then their pair.
    assert [len(x) // 8 for x in asked.column("keys").to_pylist()] == [3, 1]
