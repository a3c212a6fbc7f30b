"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from brightwork.llm import similarity_join
from brightwork.llm.components import connected_components
from brightwork.llm.set_trie import linked_groups
from brightwork.llm.similarity_join import similar_documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall((text or "").encode().lower())
    if len(words) < size:
        return {tuple(words)} - {()}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    root = lambda i: i if group[i] == i else root(group[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_rows(rng):
    """Texts in families that differ by a few changed words, with copies and very short texts."""
    word = lambda: "".join(rng.choice("abcdef") for _ in range(3))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 8, 12, 14, 25, 60, 150, 300]))]
        for _ in range(rng.randint(1, 9)):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = word()
            if rng.random() < 0.3:
                del own[rng.randrange(len(own))]
            rows.append(" ".join(own))
            base = own if rng.random() < 0.4 else base
    rows += [None, "", " \n", "ein", "Ein", "ein zwei", "la " * 40, "la " * 50]
    rng.shuffle(rows)
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("size, percent, block", [(3, 90, 20_000), (5, 80, 3)])
def test_matches_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(similarity_join, "GROUP_SETS", block)
    rows = made_up_rows(random.Random(size))
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table, size, percent).collect()}
    assert found == brute_force(rows, size, percent)
    assert sum(i != c for i, (_, c) in found.items()) > 30


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert [tuple(r) for r in similar_documents(spark.createDataFrame([(4, None)], "doc_id long, text string")).collect()] == [(4, 0, 4)]


def test_tree_search_matches_all_pairs():
    rng = np.random.default_rng(3)
    for percent in (50, 80, 95):
        base = rng.integers(0, 60, 30).astype(np.uint64)
        sets = [np.unique(np.r_[rng.choice(base, 20), rng.integers(0, 99, rng.integers(0, 6)).astype(np.uint64)]) for _ in range(60)]
        found = linked_groups(sets, percent)
        near = np.array([[100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) for b in sets] for a in sets])
        for _ in range(6):
            near = near @ near
        assert [(found == f).tolist() for f in found] == near.tolist()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)] + [(159, 90), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 90 for i in [90, *range(100, 160)]}
