"""Benchmark passages against a check of every phrase at every word."""

import random
import re

import numpy as np
import pytest

from brightwork.llm.decontamination import cut_spans, find_benchmark_passages
from brightwork.llm.fm_index import ShardIndex, suffix_array

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    lower = (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))
    return WORD.findall(lower)


def brute_force(rows, items, window):
    out = {}
    for doc_id, text in rows:
        words, hit, named = word_list(text), set(), set()
        for item, item_text in items:
            own = word_list(item_text)
            length = min(window, len(own))
            phrases = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if length else ()
            for i in range(len(words) - length + 1):
                if tuple(words[i:i + length]) in phrases:
                    hit.update(range(i, i + length))
                    named.add(item)
        out[doc_id] = (len(words), len(hit), sorted(x for x in named if x is not None))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_matches_every_phrase(spark, block_bytes):
    rng = random.Random(3)
    word = lambda: rng.choice(["un", "Deux", "tres", "4", "cinq", "six", "sept"])
    phrase = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(str(i), phrase(rng.randint(8, 30))) for i in range(30)]
    items += [("40", "un deux, QUATRE"), ("41", "Zehn"), ("42", None), ("43", " ,"), (None, phrase(12)), ("3", phrase(11))]
    rows = []
    for i in range(200):
        text = phrase(rng.randint(0, 40))
        if rng.random() < 0.5:
            own = rng.choice(items[:30])[1]
            text += " " + own[rng.randint(0, 8):].upper() + ". " + phrase(5)
        rows.append((i, text))
    rows += [(900, None), (901, ""), (902, "zehn"), (903, "x zehn un deux quatre")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int").repartition(3)
    table = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(documents, table, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == brute_force(rows, items, 10)
    assert sum(r.n_hit > 0 for r in found) > 50


def test_cut_leaves_the_rest(spark):
    documents = spark.createDataFrame([(1, "Début: un deux trois quatre. Fin"), (2, "rien"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Un deux trois quatre")], "item_id string, text string")
    found = find_benchmark_passages(documents, items)
    rest = {r.doc_id: r.rest for r in found.select("doc_id", cut_spans("text", "spans").alias("rest")).collect()}
    assert rest == {1: "Début:  . Fin", 2: "rien", 3: None}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "un deux")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_passages(documents, nothing).collect()] == [(2, 0)]
    assert find_benchmark_passages(documents.limit(0), nothing).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 6, 3000)
    index = ShardIndex(text)
    closed = np.append(text, 0)
    assert [closed[i:].tolist() for i in suffix_array(closed)[:50]] == sorted(closed[i:].tolist() for i in range(len(closed)))[:50]
    patterns = rng.integers(2, 7, (40, 3))
    for pattern, low, high in zip(patterns, *index.search(patterns)):
        expected = [i for i in range(len(text) - 2) if (text[i:i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(low, high))) == expected
