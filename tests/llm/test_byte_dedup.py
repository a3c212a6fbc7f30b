"""Repeated strings against a check of every string."""

import random

from brightwork.llm.byte_dedup import remove_repeated_bytes


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - window + 1):
            if data[i:i + window] in seen:
                gone.update(range(i, i + window))
            seen.add(data[i:i + window])
        spans = sum(1 for i in gone if i - 1 not in gone)
        out[doc_id] = (len(data), len(gone), spans, bytes(c for i, c in enumerate(data) if i not in gone))
    return out


def test_matches_every_string(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [letters(rng.randint(80, 260)) for _ in range(6)]
    rows = []
    for i in range(150):
        text = letters(rng.randint(0, 200))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(passages) + text[at:]
        rows.append((i * 3 - 60, text))
    rows += [(1000, None), (1001, ""), (1002, "a" * 500), (1003, "ab" * 120), (1004, rows[5][1]), (1005, "é" * 60)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(table).collect()}
    assert found == brute_force(rows, 100)
    assert sum(x[1] for x in found.values()) > 3000


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
