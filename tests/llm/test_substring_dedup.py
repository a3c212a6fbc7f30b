"""Repeated passages against a check of every window."""

import random

from brightwork.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up_rows():
    """Random words with shared passages, copies, loops and odd texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["", "é", "x", " ", "\x1c"])
    passages = [[word() for _ in range(rng.randint(18, 45))] for _ in range(6)]
    rows = []
    for i in range(120):
        words = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        rows.append((i * 7 - 50, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "la " * 70), (1004, "la " * 19), (1005, rows[3][1])]
    return rows


def test_matches_every_window(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, places int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(table).collect()}
    assert found == brute_force(rows, 20)
    assert sum(x[1] for x in found.values()) > 500


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    nulls = spark.createDataFrame([(None, None), (1, None)], "doc_id long, text string")
    assert [tuple(r) for r in remove_repeated_passages(nulls).collect()] == [(1, 0, 0, "")]
