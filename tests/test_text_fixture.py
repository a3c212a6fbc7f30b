"""Word counting on invented lines with every separator and odd characters."""

from __future__ import annotations

from brightwork.operators import wordcount
from brightwork.plans import text_jobs


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_counts_keep_case_and_punctuation(spark):
    df = _lines(spark, ["The cat  the cat.", "", "the\tdog"])
    got = {r.word: r.n for r in wordcount.word_count(df).collect()}
    assert got == {"the": 2, "The": 1, "cat": 1, "cat.": 1, "dog": 1}


def test_only_five_separators(spark):
    nbsp, em = "\u00a0", "\u2003"
    decomposed = "cafe\u0301"
    composed = "caf\u00e9"
    df = _lines(spark, [f"a{nbsp}b\fc\rd  e", f"x{em}y {decomposed} {composed}", "   ", "\t"])
    got = {r.word: r.n for r in wordcount.word_count(df).collect()}
    assert got == {f"a{nbsp}b": 1, "c": 1, "d": 1, "e": 1, f"x{em}y": 1, decomposed: 1, composed: 1}
    totals = wordcount.corpus_totals(df).collect()[0]
    assert tuple(totals) == (4, 7, 7)


def test_empty_corpus_totals(spark):
    df = _lines(spark, [])
    assert tuple(wordcount.corpus_totals(df).collect()[0]) == (0, 0, 0)


def test_top_words_ties(spark):
    df = _lines(spark, ["b a c b a", "d"])
    top = [(r.rank, r.word, r.n) for r in wordcount.top_words(wordcount.word_count(df), 3).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_job_round_trip(spark, scratch):
    path = f"{scratch}/corpus.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("one two two\nthree three three\n")
    text_jobs.word_count_job(spark, path, f"{scratch}/out")
    lines = {r.value for r in spark.read.text(f"{scratch}/out/report").collect()}
    assert lines == {"one\t1", "two\t2", "three\t3"}
