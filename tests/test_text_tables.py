"""Word-count queries over the test tables, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from brightwork.plans import text_queries as tq
from tests.oracle import assert_same_rows

CASES = [
    (tq.word_count, tq.WORD_COUNT_SQL),
    (tq.word_count_lines, tq.WORD_COUNT_LINES_SQL),
    (tq.corpus_token_totals, tq.CORPUS_TOKEN_TOTALS_SQL),
    (tq.top_words, tq.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, mid_dir, query, sql):
    assert assert_same_rows(query(spark, mid_dir), mid_dir, sql) > 0


def test_counts_sum_to_token_total(spark, mid_dir):
    counts = tq.word_count(spark, mid_dir)
    total = tq.corpus_token_totals(spark, mid_dir).collect()[0]
    assert counts.agg({"n": "sum"}).collect()[0][0] == total.n_tokens
    assert counts.count() == total.n_words
