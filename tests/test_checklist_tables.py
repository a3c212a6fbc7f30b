"""Checklist cleaning queries over the test tables, checked against DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from brightwork.plans import forest_queries as fq
from tests.oracle import assert_same_rows

CASES = [
    (fq.checklist_fields, fq.CHECKLIST_FIELDS_SQL),
    (fq.dated_checklists, fq.DATED_CHECKLISTS_SQL),
    (fq.checklist_labels, fq.CHECKLIST_LABELS_SQL),
    (fq.count_type_codes, fq.COUNT_TYPE_CODES_SQL),
    (fq.checklist_features, fq.CHECKLIST_FEATURES_SQL),
    (fq.training_examples, fq.TRAINING_EXAMPLES_SQL),
    (fq.species_frequency, fq.SPECIES_FREQUENCY_SQL),
    (fq.species_pairs, fq.SPECIES_PAIRS_SQL),
    (fq.holdout_split, fq.HOLDOUT_SPLIT_SQL),
    (fq.holdout_error_rate, fq.HOLDOUT_ERROR_RATE_SQL),
    (fq.scoring_features, fq.SCORING_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, mid_dir, query, sql):
    assert assert_same_rows(query(spark, mid_dir), mid_dir, sql) > 0


def test_rejects_match_duckdb(spark, large_dir, odd_dir):
    assert assert_same_rows(fq.checklist_rejects(spark, large_dir), large_dir,
                            fq.CHECKLIST_REJECTS_SQL) > 0
    assert_same_rows(fq.checklist_rejects(spark, odd_dir), odd_dir, fq.CHECKLIST_REJECTS_SQL)


def test_odd_features_match_duckdb(spark, odd_dir):
    assert assert_same_rows(fq.checklist_features(spark, odd_dir), odd_dir,
                            fq.CHECKLIST_FEATURES_SQL) > 0


def test_split_keeps_its_bounds(spark, data_root):
    for name in ("sf0.001", "sf0.01", "sf0.1", "odd"):
        data_dir = os.path.join(data_root, name)
        rows = (fq.holdout_split(spark, data_dir).join(fq.training_examples(spark, data_dir), "line_id")
                .groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("side") == "train").alias("train")).collect())
        for n, train in [(r.n, r.train) for r in rows] + [(sum(r.n for r in rows), sum(r.train for r in rows))]:
            assert abs(train - 0.7 * n) <= max(3, 3 * (0.21 * n) ** 0.5), name


def test_species_pairs_on_odd_tables(spark, odd_dir):
    assert_same_rows(fq.species_pairs(spark, odd_dir), odd_dir, fq.SPECIES_PAIRS_SQL)
