"""Checklist cleaning, features, split and forest on invented checklist lines."""

from __future__ import annotations

import random

import pytest

from brightwork.operators import checklists

WIDTH = 1096


def make_line(**changes) -> str:
    """An invented 1,096-field line: all 2s, id S007, year 2010, count type P21."""
    fields = ["2"] * WIDTH
    fields[0], fields[4], fields[11] = "S007", "2010", "P21"
    for pos, value in changes.items():
        fields[int(pos[1:])] = value
    return ",".join(fields)


def _df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def _features(spark, lines):
    return checklists.checklist_features(checklists.checklist_fields(_df(spark, lines))).collect()


def test_plain_line(spark):
    (row,) = _features(spark, [make_line()])
    assert row.label == 1.0 and row.sampling_id == "S007"
    assert [row[n] for n in checklists.FEATURE_NAMES] == [1.0] + [2.0] * 18


def test_markers_take_defaults(spark):
    slots = {f"p{checklists.FIELD_POSITIONS[n]}": "X" for n in checklists.FEATURE_NAMES}
    (row,) = _features(spark, [make_line(**slots)])
    assert [row[n] for n in checklists.FEATURE_NAMES] == [
        5, 0, 1, 0.5, 1, 0, 0, 1, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("changes", [dict(p4="YEAR"), dict(p4="?"), dict(p5="?"), dict(p6="?")])
def test_undated_rows_dropped(spark, changes):
    fields = checklists.checklist_fields(_df(spark, [make_line(**changes)]))
    assert checklists.dated_checklists(fields).count() == 0
    assert checklists.checklist_rejects(fields, "labeled").count() == 0


@pytest.mark.parametrize("target,label", [("0", 0.0), ("?", 0.0), ("3", 1.0), ("X", 1.0),
                                          ("0.0", 1.0), ("", 1.0), (" 0", 1.0)])
def test_labels(spark, target, label):
    (row,) = _features(spark, [make_line(p26=target)])
    assert row.label == label


@pytest.mark.parametrize("code,category", [("P21", 1), ("P22", 2), ("P34", 2), ("P23", 3),
                                           ("P35", 3), ("P20", 4), ("P48", 5), ("p21", 5), ("X", 5)])
def test_count_type_codes(spark, code, category):
    (row,) = _features(spark, [make_line(p11=code)])
    assert row.count_type == category


def test_positions_read(spark):
    line = ",".join(str(i) for i in range(WIDTH))
    (row,) = checklists.checklist_fields(_df(spark, [line])).collect()
    assert (row.sampling_id, row.year, row.month, row.day) == ("0", "4", "5", "6")
    assert (row.count_type, row.effort_hours, row.effort_distance, row.n_observers, row.target) == (
        "11", "12", "13", "16", "26")
    assert (row.population_density, row.housing_density, row.elev_gt, row.elev_ned) == ("955", "956", "958", "959")
    assert (row.bcr, row.temp_class, row.precip_class, row.snow_class) == ("960", "963", "966", "967")
    assert (row.dist_from_flowing, row.dist_in_flowing, row.dist_from_standing, row.dist_in_standing,
            row.dist_from_wet_veg, row.dist_in_wet_veg) == ("1090", "1091", "1092", "1093", "1094", "1095")
    assert row.n_fields == WIDTH


@pytest.mark.parametrize("changes,reason", [
    (dict(p12=""), "bad_number"), (dict(p955="abc"), "bad_number"), (dict(p1095="NaN"), "bad_number"),
    (dict(p1095="5\r"), "bad_number"), (dict(p1095="5\n"), "bad_number"),
    (dict(p960="38"), "bad_category"), (dict(p5="13"), "bad_category"), (dict(p963="1.5"), "bad_category"),
])
def test_rejects(spark, changes, reason):
    fields = checklists.checklist_fields(_df(spark, [make_line(**changes)]))
    assert [r.reason for r in checklists.checklist_rejects(fields, "labeled").collect()] == [reason]
    assert checklists.clean_checklists(fields).count() == 0


def test_short_and_long_lines(spark):
    short = make_line()[: 200]
    # Invented: a quoted county holding a comma shifts later fields by one.
    long_line = make_line(p10='"Upper, County"')
    fields = checklists.checklist_fields(_df(spark, [short, long_line]))
    reasons = {r.line_id: r.reason for r in checklists.checklist_rejects(fields, "labeled").collect()}
    assert reasons.get(0) == "short"
    assert fields.where("line_id = 1").collect()[0].n_fields == WIDTH + 1
