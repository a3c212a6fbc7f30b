"""The presence map, against plain counting over the lines of both checklist tables."""

from __future__ import annotations
from math import floor

import pytest

from brightwork.operators import checklists


def cell_of(lat: str, lon: str) -> tuple:
    try:
        place = float(lat), float(lon)
    except ValueError:
        return None, None
    return (floor(place[0]), floor(place[1])) if abs(place[0]) <= 90 and abs(place[1]) <= 180 else (None, None)


def test_cells_of_odd_places(spark):
    places = [("-0.5", "0.5"), ("90", "-180"), ("90.1", "5"), ("5", "?"), ("", "5"), (None, "5"), ("1e1", "+7."), ("nan", "5")]
    found = checklists.map_cell(spark.createDataFrame(places, "lat string, lon string")).collect()
    assert [tuple(r) for r in found] == [(-1, 0), (90, -180), (None, None), (None, None), (None, None), (None, None), (10, 7), (None, None)]
