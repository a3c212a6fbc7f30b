"""Readers and writers: raw text and CSV in, typed tables and text reports out."""

from brightwork.sources.readers import (
    OBSERVATION_COLUMNS,
    OBSERVATION_CSV_SCHEMA,
    read_checklist_lines,
    read_lines,
    read_observations,
    read_page_dump,
)
from brightwork.sources.writers import (
    load_graph,
    load_model,
    save_graph,
    save_model,
    write_lines,
    write_pairs,
    write_predictions,
    write_series_report,
    write_station_report,
    write_table,
)

__all__ = [
    "OBSERVATION_COLUMNS",
    "OBSERVATION_CSV_SCHEMA",
    "load_graph",
    "load_model",
    "read_checklist_lines",
    "read_lines",
    "read_observations",
    "read_page_dump",
    "save_graph",
    "save_model",
    "write_lines",
    "write_pairs",
    "write_predictions",
    "write_series_report",
    "write_station_report",
    "write_table",
]
