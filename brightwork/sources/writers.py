"""Writers for reports, typed tables, graph snapshots and models.

Writers default to ``mode='errorifexists'`` so a job never silently replaces
an earlier result; pass ``mode='overwrite'`` to replace one on purpose.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

GRAPH_SNAPSHOT_COLUMNS = ("page", "links", "out_degree", "rank", "rounds")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                compression: str | None = None) -> None:
    """Write a one-column DataFrame of text as lines, one part file per task."""
    if len(lines.columns) != 1:
        raise ValueError("write_lines expects exactly one string column")
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)


def write_station_report(means: DataFrame, path: str, sep: str = ", ",
                         columns: tuple[str, str] = ("mean_tmin", "mean_tmax"),
                         mode: str = "errorifexists") -> None:
    """``station<sep>min<sep>max`` lines; ``sep`` is ``", "`` or ``","``; NULL is None."""
    from brightwork.operators.climate import station_report_lines

    write_lines(station_report_lines(means, sep, columns), path, mode)


def write_series_report(yearly: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``station,[(year,min,max),...]`` lines from flat station-year means."""
    from brightwork.operators.climate import series_report_lines

    write_lines(series_report_lines(yearly), path, mode)


def write_pairs(df: DataFrame, path: str, style: str = "tab", key: str = "page",
                value: str = "rank", mode: str = "errorifexists") -> None:
    """Key-value pairs as ``key<TAB>value`` (``style='tab'``) or ``(key,value)``.

    Doubles are written in Java notation; integers as plain digits.
    """
    from pyspark.sql import functions as F

    from brightwork.functions import java_double_string

    kind = dict(df.dtypes)[value]
    text = java_double_string(value) if kind in ("double", "float") else F.col(value).cast("string")
    if style == "tab":
        line = F.concat(F.col(key), F.lit("\t"), text)
    elif style == "pair":
        line = F.concat(F.lit("("), F.col(key), F.lit(","), text, F.lit(")"))
    else:
        raise ValueError(f"unknown pair style {style!r}")
    write_lines(df.select(line.alias("line")), path, mode)


def write_predictions(predictions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless ``sampling_id,prediction`` lines, written by every task in parallel."""
    from pyspark.sql import functions as F

    lines = predictions.select(
        F.concat(F.col("sampling_id"), F.lit(","), F.col("prediction").cast("int").cast("string"))
        .alias("line"))
    write_lines(lines, path, mode)


def save_graph(graph: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a graph with its ranks: ``(page, links, out_degree, rank, rounds)``.

    ``rounds`` is the number of PageRank rounds behind the stored ranks (the
    same on every row; Parquet stores it as a single run).

    A later job can continue PageRank from it or list its top pages without
    recomputing.  Names are stored as typed values, so brackets, commas and
    spaces in them need no escaping.
    """
    graph.select(*GRAPH_SNAPSHOT_COLUMNS).write.mode(mode).parquet(path)


def load_graph(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*GRAPH_SNAPSHOT_COLUMNS)


def save_model(model: RandomForestClassificationModel, path: str, overwrite: bool = False) -> None:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)
