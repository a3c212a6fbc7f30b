"""Checklist cleaning: wide CSV lines -> fields -> labels and 19 features.

The lines are cut at every comma (quotes mean nothing) and the 23 fields the
classifier uses are picked by position.  Missing markers ``X`` and ``?`` are
replaced by fixed per-slot constants, never by statistics of the data, so
training and scoring clean rows identically and the cleaning is a single
narrow projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwork.functions import is_decimal
from brightwork.session import cut_lineage

# Zero-based positions of the fields the classifier reads.
FIELD_POSITIONS = {
    "sampling_id": 0,
    "year": 4,
    "month": 5,
    "day": 6,
    "count_type": 11,
    "effort_hours": 12,
    "effort_distance": 13,
    "n_observers": 16,
    "target": 26,
    "population_density": 955,
    "housing_density": 956,
    "elev_gt": 958,
    "elev_ned": 959,
    "bcr": 960,
    "temp_class": 963,
    "precip_class": 966,
    "snow_class": 967,
    "dist_from_flowing": 1090,
    "dist_in_flowing": 1091,
    "dist_from_standing": 1092,
    "dist_in_standing": 1093,
    "dist_from_wet_veg": 1094,
    "dist_in_wet_veg": 1095,
}

# Where the birds were counted, in decimal degrees.
PLACE_POSITIONS = {"lat": 2, "lon": 3}

# One field for each species.
SPECIES_POSITIONS = range(19, 953)

# A usable line has at least this many comma-separated fields.
MIN_FIELDS = 1096

# The feature vector, slot by slot: (column, value for 'X' or '?', number of
# categories or None for a continuous slot).  count_type is recoded to 1-5
# first, so it has no marker default of its own.
FEATURE_SLOTS = [
    ("count_type", None, 6),
    ("month", 0.0, 13),
    ("n_observers", 1.0, None),
    ("effort_hours", 0.5, None),
    ("effort_distance", 1.0, None),
    ("population_density", 0.0, None),
    ("housing_density", 0.0, None),
    ("elev_gt", 1.0, None),
    ("elev_ned", 0.0, None),
    ("bcr", 1.0, 38),
    ("temp_class", 1.0, 10),
    ("precip_class", 1.0, 10),
    ("snow_class", 1.0, 10),
    ("dist_from_flowing", 1.0, None),
    ("dist_in_flowing", 1.0, None),
    ("dist_from_standing", 1.0, None),
    ("dist_in_standing", 1.0, None),
    ("dist_from_wet_veg", 1.0, None),
    ("dist_in_wet_veg", 1.0, None),
]
FEATURE_NAMES = [name for name, _, _ in FEATURE_SLOTS]
CATEGORICAL_ARITY = {i: arity for i, (_, _, arity) in enumerate(FEATURE_SLOTS) if arity}

# Protocol codes and their category; anything else is category 5.
COUNT_TYPE_CODES = {"P21": 1, "P22": 2, "P34": 2, "P23": 3, "P35": 3, "P20": 4}
OTHER_COUNT_TYPE = 5

MARKERS = ("X", "?")


def checklist_fields(lines: DataFrame, also: dict[str, int] | None = None) -> DataFrame:
    """``line_id``, ``line``, its hash ``line_key``, ``n_fields`` and the 23 named fields.

    Fields past the line's end are NULL.  ``also`` names more fields by position.

    Each line is split once.  The fields come out of a one-row ``inline``
    generator: filters on them cannot be pushed below a generator, so the
    optimizer never substitutes the split back into every later predicate
    (which would split a 1,096-field line once per field reference).
    """
    parts = F.split(F.col("line"), ",", -1)
    row = F.struct(F.size("_parts").cast("int").alias("n_fields"),
                   *[F.get("_parts", pos).alias(name) for name, pos in {**FIELD_POSITIONS, **(also or {})}.items()])
    return (lines.select("line_id", "line", F.md5("line").alias("line_key"), parts.alias("_parts"))
            .select("line_id", "line", "line_key", F.inline(F.array(row))))


def is_dated() -> Column:
    """Not a header and with a known year, month and day (exact text tests)."""
    return (~F.col("year").isin("?", "YEAR")) & (F.col("month") != "?") & (F.col("day") != "?")


def dated_checklists(fields: DataFrame) -> DataFrame:
    """Full-width rows that are not headers and have a known date."""
    return fields.where((F.col("n_fields") >= MIN_FIELDS) & is_dated())


def label() -> Column:
    """0.0 when the target field is exactly '?' or '0', 1.0 for any other text."""
    return F.when(F.col("target").isin("?", "0"), F.lit(0.0)).otherwise(F.lit(1.0))


def count_code() -> Column:
    expr = None
    for code, category in COUNT_TYPE_CODES.items():
        cond = F.col("count_type") == code
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(OTHER_COUNT_TYPE))


def _feature(name: str, default: float | None) -> Column:
    if name == "count_type":
        return count_code().cast("double")
    c = F.col(name)
    return F.when(c.isin(*MARKERS), F.lit(default)).otherwise(c.try_cast("double"))


def _number_ok(name: str) -> Column:
    c = F.col(name)
    return c.isin(*MARKERS) | F.coalesce(is_decimal(c), F.lit(False))


def _category_ok(name: str, default: float, arity: int) -> Column:
    v = _feature(name, default)
    return v.isNotNull() & (v == F.floor(v)) & (v >= 0) & (v < arity)


def reject_reason() -> Column:
    """Why a dated line cannot be used: 'short', 'bad_number', 'bad_category' or NULL.

    Lines that the date rules drop (headers, unknown dates) are not rejects.
    """
    numeric = [name for name, _, _ in FEATURE_SLOTS if name != "count_type"]
    numbers_ok = F.lit(True)
    for name in numeric:
        numbers_ok = numbers_ok & _number_ok(name)
    categories_ok = F.lit(True)
    for name, default, arity in FEATURE_SLOTS:
        if arity and name != "count_type":
            categories_ok = categories_ok & _category_ok(name, default, arity)
    return (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short"))
            .when(~is_dated(), F.lit(None).cast("string"))
            .when(~numbers_ok, F.lit("bad_number"))
            .when(~categories_ok, F.lit("bad_category")))


def checklist_rejects(fields: DataFrame, source: str) -> DataFrame:
    """``(source, line_id, reason, line)`` for every line the classifier cannot read."""
    return (fields.select(F.lit(source).alias("source"), "line_id", reject_reason().alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


def checked_checklists(fields: DataFrame) -> DataFrame:
    """Clean and unreadable lines in one table, told apart by ``rejected``.

    Clean rows are those of :func:`clean_checklists`; unreadable ones carry
    their ``reason`` and ``line``.  One pass over the lines serves both.
    """
    dated = (F.col("n_fields") >= MIN_FIELDS) & is_dated()
    rows = fields.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull() | dated)
    rejected = F.col("reason").isNotNull()
    return rows.select("line_id", "line_key", "sampling_id", "target",
                       *[_feature(name, default).alias(f"f_{name}") for name, default, _ in FEATURE_SLOTS],
                       "reason", F.when(rejected, F.col("line")).alias("line"), rejected.alias("rejected"))


def clean_checklists(fields: DataFrame, *also: str) -> DataFrame:
    """Dated, readable rows: ids, the target, the 19 features as doubles, and the fields of ``also``."""
    kept = dated_checklists(fields).where(reject_reason().isNull())
    return kept.select("line_id", "line_key", "sampling_id", "target",
                       *[_feature(name, default).alias(f"f_{name}")
                         for name, default, _ in FEATURE_SLOTS], *also)


def checklist_features(fields: DataFrame) -> DataFrame:
    """Per kept checklist: id, label and the 19 named features as columns."""
    clean = clean_checklists(fields)
    return clean.select("line_id", "sampling_id", label().alias("label"),
                        *[F.col(f"f_{name}").alias(name) for name in FEATURE_NAMES])


def feature_array(prefix: str = "") -> Column:
    return F.array(*[F.col(f"{prefix}{name}") for name in FEATURE_NAMES])


def feature_vector(df: DataFrame, prefix: str = "f_", output: str = "features") -> DataFrame:
    """Assemble the 19 slots into one ML vector with categorical slots declared.

    Each categorical slot carries nominal attribute metadata with its number
    of values, which the forest reads to split on categories rather than
    thresholds; continuous slots carry numeric metadata.
    """
    from pyspark.ml.feature import VectorAssembler

    tagged = []
    for name, _, arity in FEATURE_SLOTS:
        if arity:
            meta = {"ml_attr": {"type": "nominal", "name": name, "num_vals": arity}}
        else:
            meta = {"ml_attr": {"type": "numeric", "name": name}}
        tagged.append(F.col(f"{prefix}{name}").alias(f"_slot_{name}", metadata=meta))
    keep = [c for c in df.columns if not c.startswith(prefix)]
    staged = df.select(*keep, *tagged)
    assembler = VectorAssembler(inputCols=[f"_slot_{n}" for n in FEATURE_NAMES], outputCol=output,
                                handleInvalid="error")
    out = assembler.transform(staged)
    return out.select(*keep, output)


def checklist_places(lines: DataFrame) -> DataFrame:
    """``line_id, sampling_id, obs_date, latitude, longitude`` of every dated checklist.

    ``obs_date`` is the day as eight digits, null where year, month or day is other text than
    digits; a coordinate that is no decimal number is null.
    """
    names = {"sampling_id": 0, **PLACE_POSITIONS, "year": 4, "month": 5, "day": 6}
    rows = lines.select("line_id", F.explode(F.array(F.split("line", ",", -1))).alias("parts"))
    rows = rows.select("line_id", F.size("parts").alias("n_fields"), *[F.get("parts", at).alias(name) for name, at in names.items()])

    def digits(name: str, width: int) -> Column:
        number = F.regexp_replace(name, "^0+(?=[0-9])", "")
        padded = F.concat(F.repeat(F.lit("0"), width - F.length(number)), number)
        return F.when(F.col(name).rlike("^[0-9]+\\z"), padded)

    return dated_checklists(rows).select(
        "line_id", "sampling_id", F.concat(digits("year", 4), digits("month", 2), digits("day", 2)).alias("obs_date"),
        _coordinate("lat").alias("latitude"), _coordinate("lon").alias("longitude"))


def _coordinate(name: str) -> Column:
    return F.when(is_decimal(name), F.col(name).try_cast("double"))


def map_cell(checklists: DataFrame) -> DataFrame:
    """Replace the text fields ``lat`` and ``lon`` by whole degrees, rounded down.

    Both are null where either is no decimal number or no place on earth.
    """
    lat, lon = _coordinate("lat"), _coordinate("lon")
    on_earth = lat.between(-90, 90) & lon.between(-180, 180)
    return checklists.withColumns({name: F.when(on_earth, F.floor(c).cast("int")) for name, c in (("lat", lat), ("lon", lon))})


def presence_map(labelled: DataFrame, scored: DataFrame) -> DataFrame:
    """Checklists, reports and predictions of the target species by cell and month.

    ``labelled`` has ``lat, lon, month, label``, ``scored`` the same with ``prediction``.  Returns
    ``lat, lon, month, n_labeled, n_reported, n_unlabeled, n_predicted``; checklists without a
    place have a null cell.
    """
    def side(rows: DataFrame, mark: str, labeled: bool) -> DataFrame:
        return rows.select("lat", "lon", "month", F.lit(labeled).alias("labeled"), (F.col(mark) == 1).alias("present"))

    labeled, present = F.col("labeled"), F.col("present")
    return (side(labelled, "label", True).union(side(scored, "prediction", False)).groupBy("lat", "lon", "month")
            .agg(F.count_if(labeled).alias("n_labeled"), F.count_if(labeled & present).alias("n_reported"),
                 F.count_if(~labeled).alias("n_unlabeled"), F.count_if(~labeled & present).alias("n_predicted")))


def species_pairs(lines: DataFrame) -> DataFrame:
    """Species that are reported on the same checklists more often than chance would have it.

    One row per two species fields whose ``lift = n * n_both / (n_a * n_b)`` is above 1:
    ``position_a, position_b, species_a, species_b, n_a, n_b, n_both, lift``.  Each task multiplies
    the table of its checklists and species with itself, so there is no row for a pair on a
    checklist, and what leaves a task does not grow with the number of checklists.
    """
    rows, names = _species(lines)
    seen = F.transform("species", lambda x: (~x.isin("?", "0")).cast("byte"))
    counts = (rows.where(is_dated()).select(seen.alias("seen"))
              .mapInArrow(_pairs_seen, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n_both")))
    # The species' own counts are on the diagonal, that of all checklists comes as a species that is always there.
    everywhere = len(SPECIES_POSITIONS)
    counts = cut_lineage(counts)
    own = counts.where((F.col("b") == everywhere) & (F.col("a") < everywhere))
    total = counts.where(F.col("a") == everywhere).agg(F.max("n_both")).first()[0] or 0
    ends = lambda x: own.select(F.col("a").alias(x), F.col("n_both").alias(f"n_{x}")).join(names.toDF(x, f"species_{x}"), x, "left")
    place = lambda x: (F.col(x) + SPECIES_POSITIONS[0]).alias(f"position_{x}")
    above = F.lit(total) * F.col("n_both") > F.col("n_a") * F.col("n_b")
    return (counts.where((F.col("a") < F.col("b")) & (F.col("b") < everywhere)).join(ends("a"), "a").join(ends("b"), "b").where(above)
            .select(place("a"), place("b"), "species_a", "species_b", "n_a", "n_b", "n_both",
                    (F.lit(total) * F.col("n_both") / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def _pairs_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows have both of every two marks; an extra mark, the last one, is on every row."""
    size = len(SPECIES_POSITIONS)
    found = np.zeros((size + 1, size + 1), np.int64)
    for batch in batches:
        seen = batch.column("seen").flatten().to_numpy().reshape(len(batch), size)
        seen = np.column_stack([seen, np.ones(len(batch))]).astype(np.float32)
        found += (seen.T @ seen).astype(np.int64)
    a, b = np.nonzero(np.triu(found))
    yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(found[a, b])], ["a", "b", "n"])


def _species(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Full lines with their species fields, and the species' names by place."""
    # As in checklist_fields, a one-row generator keeps filters from splitting each line again.
    rows = lines.select("line_id", F.explode(F.array(F.split("line", ",", -1))).alias("parts"))
    rows = rows.where(F.size("parts") >= MIN_FIELDS).select(
        "line_id", F.size("parts").alias("n_fields"),
        *[F.get("parts", FIELD_POSITIONS[name]).alias(name) for name in ("year", "month", "day")],
        F.slice("parts", SPECIES_POSITIONS[0] + 1, len(SPECIES_POSITIONS)).alias("species"))
    header = rows.where(F.col("year") == "YEAR").agg(F.min_by("species", "line_id").alias("species"))
    return rows, header.select(F.posexplode("species").alias("at", "species"))


def species_frequency(lines: DataFrame) -> DataFrame:
    """Share of each month's dated checklists that report each species.

    One row per species field and month: ``position, species, month,
    n_checklists, n_present, frequency``.  A species is reported by any text
    but exactly '?' or '0'; its name comes from the header line, the first of
    several, and is NULL without one.
    """
    rows, names = _species(lines)
    counts = (rows.where(is_dated()).select("month", F.posexplode("species").alias("at", "seen"))
              .groupBy("at", "month")
              .agg(F.count(F.lit(1)).alias("n_checklists"), F.count_if(~F.col("seen").isin("?", "0")).alias("n_present")))
    return counts.join(names, "at", "left").select(
        (F.col("at") + SPECIES_POSITIONS[0]).alias("position"), "species", "month", "n_checklists", "n_present",
        (F.col("n_present") / F.col("n_checklists")).alias("frequency"))
