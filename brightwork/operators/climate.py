"""Station climate: typed observations, means, yearly series and summaries.

Plan shape at any scale: a scan with the element filter pushed into it, a
partial hash aggregate per task, one exchange on the grouping key and a final
hash aggregate.  A station holding a large share of all rows costs nothing
extra, because each task sends at most one partial row per key; averages are
never averaged, only sums and counts are added.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.functions import is_eight_digits, java_double_string, null_as_none

TMIN = "TMIN"
TMAX = "TMAX"
TEMPERATURE_ELEMENTS = (TMIN, TMAX)


# ---------------------------------------------------------------- validity

def valid_condition() -> Column:
    """A usable reading has a value and an eight-digit date."""
    return F.col("value").isNotNull() & is_eight_digits("obs_date")


def quarantine_reason() -> Column:
    """Why a reading is unusable, or NULL when it is usable."""
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(~is_eight_digits("obs_date"), F.lit("bad_date")))


def typed_observations(obs: DataFrame) -> DataFrame:
    """Usable readings with their year; flags and load time are dropped."""
    return (obs.where(valid_condition())
            .select("station_id", "obs_date", "element", "value",
                    F.substring("obs_date", 1, 4).cast("int").alias("year")))


def quarantined_observations(obs: DataFrame) -> DataFrame:
    """Unusable readings with the reason, so they are kept rather than lost."""
    return (obs.where(~F.coalesce(valid_condition(), F.lit(False)))
            .select("station_id", "obs_date", "element", "value",
                    quarantine_reason().alias("reason")))


def select_elements(obs: DataFrame, elements: Iterable[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Readings whose element is exactly one of ``elements`` (case and spaces count)."""
    return obs.where(F.col("element").isin(list(elements)))


def with_year(obs: DataFrame) -> DataFrame:
    return obs.withColumn("year", F.substring("obs_date", 1, 4).cast("int"))


def _usable(obs: DataFrame) -> DataFrame:
    return obs.where(valid_condition())


def _value_if(element: str) -> Column:
    return F.when(F.col("element") == element, F.col("value"))


# ------------------------------------------------------------------ means

def mean_tmax(obs: DataFrame) -> DataFrame:
    """Mean TMAX per station over usable readings."""
    return (select_elements(_usable(obs), [TMAX])
            .groupBy("station_id")
            .agg(F.avg("value").alias("mean_tmax")))


def station_means(obs: DataFrame) -> DataFrame:
    """Mean TMIN and mean TMAX per station, each over its own readings.

    A station with only one side has NULL for the other; a station with
    neither is absent.
    """
    return (select_elements(_usable(obs))
            .groupBy("station_id")
            .agg(F.avg(_value_if(TMIN)).alias("mean_tmin"),
                 F.avg(_value_if(TMAX)).alias("mean_tmax")))


def element_vs_rest(obs: DataFrame, element: str = TMIN) -> DataFrame:
    """Mean of ``element`` and mean of every other usable reading per station.

    No element filter: any spelling other than ``element`` counts as the rest.
    Each mean is NULL exactly when its own count is zero.
    """
    is_element = F.col("element") == element
    return (_usable(obs)
            .groupBy("station_id")
            .agg(F.avg(F.when(is_element, F.col("value"))).alias("mean_element"),
                 F.avg(F.when(~is_element, F.col("value"))).alias("mean_rest")))


def yearly_means(obs: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and year (year from the date text)."""
    return (with_year(select_elements(_usable(obs)))
            .groupBy("station_id", "year")
            .agg(F.avg(_value_if(TMIN)).alias("mean_tmin"),
                 F.avg(_value_if(TMAX)).alias("mean_tmax")))


def station_series(yearly: DataFrame) -> DataFrame:
    """One row per station with its yearly means as a year-ordered array.

    The array has one entry per station-year, so its length is bounded by the
    number of years, however many readings the station has.
    """
    entry = F.struct(F.col("year").cast("int").alias("year"),
                     F.col("mean_tmin").alias("mean_tmin"),
                     F.col("mean_tmax").alias("mean_tmax"))
    return (yearly.groupBy("station_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("series")))


def station_coverage(obs: DataFrame) -> DataFrame:
    """Per station: span of years and readings by kind, usable or not.

    ``first_year`` and ``last_year`` span the usable readings (NULL when the
    station has none); ``n_tmin``, ``n_tmax`` and ``n_other`` count usable
    readings whose element is exactly TMIN, exactly TMAX or anything else;
    ``n_unusable`` counts readings without a value or an eight-digit date.
    One pass with a partial aggregate, like the means.
    """
    usable = F.coalesce(valid_condition(), F.lit(False))
    year = F.when(usable, F.substring("obs_date", 1, 4).cast("int"))
    element = F.col("element")
    return (obs.groupBy("station_id")
            .agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"),
                 F.count_if(usable & (element == TMIN)).alias("n_tmin"),
                 F.count_if(usable & (element == TMAX)).alias("n_tmax"),
                 F.count_if(usable & ~element.isin(TMIN, TMAX)).alias("n_other"),
                 F.count_if(~usable).alias("n_unusable")))


# -------------------------------------------------------------- summaries

SUMMARY_MEASURES = ("sum_tmin", "n_tmin", "sum_tmax", "n_tmax")


def summary_measures() -> list[Column]:
    """Sums and counts of usable TMIN and TMAX readings, for any grouping of readings."""
    usable = valid_condition()
    found = []
    for name, element in (("tmin", TMIN), ("tmax", TMAX)):
        value = F.when(usable, _value_if(element))
        found += [F.coalesce(F.sum(value), F.lit(0.0)).alias(f"sum_{name}"), F.count(value).alias(f"n_{name}")]
    return found


def summarize(obs: DataFrame, keys: Iterable[str] = ("station_id", "year")) -> DataFrame:
    """Mergeable sums and counts of TMIN and TMAX per key.

    A side without readings has sum 0.0 and count 0.  ``year`` is derived when
    it is a key and not already a column.
    """
    keys = list(keys)
    usable = select_elements(_usable(obs))
    if "year" in keys and "year" not in usable.columns:
        usable = with_year(usable)
    return usable.groupBy(*keys).agg(*summary_measures())


def add_summaries(summaries: DataFrame, keys: Iterable[str] = ("station_id",)) -> DataFrame:
    """Add sums and counts of summary rows that share ``keys``."""
    return (summaries.groupBy(*keys)
            .agg(F.sum("sum_tmin").alias("sum_tmin"),
                 F.sum("n_tmin").cast("bigint").alias("n_tmin"),
                 F.sum("sum_tmax").alias("sum_tmax"),
                 F.sum("n_tmax").cast("bigint").alias("n_tmax")))


def with_means(summary: DataFrame) -> DataFrame:
    """Append mean columns: sum / count, NULL where the count is zero."""
    return (summary
            .withColumn("mean_tmin", F.when(F.col("n_tmin") > 0, F.col("sum_tmin") / F.col("n_tmin")))
            .withColumn("mean_tmax", F.when(F.col("n_tmax") > 0, F.col("sum_tmax") / F.col("n_tmax"))))


def merge_summaries(*batches: DataFrame) -> DataFrame:
    """Station means from separately computed summaries of any key grain."""
    if not batches:
        raise ValueError("merge_summaries needs at least one batch")
    stacked = batches[0].select("station_id", *SUMMARY_MEASURES)
    for batch in batches[1:]:
        stacked = stacked.unionByName(batch.select("station_id", *SUMMARY_MEASURES))
    return with_means(add_summaries(stacked)).select("station_id", "mean_tmin", "mean_tmax")


def regional_means(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per region and year, over readings rather than stations.

    ``stations`` gives each ``station_id`` a ``region``; readings of stations
    that it does not list go to the NULL region.  Readings are summed per
    station and year before they meet the list, so the busiest station
    brings one row a year to the join.
    """
    yearly = summarize(obs, ("station_id", "year")).join(stations.select("station_id", "region"), "station_id", "left")
    sums = yearly.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("n_stations"), *[F.sum(name).alias(name) for name in SUMMARY_MEASURES])
    return with_means(sums).select("region", "year", "n_stations", "n_tmin", "mean_tmin", "n_tmax", "mean_tmax")


def station_days(obs: DataFrame) -> DataFrame:
    """Current TMIN and TMAX per station and day: the reading loaded last, of several the largest."""
    def current(element: str) -> Column:
        return F.max(F.when(F.col("element") == element, F.struct("loaded_at", "value")))["value"]

    return select_elements(_usable(obs)).groupBy("station_id", "obs_date").agg(
        current(TMIN).alias("tmin"), current(TMAX).alias("tmax"))


#: Readings that a task sorts at once for their versions, about.
READINGS_PER_PARTITION = 1_000_000


def reading_versions(obs: DataFrame) -> DataFrame:
    """Every current reading that a station, day and element ever had, with the time it was current.

    ``known_from`` is the load time that brought the value, ``known_to`` the one that brought
    another, NULL for the current one.  Of readings loaded at the same time the largest counts.
    One exchange by station, day and element serves all steps.  The readings are counted first, so
    that the partitions, and with them the memory of a task, stay of a size however many there are.
    """
    key = ["station_id", "obs_date", "element"]
    # Adding zero makes -0.0 and 0.0 the same value.
    readings = select_elements(_usable(obs)).select(*key, (F.col("value") + F.lit(0.0)).alias("value"), "loaded_at")
    parts = max(obs.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // READINGS_PER_PARTITION))
    loaded = (readings.repartition(parts, *key).groupBy(*key, "loaded_at").agg(F.max("value").alias("value")))
    order = Window.partitionBy(*key).orderBy("loaded_at")
    changes = loaded.withColumn("before", F.lag("value").over(order)).where(~F.col("value").eqNullSafe(F.col("before")))
    return changes.select(*key, "value", F.col("loaded_at").alias("known_from"), F.lead("loaded_at").over(order).alias("known_to"))


def days_as_of(versions: DataFrame, at: Column) -> DataFrame:
    """:func:`station_days` as it was known at the time ``at``, from :func:`reading_versions`."""
    known = versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    return known.groupBy("station_id", "obs_date").agg(F.max(_value_if(TMIN)).alias("tmin"), F.max(_value_if(TMAX)).alias("tmax"))


def heat_waves(days: DataFrame, percent: int = 95) -> DataFrame:
    """Runs of consecutive days above the station's own percentile: ``station_id, first_date, last_date, n_days, max_tmax, threshold``.

    ``days`` is :func:`station_days`; days without a TMAX or a real date do not count.  The
    threshold is the smallest TMAX that ``percent`` of the station's days do not exceed, exactly.
    It comes from counts per distinct value, so a station is never sorted day by day for it.
    """
    days = days.where(F.col("tmax").isNotNull()).select(
        "station_id", "obs_date", "tmax", F.try_to_date("obs_date", "yyyyMMdd").alias("day")).where("day IS NOT NULL")
    values = days.groupBy("station_id", "tmax").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("station_id").orderBy("tmax"))
    total = F.sum("n").over(Window.partitionBy("station_id"))
    thresholds = (values.select("station_id", "tmax", upto.alias("upto"), total.alias("total"))
                  .where(100 * F.col("upto") >= percent * F.col("total")).groupBy("station_id").agg(F.min("tmax").alias("threshold")))
    hot = days.join(thresholds, "station_id").where("tmax > threshold")
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    # Days of one run are as far from their place in the order as each other.
    return (hot.withColumn("run", F.date_sub("day", place)).groupBy("station_id", "threshold", "run")
            .agg(F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
                 F.count(F.lit(1)).cast("int").alias("n_days"), F.max("tmax").alias("max_tmax"))
            .select("station_id", "first_date", "last_date", "n_days", "max_tmax", "threshold"))


# ---------------------------------------------------------------- reports

def station_report_lines(means: DataFrame, sep: str = ", ",
                         columns: tuple[str, str] = ("mean_tmin", "mean_tmax")) -> DataFrame:
    """``station<sep>min<sep>max`` per station, ``None`` for a missing mean."""
    lo, hi = columns
    return means.select(F.concat(
        F.col("station_id"), F.lit(sep),
        null_as_none(java_double_string(lo)), F.lit(sep),
        null_as_none(java_double_string(hi))).alias("line"))


def series_report_lines(yearly: DataFrame) -> DataFrame:
    """``station,[(year,min,max),...]`` per station, ``None`` for a missing mean.

    Built from the flat yearly means: each entry is formatted where it lies,
    then one exchange gathers a station's entries, at most one per year, and
    they are joined in year order.
    """
    entries = yearly.select(
        "station_id", "year",
        F.concat(F.lit("("), F.col("year").cast("string"), F.lit(","),
                 null_as_none(java_double_string("mean_tmin")), F.lit(","),
                 null_as_none(java_double_string("mean_tmax")), F.lit(")")).alias("entry"))
    grouped = (entries.groupBy("station_id")
               .agg(F.sort_array(F.collect_list(F.struct("year", "entry"))).alias("es")))
    return grouped.select(F.concat(
        F.col("station_id"), F.lit(",["),
        F.array_join(F.transform("es", lambda e: e["entry"]), ","),
        F.lit("]")).alias("line"))


def flatten_series(series: DataFrame) -> DataFrame:
    """Back from one row per station to one row per station and year."""
    return (series.select("station_id", F.explode("series").alias("e"))
            .select("station_id", "e.year", "e.mean_tmin", "e.mean_tmax"))
