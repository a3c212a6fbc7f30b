"""Named classifier queries over a folder holding the checklist tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.operators import checklists, forest, nearest_station
from brightwork.plans import climate_queries, forest_jobs
from brightwork.plans.tables import table, table_path
from brightwork.session import work_dir
from brightwork.sources import load_model, save_model

LABELED = "checklists_labeled"
UNLABELED = "checklists_unlabeled"


def _fields(spark: SparkSession, data_dir: str, name: str = LABELED) -> DataFrame:
    return checklists.checklist_fields(table(spark, data_dir, name).select("line_id", "line"))


def checklist_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).drop("line", "line_key")


def dated_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    return (checklists.dated_checklists(_fields(spark, data_dir))
            .select("line_id", "sampling_id", "year", "month", "day"))


def checklist_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (checklists.dated_checklists(_fields(spark, data_dir))
            .select("line_id", "sampling_id", "target", checklists.label().alias("label")))


def count_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (checklists.dated_checklists(_fields(spark, data_dir))
            .select("line_id", "count_type", checklists.count_code().alias("count_code")))


def checklist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return checklists.checklist_features(_fields(spark, data_dir))


def checklist_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable lines of both tables, written with their reason and read back."""
    rejects = (checklists.checklist_rejects(_fields(spark, data_dir, LABELED), "labeled")
               .unionByName(checklists.checklist_rejects(_fields(spark, data_dir, UNLABELED), "unlabeled")))
    out = work_dir(spark, "checklist_rejects")
    rejects.write.parquet(out)
    return spark.read.parquet(out).select("source", "line_id", "reason")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = forest_jobs.labelled_examples(_fields(spark, data_dir))
    return ex.select("line_id", "sampling_id", "label", checklists.feature_array("f_").alias("features"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = forest_jobs.labelled_examples(_fields(spark, data_dir))
    return forest.holdout_split(ex).select("line_id", "sampling_id", "side")


def _train(spark: SparkSession, data_dir: str, name: str) -> str:
    out = work_dir(spark, name)
    forest_jobs.forest_training_job(spark, table_path(data_dir, LABELED), f"{out}/model",
                                    f"{out}/training", fmt="parquet")
    return out


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _train(spark, data_dir, "train_forest")
    return spark.read.parquet(f"{out}/training/test_predictions")


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "forest_training_job")
    return forest_jobs.forest_training_job(spark, table_path(data_dir, LABELED), f"{out}/model",
                                           f"{out}/training", fmt="parquet")


def forest_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _train(spark, data_dir, "forest_scoring_job")
    return forest_jobs.forest_scoring_job(spark, f"{out}/model", table_path(data_dir, UNLABELED),
                                          f"{out}/scoring", fmt="parquet")


def prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _train(spark, data_dir, "prediction_lines")
    forest_jobs.forest_scoring_job(spark, f"{out}/model", table_path(data_dir, UNLABELED),
                                   f"{out}/scoring", fmt="parquet")
    return spark.read.option("lineSep", "\n").text(f"{out}/scoring/lines").withColumnRenamed("value", "line")


def forest_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted forest and of the same forest saved and loaded back."""
    out = work_dir(spark, "forest_model_reload")
    ex = forest.holdout_split(forest_jobs.labelled_examples(_fields(spark, data_dir)))
    model = forest.train_forest(checklists.feature_vector(ex.where(F.col("side") == "train")))
    to_score = forest_jobs.scoring_examples(checklists.clean_checklists(_fields(spark, data_dir, UNLABELED)))
    before = forest.predict(model, to_score).select(
        "line_id", F.col("prediction").cast("int").alias("prediction_before"))
    before.write.parquet(f"{out}/before")
    save_model(model, f"{out}/model")
    reloaded = load_model(f"{out}/model")
    after = forest.predict(reloaded, to_score).select(
        "line_id", F.col("prediction").cast("int").alias("prediction_after"))
    return spark.read.parquet(f"{out}/before").join(after, "line_id", "inner")


def holdout_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = forest_jobs.labelled_examples(_fields(spark, data_dir))
    scored = ex.withColumn("prediction", forest.month_rule_prediction("f_month"))
    return forest.error_rate(scored)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = checklists.clean_checklists(_fields(spark, data_dir, UNLABELED))
    return clean.select("line_id", "sampling_id", checklists.feature_array("f_").alias("features"))


def presence_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and predicted presence of the target species by one-degree cell and month."""
    out = _train(spark, data_dir, "presence_map")
    return forest_jobs.presence_map_job(spark, f"{out}/model", table_path(data_dir, LABELED),
                                        table_path(data_dir, UNLABELED), f"{out}/map", fmt="parquet")


def species_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return checklists.species_frequency(table(spark, data_dir, LABELED))


def species_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checklists.species_pairs(table(spark, data_dir, LABELED))


def checklist_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both checklist tables with the day's temperatures at the nearest station that reported."""
    days = climate_queries.station_days(spark, data_dir)
    places = [checklists.checklist_places(table(spark, data_dir, name)).withColumn("source", F.lit(source))
              for name, source in ((LABELED, "labeled"), (UNLABELED, "unlabeled"))]
    found = nearest_station.checklist_weather(places[0].union(places[1]), days, table(spark, data_dir, "stations"))
    return found.select("source", "line_id", "sampling_id", "station_id", "distance_km", "tmin", "tmax")


# ------------------------------------------------------------ DuckDB oracles

def _fields_sql(table_name: str) -> str:
    picks = ",\n       ".join(f"parts[{pos + 1}] AS {name}"
                              for name, pos in checklists.FIELD_POSITIONS.items())
    return f"""
SELECT line_id, CAST(len(parts) AS INTEGER) AS n_fields,
       {picks}
FROM (SELECT line_id, string_split(line, ',') AS parts FROM {table_name}) AS s
"""


_DATED = "n_fields >= 1096 AND year NOT IN ('?', 'YEAR') AND month <> '?' AND day <> '?'"
_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _feature_sql(name: str, default: float | None) -> str:
    if name == "count_type":
        return ("CAST(CASE count_type WHEN 'P21' THEN 1 WHEN 'P22' THEN 2 WHEN 'P34' THEN 2 "
                "WHEN 'P23' THEN 3 WHEN 'P35' THEN 3 WHEN 'P20' THEN 4 ELSE 5 END AS DOUBLE)")
    return f"CASE WHEN {name} IN ('X', '?') THEN {default} ELSE TRY_CAST({name} AS DOUBLE) END"


def _reason_sql() -> str:
    numbers = " AND ".join(f"({n} IN ('X', '?') OR regexp_full_match({n}, {_DECIMAL}))"
                           for n, _, _ in checklists.FEATURE_SLOTS if n != "count_type")
    cats = " AND ".join(
        f"(({_feature_sql(n, d)}) = floor({_feature_sql(n, d)}) AND ({_feature_sql(n, d)}) >= 0 "
        f"AND ({_feature_sql(n, d)}) < {a})"
        for n, d, a in checklists.FEATURE_SLOTS if a and n != "count_type")
    return (f"CASE WHEN n_fields < 1096 THEN 'short' "
            f"WHEN NOT ({_DATED}) THEN NULL "
            f"WHEN NOT ({numbers}) THEN 'bad_number' "
            f"WHEN NOT ({cats}) THEN 'bad_category' END")


def _features_sql(table_name: str) -> str:
    feats = ",\n       ".join(f"{_feature_sql(n, d)} AS {n}" for n, d, _ in checklists.FEATURE_SLOTS)
    return f"""
SELECT line_id, sampling_id, target,
       {feats}
FROM ({_fields_sql(table_name)}) AS f
WHERE {_DATED} AND ({_reason_sql()}) IS NULL
"""


CHECKLIST_FIELDS_SQL = _fields_sql(LABELED)

DATED_CHECKLISTS_SQL = f"""
SELECT line_id, sampling_id, year, month, day FROM ({CHECKLIST_FIELDS_SQL}) AS f WHERE {_DATED}
"""

CHECKLIST_LABELS_SQL = f"""
SELECT line_id, sampling_id, target, CASE WHEN target IN ('?', '0') THEN 0.0 ELSE 1.0 END AS label
FROM ({CHECKLIST_FIELDS_SQL}) AS f WHERE {_DATED}
"""

COUNT_TYPE_CODES_SQL = f"""
SELECT line_id, count_type, CAST({_feature_sql('count_type', None)} AS INTEGER) AS count_code
FROM ({CHECKLIST_FIELDS_SQL}) AS f WHERE {_DATED}
"""

CHECKLIST_FEATURES_SQL = f"""
SELECT line_id, sampling_id, CASE WHEN target IN ('?', '0') THEN 0.0 ELSE 1.0 END AS label,
       {", ".join(checklists.FEATURE_NAMES)}
FROM ({_features_sql(LABELED)}) AS x
"""

CHECKLIST_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT 'labeled' AS source, line_id, {_reason_sql()} AS reason FROM ({_fields_sql(LABELED)}) AS a
  UNION ALL
  SELECT 'unlabeled' AS source, line_id, {_reason_sql()} AS reason FROM ({_fields_sql(UNLABELED)}) AS b
) AS r WHERE reason IS NOT NULL
"""

TRAINING_EXAMPLES_SQL = f"""
SELECT line_id, sampling_id, CASE WHEN target IN ('?', '0') THEN 0.0 ELSE 1.0 END AS label,
       [{", ".join(checklists.FEATURE_NAMES)}] AS features
FROM ({_features_sql(LABELED)}) AS x
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT line_id, sampling_id,
       CASE WHEN ('0x' || substr(md5('{forest.SEED}:' || md5(line)), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM ({_features_sql(LABELED)}) AS x JOIN {LABELED} USING (line_id)
"""

HOLDOUT_ERROR_RATE_SQL = f"""
SELECT count(*) AS n,
       count(*) FILTER (WHERE label <> prediction) AS n_wrong,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label <> prediction) / count(*) END AS error
FROM (SELECT CASE WHEN target IN ('?', '0') THEN 0.0 ELSE 1.0 END AS label,
             CASE WHEN month BETWEEN 4 AND 8 THEN 1.0 ELSE 0.0 END AS prediction
      FROM ({_features_sql(LABELED)}) AS x) AS s
"""

SCORING_FEATURES_SQL = f"""
SELECT line_id, sampling_id, [{", ".join(checklists.FEATURE_NAMES)}] AS features
FROM ({_features_sql(UNLABELED)}) AS x
"""

SPECIES_FREQUENCY_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, ',') AS parts FROM {LABELED}),
full_lines AS (SELECT * FROM s WHERE len(parts) >= 1096),
header AS (SELECT parts FROM full_lines WHERE parts[5] = 'YEAR' ORDER BY line_id LIMIT 1),
seen AS (SELECT parts[6] AS month, unnest(range(19, 953)) AS position, unnest(parts[20:953]) AS n
         FROM full_lines WHERE parts[5] NOT IN ('?', 'YEAR') AND parts[6] <> '?' AND parts[7] <> '?')
SELECT CAST(position AS INTEGER) AS position, (SELECT parts FROM header)[position + 1] AS species, month,
       count(*) AS n_checklists, count(*) FILTER (WHERE n NOT IN ('?', '0')) AS n_present,
       count(*) FILTER (WHERE n NOT IN ('?', '0')) / count(*) AS frequency
FROM seen GROUP BY position, month
"""

SPECIES_PAIRS_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, ',') AS parts FROM {LABELED}),
full_lines AS (SELECT * FROM s WHERE len(parts) >= 1096),
header AS (SELECT parts FROM full_lines WHERE parts[5] = 'YEAR' ORDER BY line_id LIMIT 1),
kept AS (SELECT line_id, parts FROM full_lines WHERE parts[5] NOT IN ('?', 'YEAR') AND parts[6] <> '?' AND parts[7] <> '?'),
flat AS (SELECT line_id, CAST(unnest(range(19, 953)) AS INTEGER) AS position, unnest(parts[20:953]) AS seen FROM kept),
present AS (SELECT line_id, position FROM flat WHERE seen NOT IN ('?', '0')),
own AS (SELECT position, count(*) AS n FROM present GROUP BY position),
both_seen AS (SELECT a.position AS position_a, b.position AS position_b, count(*) AS n_both
              FROM present a JOIN present b ON a.line_id = b.line_id AND a.position < b.position GROUP BY ALL)
SELECT position_a, position_b, (SELECT parts FROM header)[position_a + 1] AS species_a,
       (SELECT parts FROM header)[position_b + 1] AS species_b, a.n AS n_a, b.n AS n_b, n_both,
       (SELECT count(*) FROM kept) * n_both / (a.n * b.n) AS lift
FROM both_seen JOIN own a ON a.position = position_a JOIN own b ON b.position = position_b
WHERE (SELECT count(*) FROM kept) * n_both > a.n * b.n
"""
