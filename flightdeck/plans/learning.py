"""Delay-model queries over the flight table: training input, features, models and evaluation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.ml import features, models
from flightdeck.session import job_dir, path_exists, stable_dir
from flightdeck.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    # Training reads the table as delivered (repeats included, no deduplication).
    return read_table(spark, data_dir, "flight_legs")


def training_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_rows(_flights(spark, data_dir))


def flight_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.profile(training_rows_report(spark, data_dir))


def train_test_split_report(spark: SparkSession, data_dir: str, test_ratio: float = 0.2,
                            seed: int = models.SPLIT_SEED) -> DataFrame:
    return features.with_split(training_rows_report(spark, data_dir), test_ratio, seed).select(
        "flight_id", "label", "split")


def label_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_distribution(
        features.with_split(training_rows_report(spark, data_dir), 0.2, models.SPLIT_SEED))


def category_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_index(training_rows_report(spark, data_dir))


def feature_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_vectors(training_rows_report(spark, data_dir))


def decision_tree_predictions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.family_predictions(_flights(spark, data_dir), "decision_tree")


def logistic_predictions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.family_predictions(_flights(spark, data_dir), "logistic_regression")


def random_forest_predictions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.family_predictions(_flights(spark, data_dir), "random_forest")


def naive_bayes_predictions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.family_predictions(_flights(spark, data_dir), "naive_bayes")


def boosted_tree_predictions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.family_predictions(_flights(spark, data_dir), "boosted_trees")


def compare_models_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.compare_models(_flights(spark, data_dir))


def model_reload_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reload_check(_flights(spark, data_dir), job_dir(spark, "reload_check"))


# Layout of a saved delay model folder; a new layout never reads a folder saved under an old one.
MODEL_LAYOUT = "v1"


def delay_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the deployed delay model trained on ``data_dir``."""
    return stable_dir(spark, f"delay_model-{MODEL_LAYOUT}", data_dir)


def train_delay_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job: fit the deployed tree, save it with its metrics record, return the metrics."""
    return models.training_run(_flights(spark, data_dir), delay_model_dir(spark, data_dir))


def saved_delay_model(spark: SparkSession, data_dir: str):
    """The deployed model of ``data_dir``, trained first if it has not been saved yet."""
    path = os.path.join(delay_model_dir(spark, data_dir), "model")
    if not path_exists(spark, path):
        models.training_run(_flights(spark, data_dir), delay_model_dir(spark, data_dir))
    return models.load_model(path)


def score_flights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored with the saved delay model."""
    return models.score(training_rows_report(spark, data_dir), saved_delay_model(spark, data_dir))


# ---------------------------------------------------------------- DuckDB SQL

TRAINING_ROWS_SQL = """
WITH t AS (
  SELECT CASE WHEN fl_date IS NULL OR op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL
                   OR op_carrier_fl_num IS NULL THEN NULL
              ELSE split_part(fl_date, ' ', 1) || '_' || op_unique_carrier || '_' || origin || '_' || dest || '_'
                   || CAST(op_carrier_fl_num AS VARCHAR) END AS flight_id,
         quarter, month, day_of_month, day_of_week, op_unique_carrier, origin, dest,
         CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance, crs_dep_time,
         CASE WHEN dep_delay IS NULL OR isnan(dep_delay) THEN NULL WHEN dep_delay <= 0 THEN 0
              WHEN dep_delay <= 30 THEN 1 ELSE 2 END AS label
  FROM flight_legs)
SELECT * FROM t
WHERE quarter IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL
  AND op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL
  AND crs_dep_time IS NOT NULL AND label IS NOT NULL
"""

CATEGORY_INDEX_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
c AS (SELECT 'op_unique_carrier' AS column_name, op_unique_carrier AS value, count(*) AS rows FROM t GROUP BY 2
      UNION ALL SELECT 'origin', origin, count(*) FROM t GROUP BY 2
      UNION ALL SELECT 'dest', dest, count(*) FROM t GROUP BY 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx,
       rows
FROM c
"""

# Split of each training row: an MD5 of the seed and the row's values, read as a fraction.
_SPLIT_TEXT = " || '|' || ".join(
    ["'2025'"] + [f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in
                  ["flight_id", "quarter", "month", "day_of_month", "day_of_week", "op_unique_carrier",
                   "origin", "dest", "distance", "crs_dep_time", "label"]])

TRAIN_TEST_SPLIT_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL})
SELECT flight_id, label,
       CASE WHEN CAST(('0x' || substr(md5({_SPLIT_TEXT}), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM t
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
c AS (SELECT split, label, count(*) AS rows FROM s GROUP BY split, label)
SELECT split, label, rows, floor(rows * 100.0 / sum(rows) OVER (PARTITION BY split) * 10 + 0.5) / 10 AS pct
FROM c
"""


def _one_hot_sql(column: str, index: str) -> str:
    size = f"(SELECT count(*) FROM ci WHERE column_name = '{column}')"
    return f"list_transform(range({size}), lambda i: CASE WHEN i = {index} THEN 1.0 ELSE 0.0 END)"


FEATURE_VECTORS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
ci AS ({CATEGORY_INDEX_SQL}),
j AS (
  SELECT t.*, c.idx AS carrier_idx, o.idx AS origin_idx, d.idx AS dest_idx
  FROM t
  JOIN ci c ON c.column_name = 'op_unique_carrier' AND c.value = t.op_unique_carrier
  JOIN ci o ON o.column_name = 'origin' AND o.value = t.origin
  JOIN ci d ON d.column_name = 'dest' AND d.value = t.dest)
SELECT flight_id, label,
  [CAST(quarter AS DOUBLE), CAST(month AS DOUBLE), CAST(day_of_month AS DOUBLE), CAST(day_of_week AS DOUBLE)]
  || {_one_hot_sql("op_unique_carrier", "carrier_idx")}
  || {_one_hot_sql("origin", "origin_idx")}
  || {_one_hot_sql("dest", "dest_idx")}
  || [distance, CAST(crs_dep_time AS DOUBLE)] AS features
FROM j
"""
