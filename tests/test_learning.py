import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.ml import features, models
from flightdeck.plans import learning
from tests.helpers import assert_same_rows


def test_training_rows_match_sql(spark, small_dir, duck_small):
    assert_same_rows(learning.training_rows_report(spark, small_dir), duck_small, learning.TRAINING_ROWS_SQL)


def test_training_rows_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(learning.training_rows_report(spark, odd_dir), duck_odd, learning.TRAINING_ROWS_SQL)


def test_missing_columns_are_named(spark, tiny_dir):
    flights = spark.read.parquet(f"{tiny_dir}/flight_legs.parquet").drop("distance", "dest")
    with pytest.raises(ValueError, match="dest, distance|distance, dest"):
        features.training_rows(flights)


def test_category_index_matches_sql(spark, small_dir, duck_small):
    assert_same_rows(learning.category_index_report(spark, small_dir), duck_small, learning.CATEGORY_INDEX_SQL)


def test_feature_vectors_follow_category_index(spark, tiny_dir):
    rows = learning.training_rows_report(spark, tiny_dir)
    index = {(r.column_name, r.value): r.idx for r in features.category_index(rows).collect()}
    sizes = {c: sum(1 for k in index if k[0] == c) for c in features.CATEGORY_COLUMNS}
    vecs = features.feature_vectors(rows).limit(50).collect()
    raw = rows.limit(50).collect()
    for v, r in zip(vecs, raw):
        assert len(v.features) == 6 + sum(sizes.values())
        assert v.features[:4] == [r.quarter, r.month, r.day_of_month, r.day_of_week]
        offset = 4
        for c in features.CATEGORY_COLUMNS:
            slots = v.features[offset:offset + sizes[c]]
            assert slots.index(1.0) == index[(c, r[c])] and sum(slots) == 1.0
            offset += sizes[c]
        assert v.features[-2:] == [r.distance, float(r.crs_dep_time)]


def test_split_is_stable_and_near_ratio(spark, small_dir):
    a = learning.train_test_split_report(spark, small_dir)
    b = learning.train_test_split_report(spark, small_dir).repartition(7)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n) + 0.002
    for row in a.groupBy("label").agg(F.count("*").alias("n"),
                                      F.avg((F.col("split") == "test").cast("double")).alias("s")).collect():
        assert abs(row.s - 0.2) <= 4 * math.sqrt(0.16 / row.n) + 0.002


def test_label_distribution_sums_to_training_rows(spark, small_dir):
    dist = learning.label_distribution_report(spark, small_dir)
    per_label = {r.label: r.rows for r in dist.groupBy("label").agg(F.sum("rows").alias("rows")).collect()}
    direct = {r.label: r["count"] for r in learning.training_rows_report(spark, small_dir).groupBy("label").count().collect()}
    assert per_label == direct


def test_profile_matches_exact_moments(spark, small_dir, duck_small):
    got = {r.column_name: r for r in learning.flight_profile_report(spark, small_dir).collect()}
    for c in features.NUMERIC_PROFILE_COLUMNS:
        n, mean, sd, lo, hi = duck_small.sql(
            f"SELECT count({c}), avg({c}), stddev_samp({c}), min({c}), max({c}) FROM ({learning.TRAINING_ROWS_SQL})"
        ).fetchall()[0]
        row = got[c]
        assert row.n == n and abs(row.mean - mean) < 1e-9 and abs(row.stddev - sd) < 1e-9
        assert row.min == lo and row.max == hi
        for q, value in (("p25", row.p25), ("p50", row.p50), ("p75", row.p75)):
            exact_rank = math.ceil({"p25": 0.25, "p50": 0.5, "p75": 0.75}[q] * n)
            lo_rank, hi_rank = duck_small.sql(
                f"SELECT count(*) FILTER (WHERE {c} < {value}) + 1, count(*) FILTER (WHERE {c} <= {value}) "
                f"FROM ({learning.TRAINING_ROWS_SQL})").fetchall()[0]
            assert lo_rank - 0.01 * n <= exact_rank <= hi_rank + 0.01 * n


def _check_probabilities(rows):
    for r in rows:
        assert len(r.probability) == 3 and min(r.probability) >= 0
        assert abs(sum(r.probability) - 1) < 1e-9
        assert r.probability[r.prediction] == max(r.probability)


@pytest.mark.parametrize("family", ["decision_tree", "logistic_regression", "random_forest", "naive_bayes"])
def test_family_predictions_are_valid(spark, tiny_dir, family):
    out = models.family_predictions(spark.read.parquet(f"{tiny_dir}/flight_legs.parquet"), family)
    assert out.columns == ["flight_id", "label", "prediction", "probability"]
    _check_probabilities(out.collect())


def test_boosting_predictions_are_valid(spark, tiny_dir):
    out = models.family_predictions(spark.read.parquet(f"{tiny_dir}/flight_legs.parquet"), "boosted_trees",
                                    boosting_rounds=3)
    _check_probabilities(out.collect())


def test_partitions_of_a_training_set_have_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 100)
    spread = models.balanced(spark.range(5000).coalesce(1))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    spread.unpersist()
    assert sum(sizes) == 5000 and max(sizes) <= 110


def test_unseen_codes_still_score(spark, tiny_dir):
    flights = spark.read.parquet(f"{tiny_dir}/flight_legs.parquet")
    train, test = models.split_rows(flights)
    model = models.tree_pipeline(max_depth=5).fit(train)
    # A made-up carrier and airports the model never saw.
    unseen = test.limit(3).withColumns({"op_unique_carrier": F.lit("ZZ"), "origin": F.lit("QQQ"),
                                        "dest": F.lit("WWW")})
    _check_probabilities(models.score(unseen, model).collect())


def test_reload_gives_identical_predictions(spark, tiny_dir, tmp_path):
    flights = spark.read.parquet(f"{tiny_dir}/flight_legs.parquet")
    out = models.reload_check(flights, str(tmp_path / "model"))
    assert out.where(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0
    assert out.count() > 0


def test_training_run_writes_model_and_record(spark, tiny_dir, tmp_path):
    flights = spark.read.parquet(f"{tiny_dir}/flight_legs.parquet")
    result = models.training_run(flights, str(tmp_path / "run"), max_depth=5)
    rows = {r.split: r for r in result.collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r.accuracy == r.f1_micro and 0 <= r.f1_macro <= 1
    record = spark.read.json(str(tmp_path / "run" / "metrics")).collect()[0]
    assert record.parameters.max_depth == 5 and record.label_names["2"] == ">30 min delay"
    assert models.load_model(str(tmp_path / "run" / "model")) is not None


def test_compare_models_reports_each_family_and_split(spark, tiny_dir):
    flights = spark.read.parquet(f"{tiny_dir}/flight_legs.parquet")
    out = models.compare_models(flights, ["decision_tree", "naive_bayes", "boosted_trees"], boosting_rounds=2)
    rows = out.collect()
    assert {(r.family, r.split) for r in rows} == {(f, s) for f in ["decision_tree", "naive_bayes", "boosted_trees"]
                                                   for s in ["train", "test"]}
    for r in rows:
        assert r.accuracy == r.f1_micro and 0 <= r.f1_macro <= 1 and 0 <= r.accuracy <= 1


def test_compared_models_share_one_training_set(spark, tiny_dir, monkeypatch):
    spread = []
    monkeypatch.setattr(models, "balanced", lambda df: spread.append(df.columns) or df.cache())
    models.compare_models(spark.read.parquet(f"{tiny_dir}/flight_legs.parquet"), ["logistic_regression", "naive_bayes"])
    assert spread.count(["features", "label"]) == 1


def test_split_and_label_balance_match_sql(spark, small_dir, duck_small, odd_dir, duck_odd):
    for data_dir, con in ((small_dir, duck_small), (odd_dir, duck_odd)):
        assert_same_rows(learning.train_test_split_report(spark, data_dir), con, learning.TRAIN_TEST_SPLIT_SQL)
        assert_same_rows(learning.label_distribution_report(spark, data_dir), con, learning.LABEL_DISTRIBUTION_SQL)
        assert_same_rows(learning.feature_vectors_report(spark, data_dir), con, learning.FEATURE_VECTORS_SQL)
