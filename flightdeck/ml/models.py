"""Delay classifiers: training, scoring, saving and comparing model families.

Every family trains on the same feature pipeline (codes indexed on the
training rows) and every scored output has the same shape: flight_id,
label, an integer prediction and the class probabilities as an array.
"""

from __future__ import annotations

import datetime
import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.labels import CLASS_DESCRIPTIONS
from flightdeck.ml import metrics
from flightdeck.ml.boosting import fit_softmax_boosting
from flightdeck.ml.features import feature_pipeline, training_rows, with_split

FAMILIES = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes", "boosted_trees"]

SPLIT_SEED = 2025
MODEL_SEED = 42


def decision_tree(max_depth: int = 16, min_info_gain: float = 0.0) -> DecisionTreeClassifier:
    # Node-id caching and a larger histogram budget only speed up deep trees; the model is unchanged.
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  minInfoGain=min_info_gain, maxBins=32, impurity="gini", seed=MODEL_SEED,
                                  maxMemoryInMB=1024, cacheNodeIds=True)


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=0.0,
                              elasticNetParam=0.0, maxIter=100, fitIntercept=True)


def random_forest(trees: int = 3, max_depth: int = 10) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=max_depth,
                                  impurity="gini", seed=MODEL_SEED)


def naive_bayes(smoothing: float = 0.0003) -> NaiveBayes:
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")


def tree_pipeline(max_depth: int = 16, min_info_gain: float = 0.0) -> Pipeline:
    """Feature stages followed by the deployed decision tree."""
    return Pipeline(stages=[*feature_pipeline().getStages(), decision_tree(max_depth, min_info_gain)])


# Learners hold their input with every slot of the feature vector written out, several hundred bytes a row.
ROWS_PER_PARTITION = 100_000


def balanced(df: DataFrame) -> DataFrame:
    """Spread a training set over all cores, in partitions of bounded size, and cache it.

    Iterative learners scan their input once per tree level or iteration;
    an input read from a few large files would otherwise keep most cores idle
    and give each task a share that grows with the input.
    """
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PARTITION))
    if df.rdd.getNumPartitions() < wanted:
        df = df.repartition(wanted)
    return df.cache()


def fit_tree_model(train: DataFrame, max_depth: int = 16, min_info_gain: float = 0.0) -> PipelineModel:
    """The deployed pipeline (features, then the tree) fitted on training rows."""
    features = feature_pipeline().fit(train)
    assembled = balanced(features.transform(train).select("features", "label"))
    tree = decision_tree(max_depth, min_info_gain).fit(assembled)
    assembled.unpersist()
    return PipelineModel(stages=[*features.stages, tree])


def prediction_rows(scored: DataFrame) -> DataFrame:
    """flight_id, label, integer prediction and probabilities of a scored frame."""
    probs = F.col("probability")
    if dict(scored.dtypes)["probability"] != "array<double>":
        probs = vector_to_array(probs)
    return scored.select("flight_id", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"), probs.alias("probability"))


class FittedFamily:
    """A feature pipeline and one classifier fitted on the same training rows."""

    def __init__(self, family: str, features, classifier):
        self.family = family
        self.features = features
        self.classifier = classifier

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.classifier.transform(self.features.transform(rows))

    def predictions(self, rows: DataFrame) -> DataFrame:
        return prediction_rows(self.transform(rows))


def fit_family(family: str, train: DataFrame, features=None, boosting_rounds: int = 100,
               assembled: DataFrame | None = None) -> FittedFamily:
    """Fit one model family on training rows (features are built from ``train`` when not given).

    A caller that fits several families passes the ``assembled`` vectors and labels, and releases them.
    """
    features = features or feature_pipeline().fit(train)
    own = assembled is None
    if own:
        assembled = balanced(features.transform(train).select("features", "label"))
    if family == "boosted_trees":
        model = fit_softmax_boosting(assembled, rounds=boosting_rounds, max_depth=6, learning_rate=0.3)
    else:
        estimator = {
            "logistic_regression": logistic_regression,
            "decision_tree": decision_tree,
            "random_forest": random_forest,
            "naive_bayes": naive_bayes,
        }[family]()
        model = estimator.fit(assembled)
    if own:
        assembled.unpersist()
    return FittedFamily(family, features, model)


def split_rows(flights: DataFrame, test_ratio: float = 0.2, seed: int = SPLIT_SEED):
    """Training rows of ``flights`` split into (train, test)."""
    marked = with_split(training_rows(flights), test_ratio, seed)
    train = marked.where(F.col("split") == "train").drop("split")
    test = marked.where(F.col("split") == "test").drop("split")
    return train, test


def family_predictions(flights: DataFrame, family: str, boosting_rounds: int = 100) -> DataFrame:
    """Fit ``family`` on the train rows and predict the test rows."""
    train, test = split_rows(flights)
    fitted = fit_family(family, train, boosting_rounds=boosting_rounds)
    return fitted.predictions(test)


def compare_models(flights: DataFrame, families: list[str] | None = None,
                   boosting_rounds: int = 100) -> DataFrame:
    """Fit every family on one split and report accuracy and F1 on train and test rows."""
    spark = flights.sparkSession
    train, test = split_rows(flights)
    train, test = balanced(train), balanced(test)
    features = feature_pipeline().fit(train)
    assembled = balanced(features.transform(train).select("features", "label"))
    results = []
    for family in families or FAMILIES:
        fitted = fit_family(family, train, features, boosting_rounds, assembled)
        for split, rows in (("train", train), ("test", test)):
            # Two metric values per model and split reach the Spark driver.
            row = metrics.f1_scores(fitted.predictions(rows)).first()
            results.append((family, split, row.accuracy, row.f1_micro, row.f1_macro))
    for used in (assembled, train, test):
        used.unpersist()
    return spark.createDataFrame(
        results, "family string, split string, accuracy double, f1_micro double, f1_macro double")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def reload_check(flights: DataFrame, model_dir: str) -> DataFrame:
    """Fit the deployed tree, save it with overwrite, load it back and score the test rows with both."""
    train, test = split_rows(flights)
    model = fit_tree_model(train)
    save_model(model, model_dir)
    loaded = load_model(model_dir)
    first = model.transform(test).select(
        "flight_id", F.col("label").cast("int").alias("label"),
        *[c for c in test.columns if c not in ("flight_id", "label")],
        F.col("prediction").cast("int").alias("prediction_saved"))
    second = loaded.transform(first)
    return second.select("flight_id", "label", "prediction_saved",
                         F.col("prediction").cast("int").alias("prediction_loaded"))


def training_run(flights: DataFrame, model_dir: str, max_depth: int = 16, min_info_gain: float = 0.0,
                 test_ratio: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Label, split, fit the tree, evaluate both splits, save the model and a metrics record.

    The model goes to ``<model_dir>/model`` and the record, one JSON line,
    to ``<model_dir>/metrics``.  Returns the two metric rows.
    """
    spark = flights.sparkSession
    rows = training_rows(flights)
    marked = with_split(rows, test_ratio, seed).cache()
    train = marked.where(F.col("split") == "train").drop("split")
    model = fit_tree_model(train, max_depth, min_info_gain)
    save_model(model, os.path.join(model_dir, "model"))
    scored = model.transform(marked).select(
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"), "split")
    results = {}
    for split in ("train", "test"):
        row = metrics.f1_scores(scored.where(F.col("split") == split)).collect()[0]
        results[split] = {k: row[k] for k in ("accuracy", "f1_micro", "f1_macro")}
    record = {
        "timestamp": datetime.datetime.now(datetime.timezone.utc).isoformat(),
        "parameters": {"max_depth": max_depth, "min_info_gain": min_info_gain, "test_ratio": test_ratio},
        "train": results["train"],
        "test": results["test"],
        "label_names": {str(i): name for i, name in enumerate(CLASS_DESCRIPTIONS)},
    }
    spark.createDataFrame([(json.dumps(record),)], "value string").write.mode("overwrite").text(
        os.path.join(model_dir, "metrics"))
    marked.unpersist()
    return spark.createDataFrame(
        [(s, results[s]["accuracy"], results[s]["f1_micro"], results[s]["f1_macro"]) for s in ("train", "test")],
        "split string, accuracy double, f1_micro double, f1_macro double")


def score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Training rows scored by a saved pipeline (unseen codes score with all-zero slots)."""
    return prediction_rows(model.transform(rows))
