"""Training rows, the reproducible split and the feature pipeline of the delay models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.keys import flight_id
from flightdeck.functions.labels import delay_label
from flightdeck.functions.numeric import half_up

# Columns the training input must have.
INPUT_COLUMNS = [
    "quarter", "month", "day_of_month", "day_of_week", "op_unique_carrier", "origin", "dest",
    "crs_dep_time", "distance", "dep_delay", "fl_date",
]

CATEGORY_COLUMNS = ["op_unique_carrier", "origin", "dest"]
CALENDAR_COLUMNS = ["quarter", "month", "day_of_month", "day_of_week"]
PREDICTORS = [*CALENDAR_COLUMNS, *CATEGORY_COLUMNS, "distance", "crs_dep_time"]
NUMERIC_PROFILE_COLUMNS = [*CALENDAR_COLUMNS, "distance", "crs_dep_time", "label"]

TRAINING_TYPES = {
    "quarter": "int", "month": "int", "day_of_month": "int", "day_of_week": "int",
    "op_unique_carrier": "string", "origin": "string", "dest": "string", "distance": "double",
    "crs_dep_time": "int",
}


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail, naming every missing column, before any work is done."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def training_rows(df: DataFrame) -> DataFrame:
    """Nine predictors and the delay label per flight, with the flight id; incomplete rows dropped."""
    require_columns(df, INPUT_COLUMNS)

    def typed(c: str):
        v = F.col(c).try_cast(TRAINING_TYPES[c])
        if TRAINING_TYPES[c] == "double":
            v = F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
        return v.alias(c)

    rows = df.select(
        flight_id().alias("flight_id"),
        *[typed(c) for c in PREDICTORS],
        delay_label(F.col("dep_delay")).alias("label"),
    )
    return rows.dropna(subset=[*PREDICTORS, "label"])


def split_bucket(seed: int) -> F.Column:
    """Uniform value in [0, 1) from an MD5 of the seed and the whole training row."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("\\N"))
                                                 for c in ["flight_id", *PREDICTORS, "label"]])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(16**8))


def with_split(rows: DataFrame, test_ratio: float = 0.2, seed: int = 2025) -> DataFrame:
    """Mark each row train or test.

    The split depends only on the seed and the row's values: equal rows
    share a split, and neither partitioning nor row order changes it.
    """
    return rows.withColumn("split", F.when(split_bucket(seed) < test_ratio, "test").otherwise("train"))


def label_distribution(split_rows: DataFrame) -> DataFrame:
    """Rows and percent (1 place) per class in each split."""
    counts = split_rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    per_split = F.sum("rows").over(Window.partitionBy("split"))
    return counts.select("split", "label", "rows",
                         half_up(F.col("rows") * 100.0 / per_split, 1).alias("pct"))


def profile(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, quartiles and maximum per numeric column.

    One global aggregation with map-side partial states; quartiles come from
    ``percentile_approx`` whose sketch size does not grow with the data.
    """
    columns = columns or NUMERIC_PROFILE_COLUMNS
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], 10000).alias(f"{c}__q"),
        ]
    one = rows.agg(*aggs)
    parts = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("long").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("p25"), F.col(f"{c}__q")[1].alias("p50"), F.col(f"{c}__q")[2].alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return one.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def _indexer(c: str) -> StringIndexer:
    return StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def feature_pipeline() -> Pipeline:
    """Index the three codes by frequency, one-hot them and assemble the feature vector.

    The indexers keep unseen codes at an extra index that the encoder
    drops, so an unseen code encodes as all zeros.  Order: calendar,
    carrier, origin, destination, distance, scheduled departure.
    """
    stages = [_indexer(c) for c in CATEGORY_COLUMNS]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORY_COLUMNS],
                                outputCols=[f"{c}_vec" for c in CATEGORY_COLUMNS], dropLast=True))
    stages.append(VectorAssembler(
        inputCols=[*CALENDAR_COLUMNS, *[f"{c}_vec" for c in CATEGORY_COLUMNS], "distance", "crs_dep_time"],
        outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)


def category_index(rows: DataFrame) -> DataFrame:
    """Index of each code per category column: most frequent first, ties by code."""
    parts = []
    for c in CATEGORY_COLUMNS:
        counts = rows.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        order = Window.orderBy(F.col("rows").desc(), F.col("value").asc())
        parts.append(counts.select(F.lit(c).alias("column_name"), "value",
                                   (F.row_number().over(order) - 1).cast("int").alias("idx"),
                                   F.col("rows").cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_vectors(rows: DataFrame, fitted=None) -> DataFrame:
    """flight_id, label and the assembled features as an array of doubles."""
    fitted = fitted or feature_pipeline().fit(rows)
    return fitted.transform(rows).select("flight_id", "label",
                                         vector_to_array("features").alias("features"))
