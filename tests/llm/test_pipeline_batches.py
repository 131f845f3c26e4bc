import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightdeck.llm.tables import keep_batches_small

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def batch_rows(spark):
    """Sets how many rows Python gets at a time; the session's own number returns afterwards."""
    before = spark.conf.get(SETTING)
    yield lambda rows: spark.conf.set(SETTING, str(rows))
    spark.conf.set(SETTING, before)


def test_languages_are_told_of_few_texts_at_a_time(spark, monkeypatch, batch_rows):
    batch_rows(10_000)

    @F.pandas_udf("lang string, score double")
    def length(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"lang": str(len(texts)), "score": 1.0}, index=texts.index)

    monkeypatch.setattr(corpus_pipeline, "train", lambda docs: None)
    monkeypatch.setattr(corpus_pipeline, "language_of", lambda text, model: length(text))
    docs = spark.range(2500).coalesce(1).selectExpr("id AS doc_id", "'made-up text' AS text", "CAST(NULL AS string) AS lang")
    found = corpus_pipeline.identify_language(spark, docs, "").groupBy("lang").count().collect()
    assert sorted(map(tuple, found)) == [("1000", 2000), ("500", 500)]


def test_a_smaller_number_of_rows_stays(spark, batch_rows):
    for rows, kept in ((200, "200"), (5000, "1000"), (0, "1000")):
        batch_rows(rows)
        keep_batches_small(spark)
        assert spark.conf.get(SETTING) == kept
