from flightdeck.llm.tables import small_batches


def test_python_gets_few_rows_at_a_time_within_the_block_only(spark):
    rows = spark.range(5000).coalesce(1)

    def longest() -> int:
        sizes = rows.mapInPandas(lambda batches: (batch.head(1).assign(id=len(batch)) for batch in batches), "id long")
        return max(row.id for row in sizes.collect())

    before = longest()
    with small_batches(spark, 700):
        assert longest() == 700
    assert longest() == before > 700
