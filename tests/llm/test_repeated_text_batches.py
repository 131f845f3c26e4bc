from flightdeck.llm import repeated_text


def test_passages_are_looked_for_in_few_texts_at_a_time(spark, monkeypatch):
    # Made-up texts: the second repeats five words of the first.
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "x a b c d e")], "doc_id long, text string")
    setting, batches, find = "spark.sql.execution.arrow.maxRecordsPerBatch", [], repeated_text.repeated_spans
    before = spark.conf.get(setting)
    monkeypatch.setattr(repeated_text, "repeated_spans", lambda *args: batches.append(spark.conf.get(setting)) or find(*args))
    found = repeated_text.remove_repeated(docs, 5).select("doc_id", "_cut.kept").collect()
    assert sorted(map(tuple, found)) == [(1, "a b c d e f"), (2, "x")]
    assert batches == ["1000"] and spark.conf.get(setting) == before != "1000"
