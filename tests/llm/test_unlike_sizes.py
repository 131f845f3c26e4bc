from flightdeck.llm import similar_texts


def test_sets_of_very_different_size_are_linked(spark):
    words = [f"w{i}" for i in range(1250)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:510]))], "doc_id long, text string")
    assert {r.component_id for r in similar_texts.similar_groups(docs, words=1, similarity=40).collect()} == {1}
