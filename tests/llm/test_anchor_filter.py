"""The filter that tells which passages may stand elsewhere, on made-up texts."""

import random

import pytest

from flightdeck.llm import anchors, repeated_text, suffixes


def test_filter_grows_with_the_collection_up_to_its_bound():
    assert anchors.filter_slots(0, 20) == anchors.LEAST_FILTER_SLOTS
    assert anchors.filter_slots(1 << 30, 20) == 1 << 28
    assert anchors.filter_slots(1 << 30, 50) == 1 << 26
    assert anchors.filter_slots(1 << 50, 20) == anchors.MOST_FILTER_SLOTS


@pytest.mark.parametrize("spans", [repeated_text.remove_repeated, suffixes.remove_shared])
def test_full_filter_changes_no_result(spark, monkeypatch, spans):
    rng = random.Random(4)
    shared = [" ".join(rng.choices("abcdefgh", k=70)) for _ in range(4)]
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(90))) + " " + rng.choice(shared) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def kept():
        return {r.doc_id: r.kept for r in spans(docs).select("doc_id", "_cut.kept").collect()}

    expected = kept()
    assert any(len(expected[i]) < len(text) for i, text in enumerate(texts))
    monkeypatch.setattr(anchors, "LEAST_FILTER_SLOTS", 512)
    monkeypatch.setattr(anchors, "MOST_FILTER_SLOTS", 512)
    assert kept() == expected
