"""Which documents a mix takes, on made-up sources of many short and long texts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import mixing


@pytest.fixture(scope="module")
def mixed(spark):
    # Source a has to give half of its words, b more than all of them.
    words = F.expr("CASE WHEN source = 'a' THEN array(3, 20, 150)[id % 3] ELSE 40 END")
    docs = spark.range(30_000).withColumn("source", F.expr("CASE WHEN id % 10 < 7 THEN 'a' ELSE 'b' END"))
    docs = docs.select(F.col("id").alias("doc_id"), "source", F.repeat(F.lit("w "), words.cast("int")).alias("text"))
    return mixing.mix(docs).collect()


def test_longer_documents_are_likelier_by_their_binary_digits(mixed):
    taken, documents = defaultdict(int), defaultdict(int)
    for row in mixed:
        if row.source_size > 1_000_000:
            documents[row.size] += 1
            taken[row.size] += row.taken // row.size
    part = next(row.target / row.source_size for row in mixed if row.source_size > 1_000_000)
    digits = {3: 2, 20: 5, 150: 8}
    level = part * sum(s * n for s, n in documents.items()) / sum(digits[s] * s * n for s, n in documents.items())
    assert 0 < part < 1 and level * 8 < 1
    for size, count in documents.items():
        assert taken[size] / count == pytest.approx(level * digits[size], abs=0.03)


def test_sources_reach_their_targets(mixed):
    sums = defaultdict(int)
    for row in mixed:
        sums[row.source_size, row.target] += row.taken
        assert row.taken % row.size == 0 and row.taken <= 3 * row.size
    assert all(taken == pytest.approx(target, rel=0.002) for (_, target), taken in sums.items())
