"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the documents that the one
before kept and returns documents again, the last one the packed sequences.
``run`` applies them all, with every stage's result written to shared storage.

Python gets few whole texts at a time: workers keep the room that a long batch once
took, and an executor would lack it in every stage that follows.  A stage that is
called on its own may leave that setting to the session, as its result is computed
later; ``run`` restores it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.language import UNDETERMINED, language_of, train
from flightdeck.llm.mixing import mixed_copies
from flightdeck.llm.packing import pack_tokens
from flightdeck.llm.repeated_text import remove_repeated
from flightdeck.llm.similar_texts import similar_groups
from flightdeck.llm.tables import keep_batches_small, read_table, small_batches, written

LEAST_LANGUAGE_SCORE = 0.5
REPEATED_WORDS = 50


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; fill in missing labels."""
    keep_batches_small(spark)
    found = docs.withColumn("_found", language_of(F.col("text"), train(docs)))
    known = found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word runs."""
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without any stay as they are.

    Documents of which nothing is left are dropped.
    """
    keep_batches_small(spark)
    cut = remove_repeated(docs, REPEATED_WORDS).where("_cut.n_removed < _cut.n_words OR _cut.n_words = 0")
    changed = F.col("_cut.n_removed") > 0
    texts = cut.withColumn("text", F.when(changed, F.col("_cut.kept")).otherwise(F.col("text")))
    return texts.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of the words."""
    return mixed_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 4096 tokens: the token ids of each document and where they lie."""
    with small_batches(spark):
        return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES[:-1]:
            docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
