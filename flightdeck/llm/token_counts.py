"""Token counts of whole texts under a SentencePiece BPE vocabulary.

No piece of such a vocabulary spans the gap between a word and the space after
it, or a line break, so merging never crosses those borders and a text has as
many tokens as its segments together.  Most segments are themselves pieces that
encode as one token.  Which ones is proven once, by encoding every piece of the
vocabulary; those segments are counted by a table look-up and only the others
are merged by the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightdeck.llm.segments import SegmentTable
from flightdeck.llm.tables import read_table

SPACE = "▁"
"""The character that stands for a space inside SentencePiece pieces."""

_SEGMENT = re.compile(r" *[^ \n]+| +|\n")


class TokenCounter:
    """Counts tokens by segments, each segment looked up or merged by itself."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.borders_hold = not any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        texts = [t for p in pieces if _SEGMENT.fullmatch(t := p.replace(SPACE, " "))]
        whole = {t: 1 for t, n in zip(texts, self.merged(texts), strict=True) if n == 1}
        self.table = SegmentTable(_SEGMENT.findall, self.merged, whole)

    def merged(self, segments: list[str]) -> list[int]:
        """Tokens of each segment: those it has after a line break, less the two of the break itself."""
        return [len(ids) - 2 for ids in self.model.encode(["\n" + s for s in segments], num_threads=1)]

    def count(self, texts: list[str]) -> np.ndarray:
        if not self.borders_hold:
            return np.array([len(self.model.encode(t)) for t in texts], np.int64)
        counts = np.zeros(len(texts), np.int64)
        spaced = (" " + t.replace(SPACE, " ") if t else "" for t in texts)
        for index, tokens in self.table.look_up(spaced):
            counts[index] += sum(tokens)
        return counts


@lru_cache(maxsize=1)
def token_counter(model: bytes) -> TokenCounter:
    """The counter for a serialized model, kept while the Python worker lives."""
    return TokenCounter(SentencePieceProcessor(model_proto=model))


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of each text, as the SentencePiece library encodes it.

    No begin or end tokens are counted; null and empty texts have 0 tokens.
    The caller reads the model file once and it travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(model)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()))

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document its UTF-8 size, its token count and whether that exceeds ``limit``.

    Null texts count as empty.  Every row of ``docs`` gives one row, repeated ones too.
    """
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to plan context windows and training budgets."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model_path)
