"""Language identification by known words, backing off to character n-grams.

A word that was seen in training scores by its log relative frequency in each
language.  An unseen word is spelled out in character n-grams, the longest
order first; the first order of which any n-gram is known decides.  A document
takes the language with the best mean score over its words.  The method follows
HeLI (Jauhiainen et al., 2016).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightdeck.llm.segments import SegmentTable
from flightdeck.llm.tables import read_table

UNDETERMINED = "und"
LONGEST_NGRAM = 5
MISSING = -7.0
"""Log10 relative frequency given to what a language does not have."""
TRAINING_DOCUMENTS = 10_000
_HASH_SEED = 42
"""The seed of Spark's xxhash64."""

_WORD = re.compile(r"[^\W\d_]+")


class Frequencies(NamedTuple):
    """Log10 relative frequencies of strings, one column per language, by their sorted hashes."""

    keys: np.ndarray
    scores: np.ndarray

    def look_up(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which strings are known, and the rows of scores of those."""
        keys = np.fromiter((xxh64_intdigest(s.encode(), _HASH_SEED) for s in strings), np.uint64, len(strings))
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return known, self.scores[at[known]]


@dataclass
class LanguageModel:
    """What is known of words and of n-grams, small enough to travel with every task."""

    languages: list[str]
    words: Frequencies
    ngrams: Frequencies

    def word_scores(self, words: Sequence[str]) -> Iterator[tuple[float, ...]]:
        """Scores of words; unseen ones take the mean of their known n-grams of the longest order that has any."""
        scores = np.full((len(words), len(self.languages)), MISSING)
        known, found = self.words.look_up(words)
        scores[known] = found
        left = np.flatnonzero(~known)
        for n in range(LONGEST_NGRAM, 0, -1):
            padded = [f" {words[i]} " for i in left.tolist()]
            owner = np.repeat(np.arange(len(left)), [max(len(word) - n + 1, 0) for word in padded])
            known, found = self.ngrams.look_up([word[i : i + n] for word in padded for i in range(len(word) - n + 1)])
            hits = np.bincount(owner[known], minlength=len(left))
            spelled = hits > 0
            for language, values in enumerate(found.T):
                sums = np.bincount(owner[known], values, minlength=len(left))
                scores[left[spelled], language] = sums[spelled] / hits[spelled]
            left = left[~spelled]
        return map(tuple, scores.tolist())

    def decide(self, totals: list[float], words: int) -> tuple[str, float]:
        """The best language and its share of the evidence, from summed word scores."""
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        best = max(totals)
        odds = [math.exp((total - best) / math.sqrt(words)) for total in totals]
        return self.languages[totals.index(best)], 1 / sum(odds)


def _frequencies(counts: DataFrame, languages: list[str]) -> Frequencies:
    """Log relative frequencies from rows of lang, key and n."""
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    table = counts.groupBy("key").agg(F.xxhash64("key").alias("hash"), *by_language).drop("key").toArrow()
    keys = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    found = np.column_stack([table[f"n{i}"].to_numpy()[order] for i in range(len(languages))]) if languages else np.zeros((0, 0))
    with np.errstate(divide="ignore"):
        scores = np.log10(found / np.maximum(found.sum(axis=0), 1))
    return Frequencies(keys[order], np.where(found > 0, scores, MISSING).astype(np.float32))


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model on ``text`` and ``lang`` of a sample of about ``documents`` rows.

    The sample is drawn by a hash of the text, so reruns agree, and bounds the
    size of the model, which has all of its words and n-grams.  Rows with a null
    text or language are left out; without any row nothing is learned and every
    text is undetermined.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    parts = 1_000_000
    share = math.ceil(parts * min(1.0, documents / max(1, labelled.where("lang IS NOT NULL").count())))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share)
    words = sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("key"))
    counts = words.groupBy("lang", "key").agg(F.count("*").alias("n")).cache()
    languages = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    spelled = counts.select("lang", "n", F.concat(F.lit(" "), "key", F.lit(" ")).alias("word"))
    ngrams = F.flatten(F.array(*[F.expr(f"transform(sequence(1, greatest(length(word) - {n - 1}, 1)), i -> substring(word, i, {n}))") for n in range(1, LONGEST_NGRAM + 1)]))
    by_ngram = spelled.select("lang", "n", F.explode(ngrams).alias("key")).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    model = LanguageModel(languages, _frequencies(counts, languages), _frequencies(by_ngram, languages))
    counts.unpersist()
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of whole texts.

    Null texts and texts without a letter are undetermined, with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = SegmentTable(lambda block: _WORD.findall(block.lower()), model.word_scores)
        for texts in batches:
            texts = texts.tolist()
            totals = [[0.0] * len(model.languages) for _ in texts]
            words = [0] * len(texts)
            for index, scores in table.look_up(texts):
                per_language = list(zip(*scores, strict=True))
                if per_language:
                    words[index] += len(per_language[0])
                    totals[index] = [a + sum(b) for a, b in zip(totals[index], per_language, strict=True)]
            found = [model.decide(t, n if any(map(str.isalpha, text)) else 0) for text, t, n in zip(texts, totals, words, strict=True)]
            yield pd.DataFrame(found, columns=["lang", "score"])

    # Spark would otherwise run it once more for a filter on its result.
    return identify.asNondeterministic()(F.coalesce(text, F.lit("")))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    found = language_of(F.col("text"), train(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )
