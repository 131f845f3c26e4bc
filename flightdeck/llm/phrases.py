"""Phrases whose words stand together more often than their parts would by chance.

Counting all short word sequences is the costly part.  Each task sorts the
n-grams of its documents and builds a weighted acyclic automaton from them: a
path spells an n-gram, n-grams with the same beginning share it, and the weight
where one ends is its count.  The automaton is cut into ranges by the first two
words.  Those of one range meet in one task, which unites them one after the
other and sums the weights.  So a word or pair that stands everywhere comes once
from each task, and only n-grams that are frequent over all documents leave it.

The parts of a phrase are n-grams of other ranges.  Their counts are composed
with the phrases by a join.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import read_table, written
from flightdeck.llm.words import mixed

LONGEST = 3
LEAST_COUNT = 10
CONTAINED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

SHARD_WORDS = 1_000_000
"""Words whose n-grams a task sorts at once."""
BLOCK_BYTES = 4_000_000
SALTS = 8
"""Parts that very many phrases share are looked up in so many places."""
RANKED_PARTS = 64

_BREAK = b"."
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + _BREAK * len(_ENDS) + b" ")
_SHARDS = "range int, lang string, words binary, labels array<binary>, sources array<binary>, weights array<binary>"


class Counts(NamedTuple):
    """N-grams as rows of word codes, 0 after their last word, and how often each occurs."""

    ngrams: np.ndarray
    counts: np.ndarray

    def summed(self) -> Counts:
        """Each n-gram once, in the order of its codes."""
        order = np.lexsort(self.ngrams.T[::-1])
        ngrams = self.ngrams[order]
        first = np.flatnonzero(np.concatenate([[True], (ngrams[1:] != ngrams[:-1]).any(axis=1)])[: len(ngrams)])
        return Counts(ngrams[first], np.add.reduceat(self.counts[order], first) if len(first) else self.counts)


class Automaton(NamedTuple):
    """A weighted acyclic automaton; for each step from the start its transitions in order.

    Transition ``i`` of a step leads to state ``i``.  It leaves state
    ``sources[i]`` of the step before with the word ``labels[i]``.
    """

    labels: list[np.ndarray]
    sources: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def built(cls, found: Counts) -> Automaton:
        """From n-grams in order: each adds transitions only where it leaves the one before."""
        ngrams, counts = found
        differs = np.ones(len(ngrams), bool)
        states = np.zeros(len(ngrams), np.int64)
        steps: tuple[list[np.ndarray], ...] = ([], [], [])
        differs[1:] = False
        for depth in range(ngrams.shape[1]):
            differs[1:] |= ngrams[1:, depth] != ngrams[:-1, depth]
            new = np.flatnonzero(differs & (ngrams[:, depth] > 0))
            ends = ngrams[new, depth + 1] == 0 if depth + 1 < ngrams.shape[1] else True
            for part, values in zip(steps, (ngrams[new, depth], states[new], np.where(ends, counts[new], 0)), strict=True):
                part.append(values)
            states = np.searchsorted(new, np.arange(len(ngrams)), side="right") - 1
        return cls(*steps)

    def ngrams(self) -> Counts:
        """What the paths spell, with their weights."""
        paths, found = np.zeros((1, 0), np.int32), []
        for labels, sources, weights in zip(*self, strict=True):
            paths = np.column_stack([paths[sources], labels])
            ending = weights > 0
            found.append((np.pad(paths[ending], ((0, 0), (0, len(self.labels) - paths.shape[1]))), weights[ending]))
        return Counts(*map(np.concatenate, zip(*found, strict=True)))


def _packed(values: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs, that size first."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def ngrams_of(codes: np.ndarray, longest: int) -> Counts:
    """All n-grams up to ``longest`` words of a text of word codes, where 0 ends a stretch."""
    found, states, at = [], np.zeros(len(codes), np.int64), np.arange(len(codes))
    for length in range(longest):
        at = at[at + length < len(codes)]
        at = at[codes[at + length] > 0]
        keys = states[at] << 32 | codes[at + length]
        _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        ngrams = np.zeros((len(first), longest), np.int32)
        for word in range(length + 1):
            ngrams[:, word] = codes[at[first] + word]
        found.append((ngrams, counts))
        states[at] = which
    return Counts(*map(np.concatenate, zip(*found, strict=True)))


class Shard:
    """The word codes of some documents, by language."""

    def __init__(self) -> None:
        self.codes: defaultdict[bytes, int] = defaultdict(count().__next__, {})
        self.codes[_BREAK]
        self.texts: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        text, start = text.translate(_FOLDED) + _BREAK, 0
        while start < len(text):
            end = text.find(b" ", start + BLOCK_BYTES)
            end = len(text) if end < 0 else end
            words = text[start:end].replace(_BREAK, b" . ").split()
            self.texts[lang].append(np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)))
            self.size += len(words)
            start = end

    def automata(self, longest: int, ranges: int) -> Iterator[pa.RecordBatch]:
        """The count automaton of each language, cut into ``ranges`` by the first two words."""
        words = np.array(list(self.codes), object)
        prints = np.array([zlib.crc32(word) for word in words], np.uint64)
        prints[0] = 0
        for lang, texts in self.texts.items():
            ngrams, counts = ngrams_of(np.concatenate(texts), longest)
            dealt = mixed(mixed(prints[ngrams[:, 0]] + np.uint64(zlib.crc32(lang.encode()) << 32)) + prints[ngrams[:, 1]]) % np.uint64(ranges)
            order = np.lexsort((*ngrams.T[::-1], dealt))
            ngrams, counts, dealt = ngrams[order], counts[order], dealt[order]
            borders = np.flatnonzero(np.diff(dealt.astype(np.int64), prepend=-1, append=-1))
            rows = []
            for start, end in zip(borders, borders[1:]):
                used, own = np.unique(np.append(ngrams[start:end], 0), return_inverse=True)
                automaton = Automaton.built(Counts(own[:-1].reshape(-1, longest), counts[start:end]))
                rows.append({
                    "range": int(dealt[start]), "lang": lang, "words": b" ".join(words[used[1:]]),
                    "labels": list(map(_packed, automaton.labels)),
                    "sources": [_packed(np.diff(sources, prepend=0)) for sources in automaton.sources],
                    "weights": list(map(_packed, automaton.weights)),
                })
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


_SCHEMA = pa.schema([("range", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), *((name, pa.list_(pa.binary())) for name in ("labels", "sources", "weights"))])


class Union:
    """Automata of one range and language, united one after the other."""

    def __init__(self, longest: int) -> None:
        self.codes: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        self.total = Counts(np.zeros((0, longest), np.int32), np.zeros(0, np.int64))
        self.waiting: list[Counts] = []

    def add(self, words: bytes, automaton: Automaton) -> None:
        codes = np.array([0, *map(self.codes.__getitem__, words.split(b" "))], np.int32)
        ngrams, counts = automaton.ngrams()
        self.waiting.append(Counts(codes[ngrams], counts))
        if sum(len(found.counts) for found in self.waiting) > max(SHARD_WORDS, len(self.total.counts)):
            self.settle()

    def settle(self) -> None:
        parts = [self.total, *self.waiting]
        self.total, self.waiting = Counts(*map(np.concatenate, zip(*parts, strict=True))).summed(), []

    def frequent(self, lang: str, least: int) -> pa.RecordBatch:
        """N-grams that occur ``least`` times or more, and in a row without a phrase the number of all words."""
        self.settle()
        ngrams, counts = self.total
        words = np.array([b"", *self.codes], object)
        lengths = (ngrams > 0).sum(axis=1)
        kept = np.flatnonzero(counts >= least)
        phrases = [b" ".join(words[row[:n]]).decode() for row, n in zip(ngrams[kept], lengths[kept], strict=True)]
        return pa.record_batch({
            "lang": pa.array([lang] * (len(kept) + 1), pa.string()),
            "phrase": pa.array([*phrases, None], pa.string()),
            "n_words": pa.array([*lengths[kept], 0], pa.int32()),
            "n": pa.array([*counts[kept], counts[lengths == 1].sum()], pa.int64()),
        })


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """How often each sequence of up to ``longest`` words occurs in the documents (text, lang) of each language.

    A-Z count as a-z.  Words stand between blanks and tabs; sequences do not go
    past ``.,;:!?`` or a line end.  Returns lang, phrase, n_words and n for
    sequences that occur ``least`` times or more.  Rows without a phrase add up to
    the number of all words of their language.  Null texts are empty; documents
    without a language share ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                shard.add(lang, text.as_py())
                if shard.size >= SHARD_WORDS:
                    yield from shard.automata(longest, ranges)
                    shard = Shard()
        yield from shard.automata(longest, ranges)

    def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, union = None, Union(longest)
        for batch in batches:
            for row in batch.to_pylist():
                if row["lang"] != current:
                    if current is not None:
                        yield union.frequent(current, least)
                    current, union = row["lang"], Union(longest)
                labels, sources, weights = ([_unpacked(part) for part in row[name]] for name in ("labels", "sources", "weights"))
                union.add(row["words"], Automaton(labels, list(map(np.cumsum, sources)), weights))
        if current is not None:
            yield union.frequent(current, least)

    dealt = texts.mapInArrow(count_ngrams, _SHARDS).repartitionById(ranges, F.col("range")).sortWithinPartitions("lang")
    return dealt.mapInArrow(unite, "lang string, phrase string, n_words int, n long")


def _parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` once for each place ``k`` where they can be cut, with the ``first`` part and the ``rest``."""
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    return cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - n_words)"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, contained: int = CONTAINED_PERCENT, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut where its
    parts, which occur ``l`` and ``r`` times, explain it best: where the score,
    a million times a * a / (l * r) without fractions, is lowest.  Phrases inside
    a longer one that makes up ``contained`` percent of their occurrences are left
    out.  Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score; equal scores are ranked by ``a``, then by phrase.  See
    ``phrase_counts`` for what counts as a word, and for nulls.
    """
    counts = written(phrase_counts(docs, longest, least), "phrase-counts")
    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    parts = _parts(phrases).withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    known = counts.where(f"n_words BETWEEN 1 AND {longest - 1}").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>")))
    for part, name in (("first", "l"), ("rest", "r")):
        parts = parts.join(known.select("lang", F.col("phrase").alias(part), "salt", F.col("n").alias(name)), ["lang", part, "salt"])
    # Products of three counts go beyond 64 bits.
    exact = {name: f"cast({name} AS decimal(18,0))" for name in "alr"}
    scored = parts.withColumn("score", F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})"))
    lowest = scored.groupBy("lang", "phrase", "a", "n_words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = "flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(0, n_words - m), i -> array_join(slice(split(phrase, ' '), i + 1, m), ' '))))"
    inner = phrases.where("n_words > 2").select("lang", "a", F.explode(F.expr(spans)).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    free = lowest.join(inner, ["lang", "phrase"], "left").where(f"inside IS NULL OR 100 * inside < {contained} * a")

    words = counts.where("n_words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    # Each language is ranked in parts first, and then only the best of each.
    ranked = free.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that belong together most, in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
