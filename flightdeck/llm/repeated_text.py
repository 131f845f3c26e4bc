"""Removing passages that an earlier document already has, by suffix automata.

The collection is its own reference.  It is cut into shards by content: each
window of words belongs to the smallest of its short word sequences, its
anchor, and equal windows have equal anchors.  The passages around one anchor
form one shard.  Passages are streamed through the automaton of those before
them; where the longest match ending at a word reaches the window's length, the
window is repeated.

Anchors that occur once are dropped first, and the windows of common ones are
compared whole, so a shard holds a bounded number of passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.shared_windows import Group, Spans, shared_spans
from flightdeck.llm.tables import read_table, small_batches, written

WINDOW = 20


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _moved(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state`` and nothing longer, split off if need be."""
        target, length = self.next[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(self.next[target].copy(), self.link[target], length)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, passage: list[int]) -> None:
        last = 0
        for word in passage:
            if word in self.next[last]:
                last = self._moved(last, word)
                continue
            state, last = last, self._state({}, 0, self.length[last] + 1)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._moved(state, word)

    def matches(self, passage: list[int]) -> Iterator[int]:
        """For each word the length of the longest known sequence that ends there."""
        state = matched = 0
        for word in passage:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield matched


class Shard:
    """The passages around one anchor, in document order."""

    def __init__(self) -> None:
        self.seen: dict[bytes, tuple[int, int]] = {}
        self.automaton = SuffixAutomaton()
        self.last: bytes | None = None

    def repeated(self, doc_id: int, start: int, passage: bytes, window: int) -> Iterator[tuple[int, int]]:
        """Start and length of the parts of the passage covered by windows seen before."""
        place = self.seen.setdefault(passage, (doc_id, start))
        if place != (doc_id, start):
            yield start, len(passage) // 4
        elif self.last is None:
            self.last = passage
        elif self.last != passage:
            self.automaton.add(np.frombuffer(self.last, np.uint32).tolist())
            self.last = passage
            begin = end = 0
            for at, matched in enumerate(self.automaton.matches(np.frombuffer(passage, np.uint32).tolist()), 1):
                if matched >= window:
                    if at - window > end:
                        if end:
                            yield start + begin, end - begin
                        begin = at - window
                    elif not end:
                        begin = at - window
                    end = at
            if end:
                yield start + begin, end - begin


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans (doc_id, start, length) covered by windows of ``window`` words that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Spans of a document may overlap.  Null texts and texts shorter than a window
    have none.
    """

    def compare(group: Group) -> Spans:
        found, current, shard = [], None, Shard()
        for anchor, doc_id, start, words in zip(group.anchors.tolist(), group.doc_ids.tolist(), group.starts.tolist(), group.passages, strict=True):
            if anchor != current:
                current, shard = anchor, Shard()
            found += [(doc_id, *part) for part in shard.repeated(doc_id, start, words, window)]
        return Spans(*np.array(found, np.int64).reshape(-1, 3).T.copy(), np.ones(len(found), bool))

    return shared_spans(docs, window, compare).where("repeated").drop("repeated")


def without_spans(text: Column, spans: Column) -> Column:
    """Struct of ``n_words``, ``n_removed`` and ``kept``, the words outside ``spans`` joined by one space."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, spans, strict=True):
            words = text.encode().split()
            kept = words
            if parts is not None and len(parts):
                keep = np.ones(len(words), bool)
                for part in parts:
                    keep[part["start"] : part["start"] + part["length"]] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    # Spark would otherwise run it once more for a filter on its result.
    return cut.asNondeterministic()(F.coalesce(text, F.lit("")), spans)


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the struct ``_cut``: n_words, n_removed and the ``kept`` text outside ``spans`` (doc_id, start, length)."""
    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    return docs.join(found, "doc_id", "left").withColumn("_cut", without_spans(F.col("text"), F.col("_spans"))).drop("_spans")


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the struct ``_cut``: n_words, n_removed and the ``kept`` text of each document.

    Every word in a window of ``window`` words that also starts earlier in the
    collection is removed; windows are judged on the input.  Rows that share an
    id are taken for the same document.
    """
    with small_batches(docs.sparkSession):
        spans = written(repeated_spans(docs, window), "repeated-spans")
    return cut_spans(docs, spans)


def unrepeated_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents after removing every passage of 20 words or more that appeared before."""
    cut = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "_cut.n_words", "_cut.n_removed", F.sha2("_cut.kept", 256).alias("kept_sha256"))
