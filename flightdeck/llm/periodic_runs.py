"""Stretches of a text that repeat the same few words again and again, by suffix arrays.

A run of period ``q`` ends in a square, two equal stretches of ``q`` words, that
can't move on by a word: the suffixes at its two halves agree in exactly ``q``
words.  So they lie in the same interval of the suffix array with that common
prefix, on two sides of a border where it is reached (branching tandem repeats,
Stoye and Gusfield, 2002).  Of each such border only the smaller side is
visited; for each suffix there, the ones ``q`` words before and after are looked
up by their rank.  The square is then rotated to the left as far as the words
allow, which gives the whole run.

Documents go through many at a time.  Suffixes of different documents never
compare equal, so a batch is one array and every step runs over all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import word_prints

LEAST_REPEATS = 4
LEAST_WORDS = 6
BATCH_BYTES = 500_000
"""Texts are taken together up to this size; a longer one goes alone."""


class Runs(NamedTuple):
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class SuffixArray:
    """The sorted suffixes of many documents in a row, compared within each document only.

    ``ranks[k]`` ranks each suffix by its first ``2 ** k`` words; equal ones
    share a rank (Manber and Myers, 1990).  Any two stretches can be compared
    through it.
    """

    def __init__(self, words: np.ndarray, documents: np.ndarray):
        codes = np.unique(words, return_inverse=True)[1] if len(words) else words.astype(np.int64)
        order = np.lexsort((codes, documents))
        new = (np.diff(codes[order], prepend=-1) != 0) | (np.diff(documents[order], prepend=-1) != 0)
        self.ranks = [self._ranked(order, new)]
        step = 1
        while not new.all():
            # Only suffixes that share their rank with a neighbour are sorted further.
            open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
            ranks, at = self.ranks[-1], order[open_]
            ahead = at + step
            ends = (ahead >= len(words)) | (documents[np.minimum(ahead, len(words) - 1)] != documents[at])
            keys = ranks[at].astype(np.int64) * (len(words) + 1) + np.where(ends, 0, ranks[np.minimum(ahead, len(words) - 1)] + 1)
            sorted_ = np.argsort(keys, kind="stable")
            order[open_], keys = at[sorted_], keys[sorted_]
            new[open_] |= np.diff(keys, prepend=-1) != 0
            self.ranks.append(self._ranked(order, new))
            step *= 2
        self.order, self.places = order, np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))

    @staticmethod
    def _ranked(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Suffixes by the first place of their group in the order."""
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        return ranks

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, or before them."""
        length = np.zeros(len(a), np.int64)
        last = len(self.order) - 1
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = (a - length - (1 << k), b - length - (1 << k)) if backwards else (a + length, b + length)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) <= last)
            ranks = self.ranks[k]
            length += np.where(inside & (ranks[np.clip(x, 0, last)] == ranks[np.clip(y, 0, last)]), 1 << k, 0)
        return length


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each positive value the last place before it with a smaller one, -1 if there is none."""
    found = np.arange(len(values)) - 1
    open_ = np.flatnonzero((values[1:] > 0) & (values[:-1] >= values[1:])) + 1
    # minima[j] has the smallest of the 2 ** j values up to each place.
    minima = [values]
    while 1 << len(minima) <= len(values):
        half = 1 << (len(minima) - 1)
        minima.append(np.concatenate([minima[-1][:half], np.minimum(minima[-1][half:], minima[-1][:-half])]))
    at, own = found[open_], values[open_]
    for j in range(len(minima) - 1, -1, -1):
        at -= np.where((at >= (1 << j) - 1) & (minima[j][at] >= own), 1 << j, 0)
    found[open_] = at
    return found


def last_equal(values: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """The last place before each value with an equal one and none smaller between; else ``smaller``, the last smaller one."""
    keys = (smaller + 1) << 32 | values
    order = np.argsort(keys, kind="stable")
    found = smaller.copy()
    same = np.flatnonzero(np.diff(keys[order]) == 0)
    found[order[same + 1]] = order[same]
    return found


def _positions(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``counts`` consecutive numbers from each of ``firsts`` on."""
    return np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)


def branching_squares(suffixes: SuffixArray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares that end a run; those of ``repeats`` periods are all found."""
    order, places = suffixes.order, suffixes.places
    shared = np.concatenate([[0], suffixes.common(order[:-1], order[1:])]) if len(order) else order
    # Border k splits the suffixes from lows[k] to highs[k] into those before k and from k on.
    lows = np.maximum(last_equal(shared, nearest_smaller(shared)), 0)
    highs = len(shared) - 1 - nearest_smaller(shared[::-1])[::-1]
    borders = np.flatnonzero((shared > 0) & (highs - lows >= repeats))
    lows, highs, periods = lows[borders], highs[borders], shared[borders]
    left_smaller = borders - lows <= highs - borders
    firsts, ends = np.where(left_smaller, lows, borders), np.where(left_smaller, borders, highs)
    counts = ends - firsts
    visited, which = order[_positions(firsts, counts)], np.repeat(np.arange(len(borders)), counts)
    other_low = np.where(left_smaller, borders, lows)[which]
    other_high = np.where(left_smaller, highs, borders)[which]
    squares = []
    for other, start in ((visited + periods[which], visited), (visited - periods[which], visited - periods[which])):
        inside = (other >= 0) & (other < len(order))
        place = places[np.where(inside, other, 0)]
        found = inside & (place >= other_low) & (place < other_high)
        squares.append((start[found], periods[which[found]]))
    return np.concatenate([s for s, _ in squares]), np.concatenate([p for _, p in squares])


def periodic_runs(words: np.ndarray, documents: np.ndarray, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> Runs:
    """Maximal stretches of ``least`` words or more that repeat their smallest period ``repeats`` times or more.

    ``documents`` numbers the document of each word in ascending order.  Runs
    come by start, then period.
    """
    suffixes = SuffixArray(words, documents)
    squares, periods = branching_squares(suffixes, repeats)
    starts = squares - suffixes.common(squares, squares + periods, backwards=True)
    lengths = squares + 2 * periods - starts
    # A multiple of the smallest period covers the same words.
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    smallest = (np.diff(starts, prepend=-1) != 0) | (np.diff(lengths, prepend=-1) != 0)
    kept = np.flatnonzero(smallest & (lengths >= np.maximum(repeats * periods, least)))
    kept = kept[np.lexsort((periods[kept], starts[kept]))]
    return Runs(starts[kept], lengths[kept], periods[kept])


def _batches(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``BATCH_BYTES``."""
    sizes = np.array([0 if t is None else len(t) for t in texts.to_pylist()], np.int64)
    parts = np.cumsum(sizes) // BATCH_BYTES
    borders = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    for start, end in zip(borders, borders[1:]):
        yield texts.slice(start, end - start)


def _runs_of(texts: pd.Series, repeats: int, least: int) -> Iterator[list[dict[str, int]]]:
    """The runs of each text, by words of that text."""
    for part in _batches(pa.array(texts, pa.large_string())):
        words = word_prints(part)
        documents = np.repeat(np.arange(len(part)), np.diff(words.first))
        runs = periodic_runs(words.prints, documents, repeats, least)
        starts = runs.starts - words.first[documents[runs.starts]] if len(runs.starts) else runs.starts
        rows = [{"start": s, "length": n, "period": p} for s, n, p in zip(starts.tolist(), runs.lengths.tolist(), runs.periods.tolist(), strict=True)]
        ends = np.searchsorted(runs.starts, words.first)
        yield from (rows[a:b] for a, b in zip(ends, ends[1:]))


def _collapsed(text: str, runs: list[dict[str, int]]) -> str:
    words = text.encode().split()
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)] if runs else words).decode()


def collapse_runs(docs: DataFrame, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the struct ``_found``: the periodic ``runs`` of each text, and the text ``kept`` without their repeats.

    Words are what stands between blanks, tabs and line ends, and are compared
    as written.  Runs are structs of start, length and period in words, by start,
    then period.  A word goes if any run has it after its first period; the
    others are joined by single blanks.  Null texts are empty.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, kept string")
    def find(texts: pd.Series) -> pd.DataFrame:
        runs = list(_runs_of(texts, repeats, least))
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "kept": pd.Series(map(_collapsed, texts, runs), dtype=object)})

    # Spark would otherwise run it once for each use of the runs.
    return docs.withColumn("_found", find.asNondeterministic()(F.coalesce("text", F.lit(""))))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the one with most repeats, and checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (repeats in
    thousandths) are null where there is no run.  ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the text that is
    left when each run is cut to its first period.
    """
    # Repeats are compared as fractions, without rounding.
    more = "x.length * best.period > best.length * x.period"
    best = F.expr(f"aggregate(runs, runs[0], (best, x) -> CASE WHEN {more} THEN x ELSE best END)")
    lines = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\\n')), '')")
    found = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "_found.runs", "_found.kept").withColumn("_best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
