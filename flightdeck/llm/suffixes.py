"""Finding and removing long passages that documents share, with sparse suffix arrays.

Only suffixes that begin at an anchor are kept, a few in a hundred.  Those with
the same anchor meet in one task and are sorted; neighbours tell how many words
they share.  Matches are then extended to the left: the words before the anchors,
read backwards, are sorted and compared in the same way.  Equal windows have
their anchor at the same place, so two of them are equal if they agree on both
sides of it, and none is missed.  The work grows with the number of suffixes,
not with its square, however many have an anchor in common.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.repeated_text import cut_spans
from flightdeck.llm.shared_windows import Group, Spans, copies, joined, shared_spans
from flightdeck.llm.tables import read_table

LEAST_WORDS = 50


class Sorted(NamedTuple):
    """Rows of words in sorted order; those with the same beginning stand together."""

    order: np.ndarray
    agree: np.ndarray
    """Leading words that each row in that order shares with the one before it."""

    def classes(self, depth: int) -> np.ndarray:
        """A number for each row, which rows have in common if their first ``depth`` words are equal."""
        numbers = np.empty(len(self.order), np.int64)
        numbers[self.order] = np.cumsum(self.agree < depth)
        return numbers


def in_order(rows: np.ndarray) -> Sorted:
    """Sort rows of 32-bit words and compare neighbours."""
    width = rows.shape[1]
    order = np.argsort(rows.astype(">u4").view(f"V{4 * width}").ravel(), kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    agree = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return Sorted(order, np.concatenate([[-1], agree]))


def shared_in_group(group: Group, least: int) -> Spans:
    """Spans of the group's passages covered by ``least`` words that stand elsewhere too."""
    if not group.passages:
        return Spans(group.doc_ids, group.starts, group.starts, group.copied)
    words = np.frombuffer(b"".join(group.passages), np.uint32)
    sizes, steps = np.array([len(own) // 4 for own in group.passages]), np.arange(least)
    ends = np.cumsum(sizes)
    anchors = (ends - sizes + group.at)[:, None]
    after = np.where(anchors + steps < ends[:, None], words.take(anchors + steps, mode="clip"), 0)
    before = np.where(steps < group.at[:, None], words.take(anchors - 1 - steps, mode="clip"), 0)
    suffixes, prefixes = in_order(after), in_order(before)
    found = []
    for left in range(int(group.at.max()) + 1):
        # Windows with so many words before the anchor: equal ones agree so far to the left, and to the right in the rest.
        own = np.flatnonzero((group.at >= left) & (group.at - left + least <= sizes))
        same = suffixes.classes(least - left)[own] * len(sizes) + prefixes.classes(left)[own]
        _, kept, which = np.unique(same, return_index=True, return_inverse=True)
        doc_ids, starts, firsts = group.doc_ids[own], (group.starts + group.at)[own] - left, kept[which]
        later, copied = copies(firsts, doc_ids, starts)
        copied[firsts[group.copied[own] & ~later]] = True
        shared = later | copied
        found.append((starts[shared], doc_ids[shared], later[shared]))
    starts, doc_ids, later = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((starts, doc_ids, later))
    return joined(doc_ids[order], starts[order], later[order], least)


def _spans(docs: DataFrame, least: int) -> DataFrame:
    return shared_spans(docs, least, lambda group: shared_in_group(group, least))


def shared_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least`` words that stand elsewhere in the collection too.

    Takes doc_id and text.  Returns doc_id, start and length in words of each
    longest stretch made of such passages, and ``repeated``: true where they also
    stand earlier (in a document with a smaller id, or before in the same one),
    false for first occurrences.  Stretches of both kinds may overlap.  Documents
    without such passages, null texts and short ones have no rows.  Rows with the
    same id are one document.
    """
    found = _spans(docs, least)
    order = Window.partitionBy("doc_id", "repeated").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    stretches = apart.withColumn("stretch", F.sum("apart").over(order)).groupBy("doc_id", "repeated", "stretch")
    merged = stretches.agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
    return merged.select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "repeated")


def remove_shared(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the struct ``_cut``: n_words, n_removed and the ``kept`` text of each document.

    Of every passage of at least ``least`` words that stands in several places,
    the first one stays and the others are removed.
    """
    return cut_spans(docs, _spans(docs, least).where("repeated"))


def unshared_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with every passage of 50 words or more kept only where it stands first."""
    cut = remove_shared(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "_cut.n_words", "_cut.n_removed", F.sha2("_cut.kept", 256).alias("kept_sha256"))
