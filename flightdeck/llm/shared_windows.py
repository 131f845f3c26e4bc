"""Bringing equal windows of words together, however many documents have them.

Passages with the same anchor meet in one task, where they are compared.  A
common anchor, such as a line that stands in many documents, would gather more
passages than a task can hold, so its windows are dealt by a fingerprint of all
their words instead.  Equal windows still meet, and the first of them in
document order is known without holding the others.

A batch of documents sends one copy of each passage and window.  Its further
copies are settled there: an earlier place has the same words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightdeck.llm.anchors import Passages, anchor_filter, anchored_passages
from flightdeck.llm.words import sequence_prints

_SENT = "key long, doc_id long, start long, length long, at int, copied boolean, passage binary"


class Spans(NamedTuple):
    """Words of documents that stand in other places too."""

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    repeated: np.ndarray
    """Whether one of the other places is earlier."""


class Group(NamedTuple):
    """All passages of some anchors, by anchor, document and start."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    at: np.ndarray
    """Words of the passage before its anchor."""
    copied: np.ndarray
    """Whether a later place has the same passage, which is not in the group."""
    passages: list[bytes]


def window_places(starts: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window between ``starts`` and ``ends``, the index of its passage and where it begins."""
    counts = ends - starts - window + 1
    which = np.repeat(np.arange(len(starts)), counts)
    return which, np.arange(len(which)) + (starts - np.cumsum(counts) + counts)[which]


def copies(firsts: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are copies of ``firsts``, the first row with the same words, and which rows have copies.

    Rows of the same place are no copies.
    """
    later = (doc_ids != doc_ids[firsts]) | (starts != starts[firsts])
    copied = np.zeros(len(firsts), bool)
    copied[firsts[later]] = True
    return later, copied


def joined(doc_ids: np.ndarray, starts: np.ndarray, repeated: np.ndarray, window: int) -> Spans:
    """Spans of windows, where those that follow each other by one word are one span."""
    begins = np.ones(len(starts), bool)
    begins[1:] = (np.diff(doc_ids) != 0) | (np.diff(starts) != 1) | (repeated[1:] != repeated[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(np.roll(begins, -1))
    return Spans(doc_ids[first], starts[first], starts[last] - starts[first] + window, repeated[first])


def _rows(keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, copied: np.ndarray, passages: pa.Array, at: np.ndarray | None = None) -> pa.RecordBatch:
    before = pa.nulls(len(keys), pa.int32()) if at is None else at.astype(np.int32)
    return pa.record_batch({"key": keys.view(np.int64), "doc_id": doc_ids, "start": starts, "length": lengths, "at": before, "copied": copied, "passage": passages})


def _settled(spans: Spans) -> pa.RecordBatch:
    """Copies need no comparison any more, so they are dealt by document and have no words."""
    return _rows(spans.doc_ids, spans.doc_ids, spans.starts, spans.lengths, spans.repeated, pa.array([b""] * len(spans.starts), pa.binary()))


def _sent_passages(found: Passages) -> Iterator[pa.RecordBatch]:
    seen: dict[bytes, int] = {}
    firsts = np.array([seen.setdefault(words, own) for own, words in enumerate(found.passages())], np.int64)
    later, copied = copies(firsts, found.doc_ids, found.offsets)
    kept, lengths = np.array(list(seen.values()), np.int64), found.ends - found.starts
    yield _rows(found.anchors[kept], found.doc_ids[kept], found.offsets[kept], lengths[kept], copied[kept], pa.array(seen.keys(), pa.binary()), (found.at - found.starts)[kept])
    yield _settled(Spans(found.doc_ids[later], found.offsets[later], lengths[later], later[later]))


def _sent_windows(found: Passages, window: int) -> Iterator[pa.RecordBatch]:
    if not len(found.starts):
        return
    which, at = window_places(found.starts, found.ends, window)
    doc_ids, starts = found.doc_ids[which], found.offsets[which] + at - found.starts[which]
    prints = sequence_prints(found.codes.astype(np.uint64), window)[at]
    _, kept, same = np.unique(prints, return_index=True, return_inverse=True)
    later, copied = copies(kept[same], doc_ids, starts)
    yield _rows(prints[kept], doc_ids[kept], starts[kept], np.full(len(kept), window), copied[kept], pa.nulls(len(kept), pa.binary()))
    yield _settled(joined(doc_ids[later], starts[later], later[later], window))


class _Windows:
    """Windows dealt by fingerprint; of those before, only the last first one is held."""

    def __init__(self, window: int) -> None:
        self.window, self.held = window, [np.zeros(0, np.int64)] * 3

    def spans(self, rows: pa.RecordBatch) -> Spans:
        keys, doc_ids, starts = (np.concatenate([held, rows[name].to_numpy()]) for held, name in zip(self.held, ("key", "doc_id", "start"), strict=True))
        copied = np.concatenate([np.zeros(len(self.held[0]), bool), rows["copied"].to_numpy(zero_copy_only=False)])
        if len(keys):
            firsts = np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[0]) != 0, np.arange(len(keys)), 0))
            self.held = [column[firsts[-1:]] for column in (keys, doc_ids, starts)]
            later, more = copies(firsts, doc_ids, starts)
            more[firsts[copied & ~later]] = True
            found = np.flatnonzero(later | more)
            return Spans(doc_ids[found], starts[found], np.full(len(found), self.window), later[found])
        return Spans(keys, keys, keys, copied)


def _group(rows: pa.RecordBatch) -> Group:
    return Group(*(rows[name].to_numpy(zero_copy_only=False) for name in ("key", "doc_id", "start", "at", "copied")), rows["passage"].to_pylist())


def _result(spans: Spans) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(["doc_id", "start", "length", "repeated"], spans, strict=True)))


def shared_spans(docs: DataFrame, window: int, compare: Callable[[Group], Spans]) -> DataFrame:
    """Word spans (doc_id, start, length, repeated) covered by windows of ``window`` words that stand elsewhere too.

    ``repeated`` spans are made of windows that also start earlier: in a
    document with a smaller id, or before in the same one.  ``compare`` finds
    them in the passages of rare anchors; it may leave out first occurrences.
    Spans of a document may overlap.  Null texts and texts shorter than a window
    have none.  Rows that share an id are taken for the same document.
    """
    texts = docs.select("doc_id", "text")
    anchors = docs.sparkSession.sparkContext.broadcast(anchor_filter(texts, window))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rare, common in anchored_passages(batches, anchors.value, window):
            yield from _sent_passages(rare)
            yield from _sent_windows(common, window)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held = _Windows(window), None
        for batch in batches:
            lengths = pc.binary_length(batch["passage"])
            yield _result(windows.spans(batch.filter(pc.is_null(lengths))))
            settled = batch.filter(pc.equal(lengths, 0))
            yield _result(Spans(*(settled[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "start", "length", "copied"))))
            passages = batch.filter(pc.greater(lengths, 0))
            if passages.num_rows:
                # The last anchor's passages may go on in the next batch.
                passages = pa.concat_batches([held, passages]) if held else passages
                whole = int(np.searchsorted(passages["key"].to_numpy(), passages["key"][-1].as_py()))
                yield _result(compare(_group(passages.slice(0, whole))))
                held = passages.slice(whole)
        if held:
            yield _result(compare(_group(held)))

    sent = texts.mapInArrow(send, _SENT).repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return sent.mapInArrow(match, "doc_id long, start long, length long, repeated boolean")
