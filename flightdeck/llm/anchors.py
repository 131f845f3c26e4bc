"""Cutting texts into passages by content, so that equal windows of words meet.

Each window of words belongs to the smallest of its short word sequences, its
anchor (winnowing, Schleimer et al., 2003).  Equal windows have equal anchors
wherever they stand, and neighbouring windows mostly share theirs, so far fewer
passages than windows need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import sequence_prints, word_prints

ANCHOR_WORDS = 8
LEAST_FILTER_SLOTS, MOST_FILTER_SLOTS = 1 << 20, 1 << 29
SLOTS_PER_PASSAGE = 8
BYTES_PER_WORD = 6
"""About how long words are with the blank after them, to tell how many passages a collection has."""
FILTER_PARTS = 64
COMMON = 256
"""Passages from which on an anchor counts as common."""
_ROWS = 1000
_POSITION = np.uint64((1 << 26) - 1)


class Passages(NamedTuple):
    """Runs of windows with the same anchor, by positions in the words of all texts."""

    codes: np.ndarray
    """A 32-bit code for each word."""
    anchors: np.ndarray
    at: np.ndarray
    """Where the anchor stands."""
    starts: np.ndarray
    ends: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray
    """Words of the same document before the passage."""

    def passages(self) -> Iterator[bytes]:
        """The codes of each passage."""
        data = self.codes.tobytes()
        for start, end in zip((4 * self.starts).tolist(), (4 * self.ends).tolist(), strict=True):
            yield data[start:end]


def anchored(rows: pa.RecordBatch, window: int) -> Passages:
    """The passages of the texts in ``rows`` (doc_id, text) that have room for a window."""
    texts = rows["text"]
    words = word_prints(texts)
    length = min(ANCHOR_WORDS, window)
    prints = sequence_prints(words.prints, length)
    codes, starts = (words.prints >> np.uint64(32)).astype(np.uint32), np.flatnonzero(words.room() >= window)
    if not len(starts):
        return Passages(codes, np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 5)
    least, span, wanted = prints & ~_POSITION | np.arange(len(prints), dtype=np.uint64), 1, window - length + 1
    while span * 2 <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if wanted > span:
        least = np.minimum(least[: span - wanted], least[wanted - span :])
    anchors = (least[starts] & _POSITION).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    at, begins = anchors[first], starts[first]
    text = np.searchsorted(words.first, begins, side="right") - 1
    doc_ids = rows["doc_id"].to_numpy()[text]
    return Passages(codes, prints[at], at, begins, starts[last] + window, doc_ids, begins - words.first[text])


class AnchorFilter(NamedTuple):
    """Bits for the slots on which anchors fall."""

    often: np.ndarray
    """More than one."""
    common: np.ndarray
    """``COMMON`` or more."""


def _holds(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def filter_slots(text_bytes: int, window: int) -> int:
    """Slots for a collection of so many bytes: a power of two, several for each passage to expect.

    Beyond the largest size, which bounds what is broadcast to 128 MB, the filter gets fuller.
    """
    passages = 2 * text_bytes / BYTES_PER_WORD / (window - min(ANCHOR_WORDS, window) + 2)
    wanted = 1 << int(SLOTS_PER_PASSAGE * passages).bit_length()
    return min(max(wanted, LEAST_FILTER_SLOTS), MOST_FILTER_SLOTS)


def anchor_filter(texts: DataFrame, window: int) -> AnchorFilter:
    """Which anchors of all documents may occur more than once, and which may be common.

    A fuller filter lets more anchors pass that occur once or seldom, which costs
    time but changes no result.  No common anchor is missed.
    """
    slots_in_all = filter_slots(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, window)
    part_slots = slots_in_all // FILTER_PARTS

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([anchored(rows, window).anchors for rows in _batches([batch])] or [np.zeros(0, np.uint64)])
            found = np.sort((found % slots_in_all).astype(np.int64))
            parts = np.split(found, np.searchsorted(found, np.arange(1, FILTER_PARTS) * part_slots))
            yield pa.record_batch({"part": pa.array(range(FILTER_PARTS), pa.int32()), "slots": [(p % part_slots).astype(np.uint32).tobytes() for p in parts]})

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, found in zip(batch["part"].to_pylist(), batch["slots"], strict=True):
                seen, times = np.unique(np.frombuffer(found.as_buffer(), np.uint32), return_counts=True)
                total = counts.setdefault(part, np.zeros(part_slots, np.uint16))
                total[seen] = np.minimum(total[seen] + np.minimum(times, COMMON), COMMON)
        bits = {name: pa.array([np.packbits(c >= least).tobytes() for c in counts.values()], pa.binary()) for name, least in (("often", 2), ("common", COMMON))}
        yield pa.record_batch({"part": pa.array(counts.keys(), pa.int32())} | bits)

    dealt = texts.mapInArrow(slots, "part int, slots binary").repartition(FILTER_PARTS, "part")
    bits = np.zeros((2, FILTER_PARTS, part_slots // 8), np.uint8)
    for row in dealt.mapInArrow(often, "part int, often binary, common binary").collect():
        bits[:, row["part"]] = [np.frombuffer(row[name], np.uint8) for name in ("often", "common")]
    return AnchorFilter(*bits.reshape(2, -1))


def anchored_passages(batches: Iterator[pa.RecordBatch], anchors: AnchorFilter, window: int) -> Iterator[tuple[Passages, Passages]]:
    """Passages, in document order within a batch, whose anchor may occur elsewhere: those of rare and of common anchors."""
    for rows in _batches(batches):
        found = anchored(rows.sort_by("doc_id"), window)
        slots = (found.anchors % (8 * len(anchors.often))).astype(np.int64)
        often, common = _holds(anchors.often, slots), _holds(anchors.common, slots)
        rare, common = (Passages(found.codes, *(column[kept] for column in found[1:])) for kept in (often & ~common, common))
        yield rare, common
