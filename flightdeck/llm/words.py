"""Fingerprints of words and word sequences over whole columns of text at once.

Words are the runs of bytes between blanks, tabs and line ends.  Everything is
computed on the bytes of a column block by block, so memory does not depend on
how long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_SHIFT = np.uint64(32)


class Words(NamedTuple):
    """Word fingerprints of many texts in a row; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    prints: np.ndarray
    first: np.ndarray

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.prints))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over the result."""
    values = (values ^ values >> _SHIFT) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> _SHIFT) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> _SHIFT


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_UP, _DOWN = _powers(_ODD, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def _word_end(data: np.ndarray, offsets: np.ndarray, begin: int, end: int) -> int:
    """The last place up to ``end`` where no word is cut; if one word reaches that far, where it ends."""
    gaps = np.flatnonzero(_SEPARATOR[data[begin:end]])
    text_end = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
    found = max(begin + int(gaps[-1]) + 1 if len(gaps) else 0, text_end)
    if found > begin:
        return found
    text_end = int(offsets[np.searchsorted(offsets, begin, side="right")])
    gaps = np.flatnonzero(_SEPARATOR[data[begin:text_end]])
    return begin + int(gaps[0]) if len(gaps) else text_end


def word_prints(texts: pa.Array, fold_case: bool = False) -> Words:
    """Fingerprints of all words of ``texts``; null texts have none.

    ``fold_case`` takes A-Z as a-z.  The bytes of a word, weighted by powers of
    an odd number, are summed as differences of one running sum.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    prints, starts = [], []
    begin, last = int(offsets[0]), int(offsets[-1])
    while begin < last:
        end = min(begin + BLOCK_BYTES, last)
        if end < last:
            end = _word_end(data, offsets, begin, end)
        block = data[begin:end]
        inside = ~_SEPARATOR[block]
        breaks = np.zeros(len(block) + 1, bool)
        within = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, side="right")]
        breaks[within - begin] = True
        breaks[[0, -1]] = True
        begins = np.flatnonzero(inside & (breaks[:-1] | np.concatenate([[True], ~inside[:-1]])))
        ends = np.flatnonzero(inside & (breaks[1:] | np.concatenate([~inside[1:], [True]]))) + 1
        up, down = (_UP, _DOWN) if len(block) <= BLOCK_BYTES else (_powers(_ODD, len(block) + 1), _powers(_INVERSE, len(block) + 1))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * up[: len(block)], out=sums[1:])
        prints.append(mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64)))
        starts.append(begins + begin)
        begin = end
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(np.concatenate(prints) if prints else np.zeros(0, np.uint64), np.searchsorted(starts, offsets))


def sequence_prints(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the ``length`` words from each position on, for positions that have so many.

    Sequences are put together from halves, in as many steps as ``length`` has bits.
    """
    if len(words) < length:
        return words[:0]
    result, done, part, size = None, 0, words, 1
    while True:
        if length & size:
            if result is None:
                result = part
            else:
                count = min(len(result), len(part) - done)
                result = mixed(result[:count] * _ODD + part[done : done + count])
            done += size
        if done == length:
            return result[: len(words) - length + 1]
        part = mixed(part[:-size] * _ODD + part[size:])
        size *= 2


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The distinct sequences of ``length`` words of each text, sorted.

    A text with fewer words has its whole sequence as the only one, a text
    without words has none.
    """
    for start, end in pairwise(words.first.tolist()):
        if end > start:
            yield np.unique(sequence_prints(words.prints[start:end], min(length, end - start)))
        else:
            yield words.prints[:0]
