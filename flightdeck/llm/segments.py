"""Looking up the tokens of text segments that a tokenizer never merges across.

Words repeat, so a worker remembers what each segment encodes to and hands only
the unknown ones to the tokenizer library, many at a time.  Texts are cut into
blocks, which bounds the memory for a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

BLOCK_CHARS = 1_000_000
MAX_REMEMBERED = 150_000
"""Segments a worker remembers unless told otherwise; beyond that it starts afresh from the fixed ones."""

_BORDER = re.compile(r"(?<=[^ \n])[ \n]")


def blocks(text: str) -> Iterator[str]:
    """``text`` in pieces of about a million characters, cut only where a word ends."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (border := _BORDER.search(text, start + BLOCK_CHARS)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


class SegmentTable:
    """What segments encode to, by ``encode`` over lists of unknown segments."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[Any]], fixed: dict[str, Any] | None = None, remembered: int = MAX_REMEMBERED):
        self.split, self.encode, self.fixed, self.remembered = split, encode, fixed or {}, remembered
        self.known = dict(self.fixed)

    def look_up(self, texts: Iterable[str]) -> Iterator[tuple[int, Iterator[Any]]]:
        """For each block of each text, the text's index and what its segments encode to, in order."""
        held: list[tuple[int, list[str]]] = []
        size = 0
        for index, text in enumerate(texts):
            for block in blocks(text):
                held.append((index, self.split(block)))
                size += len(block)
                if size >= BLOCK_CHARS:
                    yield from self._resolved(held)
                    held, size = [], 0
        yield from self._resolved(held)

    def _resolved(self, held: list[tuple[int, list[str]]]) -> Iterator[tuple[int, Iterator[Any]]]:
        unknown = list(set().union(*(segments for _, segments in held)) - self.known.keys())
        if len(self.known) + len(unknown) > self.remembered + len(self.fixed):
            self.known = dict(self.fixed)
            unknown = list(set().union(*(segments for _, segments in held)) - self.known.keys())
        self.known.update(zip(unknown, self.encode(unknown), strict=True))
        for index, segments in held:
            yield index, map(self.known.__getitem__, segments)
