"""SentencePiece BPE as a table of last tokens.

Encoding a text merges neighbouring symbols, the best score first.  What the
merges of a whole text lead to can be told from pairs: a row of tokens is the
encoding exactly if each token comes out of its own characters and no merge
would ever cross the border between two neighbours.  So each prefix of a text
has one last token that can stand after the last token of the prefix before it.

An automaton over the vocabulary lists the pieces that end at each character.
The one that fits is noted for that prefix, and the tokens are read from the
table backwards.  The time is linear in the text, even without a single blank.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightdeck.llm.segments import SegmentTable
from flightdeck.llm.tables import read_table

SPACE = "▁"
"""The character that stands for a space inside pieces."""
REMEMBERED_PAIRS = 1 << 17
"""Pairs of neighbours a worker remembers; beyond that it starts afresh."""
REMEMBERED_WORDS = 500_000
"""Words whose ids a worker remembers; about 100 MB."""
ROWS = 500
"""Documents whose tokens are held at once."""

_LETTERS, _MARKS = "A-Za-zÀ-ɏ", ".,;:!?)"
_SEGMENT = re.compile(rf" *+[{_LETTERS}]++(?![^ \n{_MARKS}])| *[^ \n]+| +|\n")
_NEVER = float("-inf")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class Found(dict):
    """Results of ``find`` by its argument, each found when it is first asked for."""

    def __init__(self, find: Callable[[str], Any]):
        self.find = find

    def __missing__(self, key: str) -> Any:
        self[key] = value = self.find(key)
        return value


class PieceTable:
    """Encodes and decodes with the pieces and scores of a BPE vocabulary with byte fallback."""

    def __init__(self, model: SentencePieceProcessor):
        ids = range(model.get_piece_size())
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}.union(self.byte_ids)
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.surfaces = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])
        self.surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.merges = Found(self._merges)
        self.fits = Found(lambda before: Found(lambda piece: self._fits(before, piece)))
        self.tested = 0
        # If no piece goes past the end of a word or spans a line break, words encode by themselves.
        spanning = re.compile(rf"\n|[^{SPACE}]{SPACE}|[{_LETTERS}][{_MARKS}]")
        self.by_word = not any(map(spanning.search, self.ids))
        self.segments = SegmentTable(_SEGMENT.findall, lambda unknown: map(self._ids_of, unknown), remembered=REMEMBERED_WORDS)

    def _merges(self, piece: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """Whether the characters of ``piece`` merge to it, and after each merge its score and the outer symbols."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == _NEVER:
                break
            at = scores.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            steps.append((best, symbols[0], symbols[-1]))
        return len(symbols) == 1, steps

    def _fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow the token ``before``: no merge between them ever comes first.

        The merges of both sides happen in order of score, the left side first
        among equal ones.  Nothing stands before the first token.
        """
        self.tested += 1
        whole, behind = self.merges[piece]
        if not whole or not before:
            return whole
        ahead = self.merges[before][1]
        i, j, left, right = 0, 0, before[-1], piece[0]
        while True:
            next_left = ahead[i][0] if i < len(ahead) else _NEVER
            next_right = behind[j][0] if j < len(behind) else _NEVER
            across = self.scores.get(left + right, _NEVER)
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left >= next_right:
                left, i = ahead[i][2], i + 1
            else:
                right, j = behind[j][1], j + 1

    def last_tokens(self, text: str) -> list[str]:
        """The last token of the encoding of each prefix of ``text``, the empty one included.

        It is a single character unless a longer piece fits.
        """
        last, fits = ["", *text], self.fits
        for end, (before, piece) in self.automaton.iter(text):
            if fits[last[end - before]][piece]:
                last[end + 1] = piece
        return last

    def _ids_of(self, segment: str) -> bytes:
        last, end, ids = self.last_tokens(segment.replace(" ", SPACE)), len(segment), array("i")
        while end:
            piece = last[end]
            end -= len(piece)
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
        ids.reverse()
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.tested > REMEMBERED_PAIRS:
            self.fits.clear()
            self.tested = 0
        spaced = [" " + text.replace(SPACE, " ") if text else "" for text in texts]
        parts: list[list[bytes]] = [[] for _ in texts]
        if self.by_word:
            for index, found in self.segments.look_up(spaced):
                parts[index].append(b"".join(found))
        else:
            parts = [[self._ids_of(text)] for text in spaced]
        return [np.frombuffer(b"".join(found), np.int32) for found in parts]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace_each_byte")
        return text[1:] if len(ids) and ids[0] in self.spaced else text


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The table for a serialized model, kept while the Python worker lives."""
    return PieceTable(SentencePieceProcessor(model_proto=model))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, token ``ids`` without begin or end, and the text ``decoded`` from them, for each row of ``docs``.

    The vocabulary must be of type BPE with byte fallback, take texts as they
    are (no normalisation) and put a blank before them.  Null and empty texts
    have no tokens and decode to an empty text.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    # One function does both, so that a task needs one table.
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = piece_table(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.iloc[start : start + ROWS]
                ids = table.encode(rows["text"].tolist())
                yield pd.DataFrame({"doc_id": rows["doc_id"].tolist(), "ids": ids, "decoded": list(map(table.decode, ids))})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(convert, "doc_id long, ids array<int>, decoded string")


def encoded_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the token ids of all documents and of the texts they decode to.

    Two runs or two tokenizer versions can be compared by them without keeping the ids.
    """
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_documents(read_table(spark, data_dir, "documents"), model_path)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
