"""Best-fit packing of tokenised documents into sequences of fixed capacity.

How a collection packs depends only on how many pieces have each length, a
histogram no longer than the capacity.  The packing is planned on that
histogram, whatever the number of documents:

1. Large pieces are sorted by length and split into groups of equal size; a
   whole group counts as long as its longest member.
2. Over these few lengths, sequences are filled configuration by configuration,
   each the fullest that still holds the longest remaining length.
3. Actual pieces take the rounded places.  Each place of a configuration takes
   a run of neighbours in length order, so the plan stays a short list of runs.
4. Small pieces go, longest first, where they leave the least room.

Few groups fill sequences best where several large pieces share one, many groups
where hardly any two do, so plans with different numbers of groups are made and
the one with the fewest sequences is kept.

Spark numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flightdeck.llm.segments import SegmentTable
from flightdeck.llm.tables import read_table, written

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUPS = (32, 128, 512, 0)
"""Numbers of equal groups into which large pieces are rounded; 0 leaves all of them to the best fit."""
LARGE_SHARE = 8
"""Pieces longer than the capacity divided by this are large."""
ROWS_PER_NUMBERING = 50_000

_WORD_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_BETWEEN_BLANKS = re.compile(r"[^ \n]+")
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


class Run(NamedTuple):
    """Pieces of one length in consecutive sequences, ``per_sequence`` in each."""

    length: int
    rank: int
    count: int
    sequence: int
    per_sequence: int
    offset: int


class Plan:
    """Places for a histogram of piece lengths; see the module's description."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.ranks = dict.fromkeys(self.left, 0)
        self.runs: list[Run] = []
        self.sequences = 0
        self.open: list[tuple[int, int, int]] = []
        """Room, first sequence and number of sequences, least room first."""
        large = sorted((length for length in self.left if length * LARGE_SHARE > capacity), reverse=True)
        if groups:
            self._place_large(large, groups)
        for length in sorted(self.left, reverse=True):
            self._place_small(length)

    def _take(self, length: int, count: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.runs.append(Run(length, self.ranks[length], count, sequence, per_sequence, offset))
        self.ranks[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def _place_large(self, lengths: list[int], group_count: int) -> None:
        total = sum(self.left[length] for length in lengths)
        size = -(-total // group_count) or 1
        groups: list[list[list[int]]] = []
        """Per group its lengths and how many pieces have them, longest first."""
        room = 0
        for length in lengths:
            count = self.left[length]
            while count:
                if not room:
                    groups.append([])
                    room = size
                taken = min(count, room)
                groups[-1].append([length, taken])
                count, room = count - taken, room - taken
        while groups:
            rounded = [group[0][0] for group in groups]
            amounts = [sum(n for _, n in group) for group in groups]
            chosen = fullest(rounded, amounts, self.capacity)
            repeats = min(amounts[g] // chosen.count(g) for g in set(chosen))
            self._substitute([groups[g] for g in chosen], repeats)
            groups = [group for group in groups if group]

    def _substitute(self, places: list[list[list[int]]], repeats: int) -> None:
        """Fill ``repeats`` sequences, each place with the next pieces of its group."""
        columns = []
        for group in places:
            column, need = [], repeats
            while need:
                length, n = group[0]
                taken = min(n, need)
                column.append((length, taken))
                need -= taken
                if taken == n:
                    group.pop(0)
                else:
                    group[0][1] -= taken
            columns.append(column)
        ends = sorted({int(end) for column in columns for end in np.cumsum([n for _, n in column])})
        start = 0
        for end in ends:
            offset = 0
            for column in columns:
                length, n = column[0]
                self._take(length, end - start, self.sequences, 1, offset)
                offset += length
                column[0] = (length, n - (end - start))
                if not column[0][1]:
                    column.pop(0)
            insort(self.open, (self.capacity - offset, self.sequences, end - start))
            self.sequences += end - start
            start = end

    def _place_small(self, length: int) -> None:
        while count := self.left.get(length, 0):
            at = bisect_left(self.open, (length,))
            if at == len(self.open):
                needed = -(-count // (self.capacity // length))
                self.open.append((self.capacity, self.sequences, needed))
                self.sequences += needed
            room, first, n = self.open.pop(at)
            each = min(room // length, count)
            filled = min(n, count // each)
            self._take(length, filled * each, first, each, self.capacity - room)
            insort(self.open, (room - each * length, first, filled))
            if n > filled:
                insort(self.open, (room, first + filled, n - filled))


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences, over all numbers of groups."""
    return min((Plan(counts, capacity, groups) for groups in GROUPS), key=lambda plan: plan.sequences)


def fullest(lengths: list[int], amounts: list[int], capacity: int) -> list[int]:
    """Indices of the lengths, repeats included, that fill a sequence best.

    The longest length, which comes first, is always among them.  Bit ``s`` of
    a reachable set says that some choice so far adds up to ``s``.
    """
    within = (1 << (capacity + 1)) - 1
    reach = [1 << lengths[0]]
    amounts = [amounts[0] - 1, *amounts[1:]]
    for length, amount in zip(lengths, amounts, strict=True):
        sums = reach[-1]
        for _ in range(min(amount, capacity // length)):
            sums |= (sums << length) & within
        reach.append(sums)
    chosen, total = [0], reach[-1].bit_length() - 1
    for index in range(len(lengths) - 1, -1, -1):
        while not reach[index] >> total & 1:
            total -= lengths[index]
            chosen.append(index)
    return chosen


def chunks(text: str) -> list[str]:
    """The parts of a text between white space, with A-Z in lower case.

    Letters stay as they are where the text may hold a special token, which is
    matched as written.  Python also splits at four control characters that
    are no white space to the tokenizer; such texts are split at blanks alone.
    """
    if _SEPARATOR_CONTROLS.search(text):
        return _BETWEEN_BLANKS.findall(text)
    return (text if "<|" in text else text.encode().lower().decode()).split()


@lru_cache(maxsize=1)
def id_table(tokenizer: str) -> SegmentTable:
    """Token ids of text chunks as little-endian bytes, kept while the Python worker lives.

    An unknown chunk is mostly a plain word, perhaps with punctuation after it.
    The tokenizer treats the two apart, so the word goes straight to its merges
    and the punctuation is remembered.  Any other chunk takes the whole way.
    """
    library = Tokenizer.from_str(tokenizer)
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    @lru_cache(maxsize=10_000)
    def in_full(chunk: str) -> bytes:
        return array("I", library.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(unknown: list[str]) -> Iterator[bytes]:
        merge = library.model.tokenize
        for chunk in unknown:
            if plain := _WORD_AND_MARKS.fullmatch(chunk):
                word, marks = plain.groups()
                letters = word if word.isascii() else byte_level.pre_tokenize_str(word)[0][0]
                ids = array("I", [token.id for token in merge(letters)]).tobytes()
                yield ids + in_full(marks) if marks else ids
            else:
                yield in_full(chunk)

    return SegmentTable(chunks, encode)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document, closed by an end token, in pieces of at most ``capacity``.

    The tokenizer must drop white space, so that texts encode chunk by chunk.
    ``ids`` holds little-endian 32-bit ids.  Null texts are empty documents,
    which have the end token alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = id_table(tokenizer)
        for batch in batches:
            doc_ids, rows, parts, at = batch["doc_id"].tolist(), [], [], 0

            def close(index: int) -> None:
                ids = b"".join([*parts, end])
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    cut = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_ids[index], piece, start, len(cut) // 4, cut))
                parts.clear()

            for index, found in table.look_up(batch["text"]):
                if index != at:
                    close(at)
                    at = index
                parts.append(b"".join(found))
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows = []
            if doc_ids:
                close(at)
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with the columns doc_id, piece and length.

    Sequences are filled from 0 without gaps and hold ``capacity`` tokens at
    most.  The same rows always pack alike.  ``pieces`` is read several times,
    so pass a written table.
    """
    numbered = pieces.groupBy("length").count()
    histogram = {row["length"]: row["count"] for row in numbered.collect()}
    plan = best_plan(histogram, capacity)
    salts = 1 + sum(histogram.values()) // ROWS_PER_NUMBERING
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(16 * salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = salted.groupBy("length", "_salt").count().select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("_rank", F.row_number().over(order) - 1).join(bases, ["length", "_salt"])

    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, len(Run._fields))
    starts = runs[:, 0] << 44 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = runs[np.searchsorted(starts, lengths << 44 | ranks, side="right") - 1]
        index = ranks - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + index // run[:, 4], "offset": run[:, 5] + index % run[:, 4] * lengths})

    placed = ranked.withColumn("_place", place("length", F.col("_base") + F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(written(checked, "token-pieces"), capacity)


def pack_tokens(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: each piece with its place and its token ``ids``.

    The ids of a sequence are those of its pieces by ``offset``.  Documents may
    be repeated.
    """
    return pack(written(token_pieces(docs, tokenizer_path, capacity), "token-ids"), capacity)


def packed_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path)
