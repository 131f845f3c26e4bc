"""Packing plans against best-fit decreasing, piece by piece, on made-up lengths."""

import random
from bisect import bisect_left, insort
from collections import Counter

import pytest

from flightdeck.llm import packing


def best_fit_decreasing(lengths, capacity):
    rooms = []
    sequences = 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        if at == len(rooms):
            sequences += 1
            rooms.append(capacity)
        insort(rooms, rooms.pop(at) - length)
    return sequences


@pytest.mark.parametrize("low,high", [(1, 4096), (513, 4096), (600, 1900), (1400, 2700), (4096, 4096)])
def test_no_more_sequences_than_best_fit_decreasing(low, high):
    rng = random.Random(low)
    lengths = [rng.randint(low, high) for _ in range(5000)]
    plan = packing.best_plan(Counter(lengths), 4096)
    assert plan.sequences <= best_fit_decreasing(lengths, 4096)
    assert sum(run.count for run in plan.runs) == len(lengths)
    filled = Counter()
    for run in plan.runs:
        for i in range(run.count):
            filled[run.sequence + i // run.per_sequence] += run.length
    assert len(filled) == plan.sequences and max(filled.values()) <= 4096


def test_large_pieces_share_sequences_better_than_by_best_fit():
    rng = random.Random(1)
    lengths = [rng.randint(600, 1900) for _ in range(20_000)]
    assert packing.best_plan(Counter(lengths), 4096).sequences < 0.98 * best_fit_decreasing(lengths, 4096)
