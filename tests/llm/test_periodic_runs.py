"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from flightdeck.llm import periodic_runs


def plain_runs(words, repeats=4, least=6):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[start + i] == words[start + i + p] for i in range(length - p)) for p in range(1, period))
            if length >= max(repeats * period, least) and not shorter:
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_documents(rng, count):
    """Random words of a few kinds with repeated stretches between them."""
    for _ in range(count):
        kinds = rng.choice([1, 2, 3, 9])
        words = [rng.randrange(kinds) for _ in range(rng.randrange(40))]
        unit = [rng.randrange(3) for _ in range(rng.randrange(1, 8))]
        yield words + (unit * 9)[: rng.randrange(45)] + [rng.randrange(3) for _ in range(rng.randrange(4))]


def test_runs_of_many_documents_at_once_are_those_of_each():
    rng = random.Random(5)
    for _ in range(150):
        documents = list(made_up_documents(rng, 6))
        repeats, least = rng.choice([(2, 2), (3, 6), (4, 6)])
        words = np.array([word for words in documents for word in words], np.uint64)
        runs = periodic_runs.periodic_runs(words, np.repeat(np.arange(6), [len(d) for d in documents]), repeats, least)
        expected, before = [], 0
        for document in documents:
            expected += [(before + s, n, p) for s, n, p in plain_runs(document, repeats, least)]
            before += len(document)
        assert list(zip(*map(np.ndarray.tolist, runs))) == expected


def test_summary_of_odd_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "x", "a " * 6, "a " * 5, "A a A a A a A a", "é\tb\n" * 4 + "é", "go on " * 3000, "ab" * 4000]
    texts += [" ".join(map(str, words)) for words in made_up_documents(rng, 60)]
    rows = [(i, text, "s", i) for i, text in enumerate(texts)] + [(3, "x", "again", 0)]
    found = periodic_runs.run_summary(spark.createDataFrame(rows, "doc_id long, text string, _runs string, start int").repartition(3)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, len(words), 2)] if doc_id == 8 else plain_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        expected.append((doc_id, len(runs), *shown, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert periodic_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
