"""Phrases that belong together, against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from flightdeck.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_collocations(rows, longest, least, contained, top):
    counts = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        total, ranked = sum(n for phrase, n in found.items() if len(phrase) == 1), []
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= least}
        for phrase, a in frequent.items():
            around = [n for longer, n in frequent.items() if len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))]
            if any(100 * n >= contained * a for n in around):
                continue
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Invented words, some of them in fixed phrases, with every odd text."""
    rng = random.Random(11)
    words = ["Ba", "lo", "mi", "tu\tra", "ke", "so,", "ve.", "öl", "ÖL", "x\x1cy", "😀", "\x00"]
    fixed = ["new york city", "new york", "ad hoc", "mi lo mi lo"]
    texts = [" ".join(rng.choices(words + fixed, k=rng.randrange(60))) for _ in range(80)]
    texts += [None, "", " \n", "new york city " * 300, "lo" * 3000, "a a a a a a a a a a a a", texts[0], texts[0]]
    return [(i, text, rng.choice(["aa", "bb", None, "und"]), "p", i) for i, text in enumerate(texts)]


def test_collocations_are_those_of_plain_counting(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for longest, least, contained, top in [(3, 10, 50, 2000), (4, 2, 80, 7), (2, 5, 50, 2000)]:
        found = phrases.collocations(docs, longest, least, contained, top).collect()
        assert sorted(map(tuple, found)) == plain_collocations(rows, longest, least, contained, top)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automaton_spells_the_ngrams_it_was_built_from():
    rng = random.Random(12)
    codes = np.array([rng.randrange(5) for _ in range(400)])
    found = phrases.ngrams_of(codes, 4).summed()
    again = phrases.Automaton.built(found).ngrams().summed()
    assert (again.ngrams == found.ngrams).all() and (again.counts == found.counts).all()
    expected = Counter()
    for n in range(1, 5):
        expected.update(t for i in range(401 - n) if all(t := tuple(codes[i : i + n].tolist())))
    assert dict(zip((tuple(x for x in row if x) for row in found.ngrams.tolist()), found.counts.tolist())) == expected


def test_long_texts_and_small_shards_count_alike(spark, rows, monkeypatch):
    whole = phrases.Shard()
    cut = phrases.Shard()
    text = rows[83][1].encode()
    whole.add("aa", text)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 10)
    cut.add("aa", text)
    assert len(cut.texts["aa"]) > 100
    assert (np.concatenate(cut.texts["aa"]) == np.concatenate(whole.texts["aa"])).all()
