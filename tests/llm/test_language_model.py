"""Language scores against a plain version; all words are invented."""

import math
from collections import Counter

import pytest

from flightdeck.llm import language

TEXTS = [("baba lolo mimi baba", "aa"), ("Lolo tura", "aa"), ("grun öl öl pfa baba", "bb"), ("x", "bb"), (None, "aa"), ("lolo", None), ("", "bb"), ("only here", "cc")]


def plain_scores(word, languages):
    words = {lang: Counter(w for text, l in TEXTS if l == lang and text for w in text.lower().split()) for lang in languages}
    ngrams = {lang: Counter() for lang in languages}
    for lang, found in words.items():
        for known, times in found.items():
            padded = f" {known} "
            for n in range(1, 6):
                for i in range(max(len(padded) - n + 1, 1)):
                    ngrams[lang][padded[i : i + n]] += times

    def score(counts, key):
        return [math.log10(counts[lang][key] / counts[lang].total()) if counts[lang][key] else -7.0 for lang in languages]

    if any(word in words[lang] for lang in languages):
        return score(words, word)
    for n in range(5, 0, -1):
        padded = f" {word} "
        rows = [score(ngrams, g) for i in range(len(padded) - n + 1) if any((g := padded[i : i + n]) in ngrams[lang] for lang in languages)]
        if rows:
            return [sum(column) / len(rows) for column in zip(*rows)]


def test_words_score_by_frequency_and_unseen_ones_by_their_longest_ngrams(spark):
    model = language.train(spark.createDataFrame(TEXTS, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    words = ["baba", "öl", "lolomi", "grunö", "zzz", "q", "turababa", "here"]
    for word, found in zip(words, model.word_scores(words), strict=True):
        assert found == pytest.approx(plain_scores(word, model.languages), abs=1e-5)


def test_no_word_of_the_sample_is_left_out(spark):
    # Words made up of all pairs and triples of some letters.
    many = " ".join(a + b + c for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij")
    model = language.train(spark.createDataFrame([(many, "large"), ("xu xo xi", "small")], "text string, lang string"))
    assert len(model.words.keys) == 1003
