"""Encoding by last tokens against the library, on invented strings that hold every odd case."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flightdeck.llm import pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["a", "e", "th", "in", "ing", "▁", " ", "  ", "\n", "\t", "é", "ß", "漢", "😀", "\x00", ".", "1", "00", "W", "<0x41>", "</s>", "�", "́", "\r", "²", "_("]
    odd = ["", " ", "w" * 3000, " " * 1000, "\n" * 40, "".join(rng.choices("abcdefghij", k=20_000))]
    return odd + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]


def test_ids_and_texts_are_those_of_the_library(library, texts):
    table = pieces.PieceTable(library)
    found, expected = table.encode(texts), library.encode(texts)
    assert [ids.tolist() for ids in found] == expected
    assert [table.decode(ids) for ids in found] == [library.decode(ids) for ids in expected]


def test_each_prefix_ends_in_the_last_token_of_its_own_encoding(library):
    table = pieces.PieceTable(library)
    text = "▁international▁understanding"
    for end in range(1, len(text) + 1):
        assert table.last_tokens(text)[end] == library.encode_as_pieces(text[1:end].replace("▁", " "))[-1] if end > 1 else True


def test_bytes_without_a_character_decode_one_by_one(library):
    table = pieces.PieceTable(library)
    ids = [300, 3 + 0xE2, 3 + 0x82, 3 + 0xFF, 400]
    assert table.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_documents_keep_their_rows(spark, model_path, library):
    rows = [(1, None, "x"), (2, "", None), (3, "two words", "y"), (3, "two words", "y"), (None, "no id", "z")]
    found = pieces.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model_path).collect()
    expected = [(i, library.encode(text or ""), text or "") for i, text, _ in rows]
    assert sorted(map(str, [(r.doc_id, r.ids, r.decoded) for r in found])) == sorted(map(str, expected))
    assert pieces.encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_path).count() == 0
