import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_sequences_can_be_built_from_the_result(spark):
    texts = {1: "one text", 2: "another text, repeated", 3: "word " * 5000}
    rows = [*texts.items(), (2, texts[2])]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    sequences = {}
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        ids = sequences.setdefault(row.sequence_id, [])
        assert row.offset == len(ids)
        ids += np.frombuffer(row.ids, "<u4").tolist()
    tokens = [i for _, text in rows for i in [*library.encode(text, add_special_tokens=False).ids, 1]]
    assert sorted(i for ids in sequences.values() for i in ids) == sorted(tokens)
