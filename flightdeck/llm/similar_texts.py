"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

If two sets are similar enough, the rarest few n-grams of both have one in
common.  So only these prefixes meet, and what does meet is checked against the
sizes of the sets, the places of the common n-gram in both, and sketches that
bound how many n-grams differ, before whole sets are compared.

Documents with equal sets go through as one.  Comparing happens in two rounds:
first each document with one partner per common n-gram, which settles most
groups of near copies however large they are; then whatever still shares an
n-gram across groups.  Each pair is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.components import connected_components
from flightdeck.llm.tables import read_table, small_batches, written
from flightdeck.llm.words import mixed, shingle_sets, word_prints

SHINGLE_WORDS = 5
SIMILARITY = 80
"""Least Jaccard similarity of linked documents, in percent."""
COUNTERS = 1 << 18
"""N-grams are counted in so many counters, to tell frequent from rare ones."""
COUNTER_PARTS = 64
LEAST_SKETCH_BITS = 512

_ROWS = 1000


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and n-gram sets of documents, some at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(start, _ROWS)
            yield rows["doc_id"], list(shingle_sets(word_prints(rows["text"], fold_case=True), words))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays).view(np.int64)))


def sketch(ngrams: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of n-grams falls on each, in 64-bit words.

    Each n-gram that one of two sets lacks changes one bit, so the sets differ
    in at least as many n-grams as their sketches in bits.  There are up to
    twice as many bits as n-grams, in powers of two; folding a sketch in half
    gives that of half the size.
    """
    bits = max(LEAST_SKETCH_BITS, 1 << len(ngrams).bit_length())
    falls = (ngrams >> np.uint64(32)).astype(np.int64) % bits
    return np.packbits((np.bincount(falls, minlength=bits) & 1).astype(np.uint8)).view(np.uint64)


def folded(bits: np.ndarray) -> np.ndarray:
    """A sketch folded to the least size."""
    return np.bitwise_xor.reduce(bits.reshape(-1, LEAST_SKETCH_BITS // 64), axis=0)


def differing_bits(a: str, b: str) -> Column:
    """Bits in which two sketches differ, the larger one folded to the size of the other."""

    def fitted(own: str, other: str) -> str:
        halves = f"zip_with(slice({own}, 1, size({own}) div 2), slice({own}, size({own}) div 2 + 1, size({own}) div 2), (x, y) -> x ^ y)"
        parts = f"transform({other}, (x, i) -> aggregate(sequence(i, size({own}) - 1, size({other})), 0L, (s, j) -> s ^ {own}[j]))"
        return f"CASE WHEN size({own}) <= size({other}) THEN {own} WHEN size({own}) = 2 * size({other}) THEN {halves} ELSE {parts} END"

    return F.expr(f"aggregate(zip_with({fitted(a, b)}, {fitted(b, a)}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")


def ngram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How often the n-grams that fall on each counter occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for _, sets in _shingles(batches, words):
            counts += np.bincount((np.concatenate(sets) % COUNTERS).astype(np.int64), minlength=COUNTERS)
        yield pa.record_batch({"part": pa.array(range(COUNTER_PARTS), pa.int32()), "counts": [c.tobytes() for c in np.split(counts, COUNTER_PARTS)]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.record_batch({"part": pa.array(sums.keys(), pa.int32()), "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(COUNTER_PARTS, "part").mapInArrow(total, schema).collect()
    return np.concatenate([np.frombuffer(row["counts"], np.int64) for row in sorted(rows, key=lambda row: row["part"])])


def ngram_sets(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Per document the size of its set, two fingerprints of it, its sketch and its rarest n-grams.

    A similar document shares at least ``similarity`` percent of the set, so it
    has one of the others if it has none of the n-grams in ``prefix``.
    """
    counts = np.minimum(ngram_counts(texts, words), (1 << 32) - 1).astype(np.uint32)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingles(batches, words):
            sizes, prints, sketches, prefixes = np.array([len(s) for s in sets]), [], [], []
            for ngrams in sets:
                prints.append((int(ngrams.sum()), int(mixed(ngrams).sum())))
                sketches.append(sketch(ngrams))
                length = len(ngrams) - (similarity * len(ngrams) + 99) // 100 + 1 if len(ngrams) else 0
                prefixes.append(ngrams[np.lexsort((ngrams, counts[(ngrams % COUNTERS).astype(np.int64)]))[:length]])
            a, b = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.record_batch({"doc_id": ids, "n": pa.array(sizes, pa.int64()), "print_a": a.copy(), "print_b": b.copy(), "sketch": _lists(sketches), "folded": _lists([folded(s) for s in sketches]), "prefix": _lists(prefixes)})

    return texts.mapInArrow(summarise, "doc_id long, n long, print_a long, print_b long, sketch array<long>, folded array<long>, prefix array<long>")


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents are similar, by their whole n-gram sets.

    Pairs whose sketches differ in more bits than similar sets may in n-grams are
    left out before texts are fetched.
    """

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _shingles(batches, words):
            yield pa.record_batch({"doc_id": ids, "ngrams": _lists(found)})

    sketches = sets.select("doc_id", "n", "sketch")
    for side in "ab":
        pairs = pairs.join(sketches.toDF(side, f"n_{side}", f"sketch_{side}"), side)
    alike = pairs.where(f"100 * least(n_a, n_b) >= {similarity} * greatest(n_a, n_b)")
    possible = differing_bits("sketch_a", "sketch_b") * (100 + similarity) <= (F.col("n_a") + F.col("n_b")) * (100 - similarity)
    pairs = written(alike.where(possible).select("a", "b", "n_a", "n_b"), "candidates")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    with small_batches(texts.sparkSession):
        whole = written(texts.join(wanted, "doc_id").mapInArrow(ngrams, "doc_id long, ngrams array<long>"), "ngram-sets")
    for side in "ab":
        pairs = pairs.join(whole.toDF(side, f"ngrams_{side}"), side)
    common = pairs.withColumn("common", F.size(F.array_intersect("ngrams_a", "ngrams_b")))
    return common.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * similarity).select("a", "b")


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of ``similarity`` percent or more.

    Sets hold the distinct runs of ``words`` words, with A-Z in lower case; a
    shorter text has all its words as one run.  Null texts and texts without
    words have empty sets and link with nothing.  Returns per row doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links.  Ids
    are expected to be unique; rows that share one are grouped as one document.
    """
    texts = docs.select("doc_id", "text")
    with small_batches(docs.sparkSession):
        sets = written(ngram_sets(texts, words, similarity), "prefixes")
    same = ["n", "print_a", "print_b"]
    first = sets.where("n > 0").groupBy(same).agg(F.min(F.struct("doc_id", "prefix")).alias("first"))
    places = first.select("n", "first.doc_id", F.posexplode("first.prefix").alias("place", "ngram"))
    by_ngram = Window.partitionBy("ngram")
    shared = places.withColumn("least", F.min("doc_id").over(by_ngram)).withColumn("most", F.max("doc_id").over(by_ngram))
    shared = written(shared.where("least < most").drop("most"), "shared-ngrams")

    near = shared.where("doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    tried = written(near, "pairs")
    links = written(verified(tried, sets, texts, words, similarity), "similar")
    groups = connected_components(links.toDF("root", "node"))

    labelled = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    mixed_ngrams = labelled.groupBy("ngram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("ngram")
    open_ = labelled.join(mixed_ngrams, "ngram").join(sets.select("doc_id", "folded"), "doc_id")
    open_ = written(open_.select("ngram", "doc_id", "n", "place", "group", "folded"), "open-ngrams")
    bits = " + ".join(f"bit_count(x.folded[{i}] ^ y.folded[{i}])" for i in range(LEAST_SKETCH_BITS // 64))
    possible = f"""x.ngram = y.ngram AND x.group <> y.group AND x.doc_id < y.doc_id
        AND 100 * least(x.n, y.n) >= {similarity} * greatest(x.n, y.n)
        AND {100 + similarity} * (least(x.n - x.place, y.n - y.place) + least(x.place, y.place)) >= {similarity} * (x.n + y.n)
        AND {100 + similarity} * ({bits}) <= {100 - similarity} * (x.n + y.n)"""
    across = open_.alias("x").join(open_.alias("y"), F.expr(possible))
    across = across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    more = verified(written(across, "pairs"), sets, texts, words, similarity)
    groups = connected_components(links.union(more).toDF("root", "node"))

    firsts = first.select(*same, F.col("first.doc_id").alias("node")).join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = sets.select("doc_id", *same).join(firsts, same, "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped where they share 85 percent of their runs of four words."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=4, similarity=85)
