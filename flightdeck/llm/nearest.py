"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned from a sample (iterative quantisation, Gong and Lazebnik,
2011) turn each vector into a binary code whose Hamming distance follows the
angle.  Codes are cut into substrings.  If two codes differ in at most ``r``
bits, some substring differs in at most ``r / substrings`` bits, so looking up
all near values of each substring finds every code within the radius (Norouzi
et al., 2012).  What is found is ranked by the inner product of the vectors
themselves.

The vectors are indexed in blocks.  Each block of queries meets each block of
the index in one task, and the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import read_table
from flightdeck.llm.vectors import matrix, usable

ROTATIONS = 4
COVERED = 0.97
"""Share of the sampled nearest neighbours that the search radius takes in."""
SAMPLE = 8_192
INDEX_BLOCK = 8_192
QUERY_BLOCK = 2_048

_BITS = np.array([value.bit_count() for value in range(256)], np.uint8)


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, steps: int = 25) -> np.ndarray:
    """Rotations side by side, each fitted so that the signs of the rotated vectors lie close to them."""
    random, found = np.random.default_rng(0), []
    for _ in range(rotations):
        rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)


def search_radius(vectors: np.ndarray, codes: np.ndarray, k: int, queries: int = 512) -> int:
    """Bits within which the ``k`` nearest neighbours of sampled vectors mostly lie."""
    wanted = np.arange(min(queries, len(vectors)))
    scores = vectors[wanted] @ vectors.T
    scores[wanted, wanted] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(vectors) - 1)]
    bits = _BITS[codes[nearest] ^ codes[wanted, None]].sum(2, dtype=np.int64)
    return int(np.quantile(bits, COVERED, method="higher")) if bits.size else 0


class SubstringIndex:
    """Binary codes of a block, found by each byte of the code.

    For every position and byte value there is one bit set over the block's
    codes: those whose byte there differs in at most ``near`` bits.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        near = radius // codes.shape[1]
        values = np.arange(256, dtype=np.uint8)
        within = _BITS[values[:, None] ^ values] <= near
        self.found = np.stack([np.packbits(within[:, column], axis=1) for column in codes.T])

    def within(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits from ``code``."""
        probed = np.bitwise_or.reduce(self.found[np.arange(len(code)), code])
        candidates = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        return candidates[_BITS[self.codes[candidates] ^ code].sum(1, dtype=np.int64) <= self.radius]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``index`` found nearest to each query, by inner product.

    Both have vec_id and embedding.  A vector is not its own neighbour.  Null
    and zero vectors and such with null or non-finite components take no part.
    Where a query has fewer than ``k`` codes within the radius, all vectors are
    ranked for it.  Returns query_id, rank, vec_id and score.
    """
    rows, asked = usable(index), usable(queries)
    size = rows.count()
    share = min(1.0, SAMPLE / max(1, size))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toPandas() if size else None
    vectors = matrix(sample["embedding"]) if size and len(sample) else np.zeros((0, 1))
    centre = vectors.mean(0) if len(vectors) else np.zeros(vectors.shape[1])
    rotation = learn_rotations(vectors - centre) if len(vectors) else np.eye(vectors.shape[1])

    def codes(block: np.ndarray) -> np.ndarray:
        return np.packbits((block - centre) @ rotation > 0, axis=1)

    # The k nearest of all vectors are as near as these in the sample, or nearer.
    radius = search_radius(vectors, codes(vectors), math.ceil(k * share)) if len(vectors) else 0

    def search(key: tuple, asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            ids, block, wanted = rows["vec_id"].to_numpy(), matrix(rows["embedding"]), matrix(asked["embedding"])
            own = codes(block)
            table = SubstringIndex(own, radius)
            for query, vector, code in zip(asked["vec_id"], wanted, codes(wanted), strict=True):
                at = table.within(code)
                at = at[ids[at] != query]
                if len(at) < k:
                    at = np.flatnonzero(ids != query)
                scores = np.einsum("ij,j->i", block[at], vector)
                found += [(query, ids[at[i]], scores[i]) for i in _best(ids[at], scores, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    row_blocks, query_blocks = -(-size // INDEX_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    rows = rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int").alias("block"), spread(query_blocks, "part"))
    asked = asked.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"), spread(row_blocks, "block"))
    found = asked.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
