"""Near-duplicate embeddings by quantised tile products with rigorous error bounds.

Unit vectors are rounded to 8-bit integers with a scale of their own.  The
length of the rounding error bounds how far a product of two rounded vectors
can be from their cosine.  So most pairs are settled by the integer product;
only those whose bounds straddle the threshold are computed in full precision.

Vectors of a label are cut into tiles, and each pair of tiles meets in one
task.  A task reports a count and the smallest partner for each vector, never
the pairs.  Equal vectors go through as one, weighted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.components import connected_components, merge_labels
from flightdeck.llm.tables import read_table, written
from flightdeck.llm.vectors import matrix, usable

THRESHOLD = 0.98
TILE = 2_048
_ROWS = 256
_ROUNDING = 1e-6
"""Room for rounding in the single-precision scaling of integer products."""


class Tile:
    """Unit vectors with their 8-bit values, scales and lengths of the rounding errors."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        vectors = matrix(rows["embedding"])
        vectors /= np.abs(vectors).max(1, keepdims=True)
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(1) / 127
        self.values = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.values * self.scale[:, None], axis=1)


def links_between(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs with a cosine of at least ``threshold``, block by block."""
    exact = np.float32 if a.values.shape[1] * 127**2 < 1 << 24 else np.float64
    right = b.values.T.astype(exact)
    for start in range(0, len(a.ids), _ROWS):
        rows = slice(start, start + _ROWS)
        product = (a.values[rows].astype(exact) @ right) * a.scale[rows, None] * b.scale
        bound = a.error[rows, None] + b.error + a.error[rows, None] * b.error + _ROUNDING
        left, other = np.nonzero(product + bound >= threshold)
        open_ = product[left, other] - bound[left, other] < threshold
        linked = ~open_
        for part in np.array_split(np.flatnonzero(open_), 1 + open_.sum() // 50_000):
            linked[part] = np.einsum("ij,ij->i", a.unit[start + left[part]], b.unit[other[part]]) >= threshold
        yield start + left[linked], other[linked]


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of the same label whose cosine reaches ``threshold``.

    Returns per row vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links, itself included) and kept
    (whether that is its own).  Vectors that are null, zero or hold null or
    non-finite components, and those without a label, link with nothing.
    Repeated rows count as vectors of their own.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["tile"] == rows["a"]
        if not first.any():
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype="int64")
        a = Tile(rows[first])
        b = a if first.all() else Tile(rows[~first])
        ids, copies = (a.ids, a.copies) if a is b else (np.concatenate([a.ids, b.ids]), np.concatenate([a.copies, b.copies]))
        shift = 0 if a is b else len(a.ids)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for left, right in links_between(a, b, threshold):
            right = right + shift
            left, right = left[left != right], right[left != right]
            np.add.at(links, left, copies[right])
            if shift:
                np.add.at(links, right, copies[left])
            labels = merge_labels(labels, left, right)
        linked = links > 0
        return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "root": ids[labels[linked]]})

    labelled = usable(vectors).where("label IS NOT NULL").select("vec_id", "label", "embedding")
    distinct = written(labelled.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    tiles = distinct.groupBy("label").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = distinct.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    met = met.select("vec_id", "embedding", "copies", "label", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    found = written(met.groupBy("label", "a", "b").applyInPandas(compare, "vec_id long, links long, root long"), "vector-links")

    components = connected_components(found.select(F.col("vec_id").alias("node"), "root"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    settled = distinct.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    settled = settled.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    joined = vectors.select("vec_id", "label", "embedding").join(settled, ["label", "embedding"], "left")
    linked = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with the group of near-duplicates each belongs to."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
