"""Connected components of links, inside one task and across a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.tables import written


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking positions pairwise; a label is the smallest position of its component."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (jumped := labels[labels] != labels).any():
            labels[jumped] = labels[labels[jumped]]
    return labels


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch of links with every node linked to the smallest of its component instead."""
    for batch in batches:
        nodes, at = np.unique(batch[["node", "root"]].to_numpy(), return_inverse=True)
        at = at.reshape(-1, 2)
        roots = nodes[merge_labels(np.arange(len(nodes)), at[:, 0], at[:, 1])]
        linked = roots != nodes
        yield pd.DataFrame({"node": nodes[linked], "root": roots[linked]})


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, from links of ``node`` and ``root``.

    Returns ``node`` and ``component`` for every node that reaches a smaller one.
    Links run from the larger to the smaller node.  Each round first points the
    larger neighbours of a node at its smallest neighbour, then its smaller ones
    (Kiveris et al., 2014).  The number of links never grows, and a node with
    very many of them is summed up before the shuffle.
    """
    schema = "node long, root long"
    ordered = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where("node > root")
    edges, before = written(ordered.distinct().mapInPandas(_stars, schema), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("root", "component")
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = edges.alias("e").join(nearest.alias("n"), F.expr("e.root = n.node")).select(F.col("e.node").alias("node"), F.col("least").alias("root"))
        larger = larger.where("node > root").distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = written(smaller.where("node > root").union(smallest.withColumnRenamed("least", "root")).distinct().mapInPandas(_stars, schema).distinct(), "links")
