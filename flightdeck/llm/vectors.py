"""Embedding columns as vectors: which rows count, and blocks of them as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has only finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda x: x != 0))


def matrix(embeddings: pd.Series) -> np.ndarray:
    """Embeddings of equal length as rows, in double precision."""
    return np.stack(embeddings.to_numpy()).astype(np.float64)
