"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows whose vector has a direction: no nulls, only finite components, not all zero."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0)
    )


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors as one array of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
