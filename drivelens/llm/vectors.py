"""Vectors held in array columns: which ones can be compared, and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def bounded(vector: Column, limit: float = float("inf")) -> Column:
    """Whether a vector has components and all are known, finite and smaller than ``limit``."""
    small = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(small & (F.size(vector) > 0), F.lit(False))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    return bounded(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)
