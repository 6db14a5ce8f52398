"""Shared helpers for embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column) -> Column:
    """Check that all components are finite and at least one is nonzero. The result is never null."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
