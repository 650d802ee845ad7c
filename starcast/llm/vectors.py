"""Helpers for validating and sampling embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import is_in_hash_sample

# Maximum number of values (rows times dimensions) in a sample used to fit an index.
MAX_SAMPLE_VALUES = 2**22


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, zero-padding them to `dim`."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_rows(
    points: DataFrame, size: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash sample of up to `size` ids and vectors from a stored `id, vector` table."""
    size = max(min(size, MAX_SAMPLE_VALUES // dim), 1)
    sampled = points.filter(
        is_in_hash_sample("id", (2 * size + 64) / max(points.count(), 1))
    )
    rows = (
        sampled.select("id", "vector")
        .orderBy(F.xxhash64("id"), "id")
        .limit(size)
        .toArrow()
    )
    return rows["id"].to_numpy(), as_matrix(rows["vector"], dim)
