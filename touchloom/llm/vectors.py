"""Vector validation and matrix conversion helpers shared by the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.llm.arrays import from_list_array
from touchloom.llm.distribute import materialize_with_metrics


def clean_vectors(embeddings: DataFrame) -> DataFrame:
    """Validate and deduplicate embeddings to one ``(id, vector)`` row per non-null ``vec_id``.

    The vector is null if the ``embedding`` is null, empty or all zeros, or has a null or non-finite
    component. If an id has several valid vectors, the lexicographically greatest is kept.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vector = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), valid_vector.alias("vector")
    )
    return (
        vectors.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the materialized DataFrame, its non-null vector count and the maximum dimension."""
    max_dim = F.max(F.array_size("vector"))
    materialized, metrics = materialize_with_metrics(
        vectors, count=F.count("vector"), width=max_dim
    )
    return materialized, metrics["count"], metrics["width"] or 0


def to_matrix(column: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to ``dim``."""
    values, offsets = from_list_array(column)
    lengths = np.diff(offsets)
    if (lengths == dim).all():
        return values.astype(np.float64).reshape(len(column), dim)
    matrix = np.zeros((len(column), max(dim, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, so that products cannot overflow."""
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=-1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)
