"""Double-precision cosine similarity for embeddings, computed per pair in the JVM or in blocks with NumPy."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    exists,
    forall,
    greatest,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from patchmine.functions.binding import let
from patchmine.llm.words import find_run_starts


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def scale_by_max_abs(vector: Column | str) -> Column:
    """Divide a vector by its maximum absolute component to avoid overflow or underflow when squaring."""
    max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
    return let(
        max_abs, lambda scale: transform(vector, lambda value: try_divide(value, scale))
    )


def cosine(first: Column | str, second: Column | str) -> Column:
    """Return the cosine similarity of two vectors of the same dimension, or null if either is zero."""

    def dot(left: Column | str, right: Column | str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return try_divide(dot(first, second), sqrt(dot(first, first) * dot(second, second)))


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of the same dimension into a matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_batch_by_key(
    batch: pa.RecordBatch, key_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one slice per run of consecutive rows with the same value in the integer ``key_column``."""
    for start, end in pairwise(
        [*find_run_starts(batch[key_column].to_numpy()), len(batch)]
    ):
        yield batch.slice(start, end - start)
