"""Embedding vectors as columns and as matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size

_VALUES_PER_BATCH = 1 << 16


def is_finite(vector: Column) -> Column:
    """True if the vector has components and all of them are finite numbers; never null."""
    finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return ((size(vector) > 0) & finite).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more vectors of one length, as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """The inner product of ``left[rows[i]]`` and ``right[columns[i]]``, in bounded memory."""
    products = np.empty(len(rows))
    step = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(rows), step):
        pairs = slice(start, start + step)
        products[pairs] = np.einsum(
            "ij,ij->i", left[rows[pairs]], right[columns[pairs]]
        )
    return products
