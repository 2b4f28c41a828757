"""Helpers for the shared embedding schema: an integer ``vec_id`` and an array ``embedding``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vec_id() -> Column:
    """Return the ``vec_id`` column cast to long."""
    return F.col("vec_id").cast("long").alias("vec_id")


def is_valid_vector() -> Column:
    """Return a predicate for rows with a non-null id and a non-zero vector of finite values."""
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return (
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def vector_type(df: DataFrame) -> str:
    """Return the SQL type used to store and shuffle vectors. They are upcast only for computation."""
    return df.schema["embedding"].dataType.simpleString()


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(lists), -1)
