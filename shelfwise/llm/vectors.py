"""Vector columns as Spark keeps them: usable rows, shards and blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, width) of vectors with finite components, not all of them zero."""
    limit = float("inf")
    finite = lambda v: F.coalesce(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit), F.lit(False))
    return (vectors.where("vec_id is not null and embedding is not null")
            .where(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                    F.size("embedding").alias("width")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
