"""Reading vectors: which take part in a comparison, and their rows as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components; false for null."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(fine, F.lit(False))


def lengths(vectors: DataFrame, column: str) -> dict[int, int]:
    """How many vectors there are of each length."""
    rows = vectors.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n")).collect()
    return {r["length"]: r["n"] for r in rows}


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a batch by vector length, each with the vectors as a matrix of doubles."""
    size = pc.list_value_length(batch.column(column))
    for length in pc.unique(size).to_pylist():
        rows = batch.filter(pc.equal(size, length))
        flat = rows.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield rows, flat.reshape(rows.num_rows, length)
