"""Helpers shared by the operators: intermediate tables and byte-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from arkivist.config import new_work_folder

SLICE_BYTES = 4 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table under the session's shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark plan later joins with
    the table's real size.
    """
    spark, path = df.sparkSession, new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text each.

    A row longer than the limit forms a slice of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
