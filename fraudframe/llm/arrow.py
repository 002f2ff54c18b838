"""Running numpy code over text columns inside Spark tasks, in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``, so that long texts do
    not pile up in Python's memory; a longer single row stays whole."""
    for batch in batches:
        step = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``function`` on every batch of ``df``; None gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = function(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column with one numpy array per row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))
