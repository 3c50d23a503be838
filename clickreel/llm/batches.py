"""Helpers for running vectorized code over size-bounded slices of Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

_ROWS_PER_BATCH = 1024


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is under ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], Sequence[Any]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func``, which returns one ``return_type`` value per text, to a text column.

    Each call receives about ``slice_bytes`` of complete texts, so task memory depends on that size
    and the longest text. Nulls become empty strings and invalid UTF-8 becomes replacement characters.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        batch = batch.fill_null(b"")
        results = [pa.array([], arrow_type)]
        for batch_slice in iter_bounded_slices(
            pc.binary_length(batch).to_numpy(), slice_bytes
        ):
            texts = [
                value.decode(errors="replace")
                for value in batch[batch_slice].to_pylist()
            ]
            results.append(pa.array(func(texts), arrow_type))
        return pa.concat_arrays(results)

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(process_batch, return_type)(column.cast("string").cast("binary"))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming input and output rows as dictionaries."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
