"""Helpers for applying Python functions to text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_MAX_ROWS_PER_CHUNK = 256
_ROW_OVERHEAD_BYTES = 64
_MAX_BYTES_PER_CHUNK = 2**17


def make_row_udf(
    func: Callable[..., Any], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a row-at-a-time Python function as an Arrow UDF.

    Python objects use far more memory than Arrow values, so rows are converted one small chunk at
    a time.
    """

    @arrow_udf(from_arrow_type(return_type))
    def on_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], return_type)]
        for start in range(0, len(columns[0]), _MAX_ROWS_PER_CHUNK):
            rows = zip(
                *(column.slice(start, _MAX_ROWS_PER_CHUNK) for column in columns)
            )
            results.append(
                pa.array([func(*(v.as_py() for v in row)) for row in rows], return_type)
            )
        _release_unused_memory()
        return pa.concat_arrays(results)

    return on_batch


def make_batch_udf(
    func: Callable[..., Any], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a vectorized function as an Arrow UDF whose first argument is a text column.

    `func` receives a list of non-null texts followed by the other columns as Arrow arrays, and
    returns one value per row. Chunks are large enough to amortize NumPy's per-call overhead and
    small enough to limit the size of its arrays.
    """

    @arrow_udf(from_arrow_type(return_type))
    def on_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [pa.array([], return_type)]
        for chunk in rebatch_by_bytes([batch], _MAX_BYTES_PER_CHUNK):
            texts, *other_columns = chunk.columns
            results.append(
                pa.array(func(texts.to_pylist(), *other_columns), return_type)
            )
        return pa.concat_arrays(results)

    return on_batch


def concat_texts(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Concatenate texts with a newline before and after each one.

    Returns the joined string, its code points, and the start offset of each text. The final offset
    is the total length.
    """
    joined = "\n".join(["", *texts, ""])
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return joined, np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the first row whose `text` brings it to `limit` bytes."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        while (last_row := np.searchsorted(cumulative_bytes, remaining_bytes)) < len(
            batch
        ):
            yield pa.concat_batches([*pending, batch[: last_row + 1]])
            pending, remaining_bytes = [], limit
            batch = batch[last_row + 1 :]
            cumulative_bytes = (
                cumulative_bytes[last_row + 1 :] - cumulative_bytes[last_row]
            )
        if len(batch):
            pending = [*pending, batch]
            remaining_bytes = remaining_bytes - cumulative_bytes[-1]
        _release_unused_memory()
    if pending:
        yield pa.concat_batches(pending)
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release freed memory that Arrow's allocator retains, since Spark keeps idle workers alive."""
    pa.default_memory_pool().release_unused()
