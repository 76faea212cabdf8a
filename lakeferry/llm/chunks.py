"""Running NumPy code over a table in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.schemas import as_schema

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Working memory that a row takes however short its text is, in bytes of text.
_ROW_OVERHEAD_BYTES = 512


def map_partitions(
    df: DataFrame,
    process: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns | list[dict]]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields plain columns or lists of rows."""
    schema = as_schema(schema).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in process(batches):
            if isinstance(result, list):
                yield pa.RecordBatch.from_pylist(result, arrow_schema)
            else:
                yield pa.RecordBatch.from_pydict(result, arrow_schema)

    run.__name__ = process.__name__
    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame,
    process: Callable[[pa.RecordBatch], Columns | list[dict]],
    schema: StructType | str,
    chunk_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply a function to runs of whole rows with about ``chunk_bytes`` of binary ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns | list[dict]]:
        for batch in batches:
            for rows in iter_chunk_slices(
                batch["text"], chunk_bytes, _ROW_OVERHEAD_BYTES
            ):
                yield process(batch[rows])

    run.__name__ = process.__name__
    return map_partitions(df, run, schema)


def iter_chunk_slices(
    strings: pa.Array, chunk_bytes: int, row_bytes: int = 1
) -> Iterator[slice]:
    """Divide strings into runs that exceed ``chunk_bytes`` by one string at most."""
    _, offsets = unpack_strings(strings)
    chunk = (offsets[:-1] + row_bytes * np.arange(len(strings))) // chunk_bytes
    firsts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*firsts, len(strings)]))


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, uncopied, and the offsets at which they meet."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `unpack`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
