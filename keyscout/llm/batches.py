"""Helpers for running NumPy and Arrow code over text in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

MAX_CHUNK_BYTES = 4 * 2**20


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def pieces(
    values: pa.Array | pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator:
    """Yield chunks whose total size is at most `limit` plus the size of one value. Values are never split.

    Unused Arrow memory is released after each chunk, since a reused worker would otherwise retain it.
    """
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [0, *(np.flatnonzero(np.diff(starts // limit)) + 1), len(values)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield values[start:end]
        pa.default_memory_pool().release_unused()


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    limit: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply an Arrow array-to-array function to a non-null string or binary column in chunks."""

    def apply_in_chunks(texts):
        return pa.concat_arrays(
            [
                func(chunk)
                for chunk in pieces(texts, pc.binary_length(texts).to_numpy(), limit)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and function that uses its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def expand_codes(
    codes: np.ndarray, offsets: np.ndarray, dictionary: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each code to its list in `dictionary`. Return the flattened values and the remapped `offsets`."""
    expanded = dictionary.take(codes)
    return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[offsets]
