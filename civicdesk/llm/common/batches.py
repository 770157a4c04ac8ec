"""NumPy helpers for tasks that process Arrow batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def build_output_schema(df: DataFrame, column: str, extra_fields: str) -> str:
    """Build a DDL schema with the pass-through ``column`` of ``df``, then ``extra_fields``."""
    return f"{column} {df.schema[column].dataType.simpleString()}, {extra_fields}"


def flatten_bytes(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary ``texts``, prepending ``prefix`` to each. Return the bytes and offsets."""
    texts = texts.cast(pa.large_binary())
    if prefix:
        prefix_scalar = pa.scalar(prefix, texts.type)
        separator = pa.scalar(b"", texts.type)
        texts = pc.binary_join_element_wise(prefix_scalar, texts, separator)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of ``data`` with a ``dtype`` value starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-group ``counts`` into each item's group index and offset within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split consecutive items into slices that exceed ``target_size`` by at most the last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // target_size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_batches_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches so that each holds roughly ``target_bytes`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` without splitting groups. Yield (batch, group bounds)."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bounds = run_starts(*[buffer[key].to_numpy() for key in keys])
        if len(bounds) > 1:
            yield buffer[: bounds[-1]], bounds
            buffer = buffer[bounds[-1] :]
    if buffer is not None and len(buffer):
        yield buffer, np.array([0, len(buffer)])
