"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.session import with_session_conf


def with_arrow_batch_limit(df: DataFrame, batch_bytes: int = 2 << 20) -> DataFrame:
    """Rebind a DataFrame to a cloned session that limits Arrow batches to ``batch_bytes``.

    Spark's default is 32 times larger, and several copies of each batch are held off-heap.
    """
    return with_session_conf(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    )


def slices_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices of about ``limit``, exceeding it by at most one item."""
    sizes = np.asarray(sizes, np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slices_by_bytes(texts: pa.Array, limit: int) -> list[slice]:
    """Split an array of non-null strings into consecutive slices of about ``limit`` bytes."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), limit)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy the given byte ranges into an Arrow binary array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def unflatten_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array from flat values and list lengths; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the n + 1 offsets that delimit runs of equal, non-null keys in a non-empty batch."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        key_changed = pc.not_equal(batch[key][1:], batch[key][:-1])
        is_boundary[1:-1] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_boundary)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_boundaries(batch, keys)[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
