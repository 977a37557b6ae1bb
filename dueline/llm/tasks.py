"""Helpers for sizing the input of Python tasks and compressing arrays for shuffles."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_BYTES_PER_TASK = 2**20
_BYTES_PER_SPLIT = 8 * 2**20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input by size, up to one partition per core. Return large ones as is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes > num_cores * _BYTES_PER_SPLIT:
        return df
    return df.repartition(
        max(1, min(num_cores, estimated_bytes // _MIN_BYTES_PER_TASK))
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``target_bytes`` of a text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = get_text_buffers(batch[column])
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // target_bytes), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def batch_items_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items until they total ``target_size``. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def get_text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the column's bytes and the offsets that delimit its values."""
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the sorted indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    for start, end in pairwise([*find_run_starts(keys[order]).tolist(), len(keys)]):
        yield int(keys[order[start]]), order[start:end]


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position in its group, given consecutive group lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_compressed_blocks(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct ``key``, with its values from each array as a compressed block.

    Keys must be non-negative. Shuffling these blocks moves far fewer bytes and rows than shuffling
    one row per element.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    # Downcast the keys because NumPy uses radix sort for narrow integer types.
    groups = list(
        group_indices_by_key(keys.astype(np.min_scalar_type(keys.max(initial=0))))
    )
    blocks = {
        name: pa.array(
            [compressor.compress(values[indices]) for _, indices in groups], pa.binary()
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"key": pa.array([key for key, _ in groups], pa.int64()), **blocks}
    )


def from_blocks(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decompress a column of blocks and concatenate the values into one array."""
    decompressor = zstandard.ZstdDecompressor()
    buffers = [decompressor.decompress(block) for block in blocks.to_pylist()]
    return np.frombuffer(b"".join(buffers), dtype)
