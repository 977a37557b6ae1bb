"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is ``min_length`` consecutive bytes of one text. It is a duplicate if the same bytes also
start earlier in the corpus: in a document with a smaller ID, or at a lower offset in the same one.

Sorting a suffix for every byte would shuffle a hundred times the corpus size. Instead, each window
selects a content-defined *anchor*: the position of its minimizer, the 16-byte substring with the
smallest hash. Identical windows therefore have their anchors at the same offset. Consecutive
windows usually share an anchor and form a *run*. Only the suffix at each run's anchor is sorted,
with the run's preceding bytes attached as context.

1. Splitters chosen from a sorted sample range-partition these suffixes by their leading bytes.
   A trailing salt lets the copies of a very common passage be split across buckets.
2. Each bucket sorts its suffixes with multikey quicksort, and does the same for the preceding
   bytes. Two windows are equal if their runs match far enough on both sides of the anchor.
3. A window whose suffix is a prefix of a splitter may have duplicates across the bucket boundary.
   Its first occurrence in each bucket is compared with those from the other buckets.

All comparisons use the raw bytes, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dueline.llm.multikey_sort import common_prefix_lengths, multikey_quicksort
from dueline.llm.tasks import (
    split_batches_by_size,
    sliding_uint64_view,
    from_blocks,
    batch_items_by_size,
    find_run_starts,
    splitmix64_mix,
    repartition_small_input,
    select_texts,
    to_compressed_blocks,
)
from dueline.operators.ordered import with_global_row_number
from dueline.workspace import store, store_and_measure

_ANCHOR_BYTES = 16
_MAX_WINDOW_BYTES = 4096
_SALT_BYTES = 8
# Anchors are computed on chunks of text whose positions fit in the low bits of a 32-bit hash.
_POSITION_BITS = 18
_WINDOWS_PER_SLICE = 2**16
_RUNS_PER_SHUFFLE_BATCH = 70_000
_RUNS_PER_SAMPLE = 512
_TEXT_BYTES_PER_BATCH = 2**21

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "undecided": pa.binary(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 100,
    runs_per_bucket: int = 100_000,
    max_buckets: int = 2**19,
) -> DataFrame:
    """Remove every byte covered by a duplicate window from the UTF-8 texts.

    Windows may overlap their earlier occurrence, never span documents, and are matched against the
    original input. Null text is treated as empty. Rows with the same ID count as one document:
    they are not duplicates of each other and get the same spans. A row with a null ID cannot be
    ordered and is kept unchanged.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        min_length: Window size, from 16 to 4,096 bytes.
        runs_per_bucket: Target number of suffixes sorted in each bucket.
        max_buckets: Limit on the number of splitters, which are broadcast to every task. Once it
            is reached, buckets grow larger instead.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the merged removed ``spans`` (byte
        offsets, end exclusive), the ``kept`` bytes, and those bytes decoded as ``text``, with
        partially removed characters replaced by U+FFFD.
    """
    if not _ANCHOR_BYTES <= min_length <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_length must be from {_ANCHOR_BYTES} to {_MAX_WINDOW_BYTES}"
        )
    corpus = select_texts(repartition_small_input(documents)).withColumn(
        "text", F.col("text").cast("binary")
    )
    docs_with_id = corpus.where("doc_id IS NOT NULL")
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    splitters = documents.sparkSession.sparkContext.broadcast(
        _sample_bucket_boundaries(
            docs_with_id, min_length, runs_per_bucket, shuffle_partitions, max_buckets
        )
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_runs(batches, min_length):
            bucket_ids = splitters.value.searchsorted(runs.sort_keys(), side="right")
            yield to_compressed_blocks(bucket_ids, **runs._asdict())

    def search_bucket(blocks: pa.Table) -> pa.Table:
        bucket_id = blocks["key"][0].as_py()
        boundaries = splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]
        return _find_duplicates_in_bucket(
            _Runs.from_blocks(blocks), boundaries, min_length
        )

    block_schema = ", ".join(
        ["key long", *(f"{name} binary" for name in _Runs._fields)]
    )
    blocks = docs_with_id.mapInArrow(partition_runs, block_schema).withColumn(
        "key", F.col("key").cast("int")
    )
    # Buckets are similar in size, so round-robin assignment balances them better than hashing.
    buckets = blocks.repartitionById(shuffle_partitions, "key").groupBy("key")
    matches = store(
        buckets.applyInArrow(search_bucket, from_arrow_schema(_MATCH_SCHEMA))
    )

    # Each bucket emits a given undecided window at most once, which bounds the partition size.
    occurrence_rank = F.rank().over(
        Window.partitionBy("undecided").orderBy("doc_id", "start")
    )
    cross_bucket_duplicates = (
        matches.where("undecided IS NOT NULL")
        .withColumn("place", occurrence_rank)
        .where("place > 1")
    )
    duplicates = matches.where("undecided IS NULL").unionByName(
        cross_bucket_duplicates.drop("place")
    )
    spans = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    cleaned = corpus.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_CLEANED_SCHEMA)
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


class _Runs(NamedTuple):
    """Runs of windows that share an anchor, stored as arrays with one element or row per run.

    Attributes:
        doc_id: ID of the document containing the run.
        anchor: Byte offset of the anchor in the document.
        before: Number of bytes from the start of the first window to the anchor.
        after: Number of bytes from the anchor to the end of the last window.
        echo: Number of windows directly after the run that only repeat it, as in periodic text.
        context: The run's bytes, zero-padded on both sides so the anchor starts the second half.
    """

    doc_id: np.ndarray
    anchor: np.ndarray
    before: np.ndarray
    after: np.ndarray
    echo: np.ndarray
    context: np.ndarray

    @classmethod
    def from_blocks(cls, blocks: pa.Table) -> "_Runs":
        dtypes = (np.int64, np.int32, np.int16, np.int16, np.int32, np.uint8)
        runs = cls(*map(from_blocks, blocks.select(cls._fields).columns, dtypes))
        return runs._replace(context=runs.context.reshape(len(runs.doc_id), -1))

    @property
    def suffix(self) -> np.ndarray:
        """The bytes starting at the anchor."""
        return self.context[:, self.context.shape[1] // 2 :]

    @property
    def lead_in(self) -> np.ndarray:
        """The bytes before the anchor, in reverse order."""
        return self.context[:, self.context.shape[1] // 2 - 1 :: -1]

    def take(self, rows: np.ndarray) -> "_Runs":
        return _Runs(*(values[rows] for values in self))

    def salts(self) -> np.ndarray:
        return splitmix64_mix(
            splitmix64_mix(self.doc_id.view(np.uint64)) + self.anchor.astype(np.uint64)
        )

    def sort_keys(self) -> np.ndarray:
        salted = np.hstack(
            [self.suffix, self.salts().view(np.uint8).reshape(-1, _SALT_BYTES)]
        )
        return salted.view(f"S{salted.shape[1]}").ravel()


def _half_width(window_size: int) -> int:
    return math.ceil(window_size / 8) * 8


def _iter_runs(batches: Iterable[pa.RecordBatch], window_size: int) -> Iterator[_Runs]:
    """Yield the runs of all texts in batches, slicing long texts so each window is in one slice."""
    slices = (
        (
            row["doc_id"],
            offset,
            row["text"][offset : offset + _WINDOWS_PER_SLICE + window_size - 1],
        )
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH)
        for row in batch.to_pylist()
        for offset in range(0, len(row["text"]) - window_size + 1, _WINDOWS_PER_SLICE)
    )
    chunks = batch_items_by_size(
        slices, lambda text_slice: len(text_slice[2]), 2 ** (_POSITION_BITS - 1)
    )
    chunk_runs = (_find_runs(chunk, window_size) for chunk in chunks)
    for shuffle_batch in batch_items_by_size(
        chunk_runs, lambda runs: len(runs.anchor), _RUNS_PER_SHUFFLE_BATCH
    ):
        yield _Runs(*map(np.concatenate, zip(*shuffle_batch, strict=True)))


def _find_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of each window's 16-byte minimizer, choosing the leftmost on ties."""
    words = sliding_uint64_view(data) * np.uint64(0x9E3779B97F4A7C15)
    hashes = ((words[:-8] * np.uint64(0xBF58476D1CE4E5B9) + words[8:]) >> 32).astype(
        np.uint32
    )
    position_mask = np.uint32(2**_POSITION_BITS - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint32)
    num_covered = 1
    num_candidates = window_size - _ANCHOR_BYTES + 1
    while step := min(num_covered, num_candidates - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    return (minimizers & position_mask).view(np.int32)


def _find_runs(slices: list[tuple[int, int, bytes]], window_size: int) -> _Runs:
    doc_ids, offsets, texts = zip(*slices, strict=True)
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    anchors = _find_anchors(data, window_size)
    anchors[bounds[1:-1, None] - np.arange(1, window_size)] = -1
    starts = find_run_starts(anchors)
    is_valid = anchors[starts] >= 0
    starts, counts = starts[is_valid], np.diff(starts, append=len(anchors))[is_valid]
    anchors = anchors[starts]
    slice_ids = bounds.searchsorted(starts, side="right") - 1
    before = anchors - starts
    after = starts + counts - 1 + window_size - anchors

    half_width = _half_width(window_size)
    context = sliding_window_view(np.pad(data, half_width), 2 * half_width)[anchors]
    byte_mask = np.repeat(np.uint8([255, 0]), half_width)
    context[:, :half_width] &= sliding_window_view(~byte_mask, half_width)[before]
    context[:, half_width:] &= sliding_window_view(byte_mask, half_width)[
        half_width - after
    ]

    candidates = np.flatnonzero(~np.diff([slice_ids, before, after]).any(axis=0))
    repeats = (
        candidates[(context[candidates] == context[candidates + 1]).all(axis=1)] + 1
    )
    keep_indices = np.delete(np.arange(len(starts)), repeats)
    return _Runs(
        doc_id=np.array(doc_ids, np.int64)[slice_ids[keep_indices]],
        anchor=(anchors + (offsets - bounds[:-1])[slice_ids])[keep_indices].astype(
            np.int32
        ),
        before=before[keep_indices].astype(np.int16),
        after=after[keep_indices].astype(np.int16),
        echo=(np.add.reduceat(counts, keep_indices) - counts[keep_indices]).astype(
            np.int32
        ),
        context=context[keep_indices],
    )


def _sample_bucket_boundaries(
    corpus: DataFrame,
    window_size: int,
    runs_per_bucket: int,
    min_buckets: int,
    max_buckets: int,
) -> np.ndarray:
    """Return up to ``max_buckets`` sorted splitters, evenly spaced over a sample of the runs."""

    def sample_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_runs(batches, window_size):
            sampled = runs.take(runs.salts() % sample_interval == 0)
            yield pa.record_batch(
                {"key": pa.array(sampled.sort_keys().tolist(), pa.binary())}
            )

    sample_interval = min(_RUNS_PER_SAMPLE, runs_per_bucket)
    sample, metrics = store_and_measure(
        corpus.mapInArrow(sample_sort_keys, "key binary"), rows=F.count("*")
    )
    step = min(runs_per_bucket // sample_interval, metrics["rows"] // min_buckets)
    step = max(step, metrics["rows"] // max_buckets + 1)
    boundary_rows = with_global_row_number(sample, ["key"], "place").where(
        F.col("place") % step == 0
    )
    keys = sorted(bytes(row.key) for row in boundary_rows.collect())
    # A splitter shorter than an anchor never separates identical windows. The full key is only
    # needed when a single prefix fills an entire bucket.
    prefixes = [key[: _ANCHOR_BYTES - 1] for key in keys]
    splitters = [
        key if prefix == previous else prefix
        for key, prefix, previous in zip(
            keys, prefixes, [None, *prefixes], strict=False
        )
    ]
    return np.array(splitters, f"S{_half_width(window_size) + _SALT_BYTES}")


class _Agreement(NamedTuple):
    """Longest common prefix (LCP) index over byte strings.

    Attributes:
        places: Position of each string in sorted order.
        shared: LCP length between the string at each sorted position and its predecessor.
    """

    places: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> "_Agreement":
        strings = np.ascontiguousarray(strings)
        order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
        sorted_strings = strings[order]
        lcp = np.zeros(len(strings) + 1, np.int16)
        lcp[1:-1] = common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1])
        return cls(np.argsort(order), lcp)

    def longest(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        return np.maximum(self.shared[self.places], self.shared[self.places + 1])

    def classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return group IDs that are equal exactly when rows share their first ``length`` bytes."""
        return np.cumsum(self.shared < length)[self.places[rows]]


def _find_duplicates_in_bucket(
    runs: _Runs, boundaries: np.ndarray, window_size: int
) -> pa.Table:
    """Return a bucket's duplicate spans and the windows that need a cross-bucket comparison."""
    boundary_lcp = np.zeros(len(runs.anchor), np.int64)
    for splitter in boundaries.view(np.uint8).reshape(-1, boundaries.itemsize):
        lcp = common_prefix_lengths(runs.suffix, splitter[:-_SALT_BYTES])
        boundary_lcp = np.maximum(boundary_lcp, lcp)
    right_lcp = _Agreement.of(runs.suffix)

    # Keep only runs whose anchor may recur, and sort them in corpus order.
    rows = np.flatnonzero(
        np.maximum(right_lcp.longest(), boundary_lcp) >= _ANCHOR_BYTES
    )
    rows = rows[np.lexsort((runs.anchor[rows], runs.doc_id[rows]))]
    candidates = runs.take(rows)
    boundary_lcp = boundary_lcp[rows]
    left_lcp = _Agreement.of(candidates.lead_in)
    max_right_lcp = right_lcp.longest()[rows]
    max_left_lcp = left_lcp.longest()

    span_tables = []
    half_width = _half_width(window_size)
    min_left_len = np.full(len(rows), window_size)
    max_left_len = np.full(len(rows), -1)
    for left_len in range(window_size - _ANCHOR_BYTES + 1):
        right_len = window_size - left_len
        may_match = (max_left_lcp >= left_len) & (max_right_lcp >= right_len) | (
            boundary_lcp >= right_len
        )
        indices = np.flatnonzero(
            may_match
            & (candidates.before >= left_len)
            & (candidates.after >= right_len)
        )
        group_keys = right_lcp.classes(
            right_len, rows[indices]
        ) << 32 | left_lcp.classes(left_len, indices)
        _, first, inverse = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        doc_id = candidates.doc_id[indices]
        start = candidates.anchor[indices] - left_len
        is_duplicate = (doc_id != doc_id[first][inverse]) | (
            start != start[first][inverse]
        )
        min_left_len[indices[is_duplicate]] = np.minimum(
            min_left_len[indices[is_duplicate]], left_len
        )
        max_left_len[indices[is_duplicate]] = left_len
        if len(undecided := first[boundary_lcp[indices[first]] >= right_len]):
            content = list(
                map(
                    bytes,
                    candidates.context[
                        indices[undecided],
                        half_width - left_len : half_width + right_len,
                    ],
                )
            )
            start = start[undecided]
            span_tables.append(
                _build_span_table(
                    doc_id[undecided], start, start + window_size, content
                )
            )

    # All windows in a run overlap, so its duplicate windows merge into a single span.
    has_duplicate = max_left_len >= 0
    anchor = candidates.anchor[has_duplicate]
    start = anchor - max_left_len[has_duplicate]
    end = anchor - min_left_len[has_duplicate] + window_size
    periodic_runs = runs.take(runs.echo > 0)
    run_end = periodic_runs.anchor + periodic_runs.after
    span_tables.append(_build_span_table(candidates.doc_id[has_duplicate], start, end))
    span_tables.append(
        _build_span_table(
            periodic_runs.doc_id,
            run_end - window_size + 1,
            run_end + periodic_runs.echo,
        )
    )
    return pa.concat_tables(span_tables).combine_chunks()


def _build_span_table(
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    undecided: list[bytes] | None = None,
) -> pa.Table:
    return pa.table(
        [doc_id, start, end, undecided or pa.nulls(len(doc_id))], schema=_MATCH_SCHEMA
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [_remove_spans_from_text(**row) for row in batch.to_pylist()],
            _CLEANED_SCHEMA,
        )


def _remove_spans_from_text(
    doc_id: int | None, text: bytes, spans: list[list[int]] | None
) -> dict:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or []):
        end = min(end, len(text))
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        elif start < end:
            merged.append((start, end))
    bounds = [0, *(offset for span in merged for offset in span), len(text)]
    cleaned = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return {"doc_id": doc_id, "n_bytes": len(text), "spans": merged, "kept": cleaned}
