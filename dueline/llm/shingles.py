"""Per-document shingles (word n-grams), encoded as global ranks in ascending frequency order.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle size yields a single shingle containing all of them. Shingles are identified by a 64-bit
hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dueline.llm.bounded import first_rows
from dueline.llm.tasks import (
    split_batches_by_size,
    positions_within_groups,
    sliding_uint64_view,
    from_blocks,
    group_indices_by_key,
    batch_items_by_size,
    splitmix64_mix,
    get_text_buffers,
    to_compressed_blocks,
)

SIGNATURE_WORDS = 4

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "ranks": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
    }
)
_BLOCK_SCHEMA = "key long, doc_id binary, shingle binary"
_TEXT_BYTES_PER_BATCH = 2**18
_POSTINGS_PER_SHUFFLE_BATCH = 2**20
# The high bits of a rank hold the shingle's frequency tier, and the low bits hold its ID.
_FREQUENCY_TIER_SHIFT = 56
_HOT_FREQUENCY_TIER = 127
_DOCUMENTS_PER_SAMPLE = 64
_MAX_HOT_SHINGLES = 2**20


def build_ranked_sets(
    corpus: DataFrame,
    shingle_size: int,
    min_shared_ratio: float,
    postings_per_task: int,
) -> DataFrame:
    """Return one row per ``doc_id`` with at least one word, including its shingle set ``size``.

    ``ranks`` lists the shingles shared with other documents, in ascending order. It is null if
    they make up less than ``min_shared_ratio`` of the set. ``signature`` has 256 bits, each the
    parity of the number of ranks that hash to it. Identical sets have the same ``digest``.
    """
    # A word plus its separator averages about six bytes.
    estimated_postings = (corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6
    shuffle_partitions = int(
        corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        shuffle_partitions, math.ceil(estimated_postings / postings_per_task)
    )
    hot_shingles = corpus.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(corpus, shingle_size, postings_per_task // 512)
    )

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_items_by_size(
            _generate_postings(batches, shingle_size), len, _POSTINGS_PER_SHUFFLE_BATCH
        ):
            doc_ids, hashes = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Hot shingles need no counting, so partition them by document to avoid skew.
            is_hot = pc.is_in(hashes, hot_shingles.value).to_numpy(zero_copy_only=False)
            keys = (
                splitmix64_mix(np.where(is_hot, doc_ids, hashes).view(np.uint64))
                % num_buckets
            )
            yield to_compressed_blocks(keys, doc_id=doc_ids, shingle=hashes)

    def rank_shingles(blocks: pa.Table) -> pa.Table:
        doc_ids, hashes = (
            from_blocks(blocks[name], np.int64) for name in ("doc_id", "shingle")
        )
        unique_hashes, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        shingle_ids = np.cumsum(counts > 1) * num_buckets + blocks["key"][0].as_py()
        tiers = (2 * np.log2(counts)).astype(np.int64)
        ranks = np.where(counts > 1, tiers << _FREQUENCY_TIER_SHIFT | shingle_ids, 0)
        hot_indices = (
            pc.index_in(unique_hashes, hot_shingles.value)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        ranks = np.where(
            hot_indices >= 0,
            _HOT_FREQUENCY_TIER << _FREQUENCY_TIER_SHIFT | hot_indices,
            ranks,
        )
        keys = splitmix64_mix(doc_ids.view(np.uint64)) % num_buckets
        return pa.table(
            to_compressed_blocks(keys, doc_id=doc_ids, shingle=ranks[inverse])
        )

    def build_document_sets(blocks: pa.Table) -> pa.Table:
        doc_ids, ranks = (
            from_blocks(blocks[name], np.int64) for name in ("doc_id", "shingle")
        )
        rows = [
            _build_set_row(doc_id, ranks[indices], min_shared_ratio)
            for doc_id, indices in group_indices_by_key(doc_ids)
        ]
        return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)

    ranked = (
        corpus.mapInArrow(bucket_by_shingle, _BLOCK_SCHEMA)
        .groupBy("key")
        .applyInArrow(rank_shingles, _BLOCK_SCHEMA)
    )
    return ranked.groupBy("key").applyInArrow(
        build_document_sets, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


def _find_hot_shingles(
    corpus: DataFrame, shingle_size: int, min_documents: int
) -> pa.Array:
    """Return up to about a million shingles frequent enough to cause skew, least frequent first.

    Frequencies are estimated from a sample. This is sufficient because they only affect how
    postings are partitioned and how the highest ranks are ordered, and any ordering produces the
    same document links.
    """
    sample = corpus.where(F.xxhash64("doc_id") % _DOCUMENTS_PER_SAMPLE == 0)
    postings = sample.mapInArrow(
        lambda batches: _generate_postings(batches, shingle_size),
        "doc_id long, shingle long",
    )
    counts = postings.groupBy("shingle").count()
    frequent = counts.where(
        F.col("count") > max(1, min_documents // _DOCUMENTS_PER_SAMPLE)
    )
    hot_shingles = first_rows(
        frequent, _MAX_HOT_SHINGLES, -F.col("count"), "shingle"
    ).toArrow()
    return hot_shingles.sort_by("count")["shingle"].combine_chunks()


def _generate_postings(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (``doc_id``, ``shingle`` hash) postings, deduplicated within each text."""
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        word_hashes, word_counts = _hash_words(pc.ascii_lower(batch["text"]))
        # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
        starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
        padded = np.zeros(len(word_hashes) + shingle_size * len(batch), np.uint64)
        padded[
            np.repeat(starts, word_counts) + positions_within_groups(word_counts)
        ] = word_hashes
        rolling_hashes = padded.copy()
        for shift in range(1, shingle_size):
            rolling_hashes[:-shift] = (
                rolling_hashes[:-shift] * np.uint64(0x9E3779B97F4A7C15) + padded[shift:]
            )

        counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
        doc_hashes = [
            np.sort(rolling_hashes[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]
        hashes = np.concatenate(doc_hashes).view(np.int64)
        rows = np.repeat(np.arange(len(batch)), counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        doc_ids = batch["doc_id"].to_numpy()[rows[is_first]]
        yield pa.record_batch({"doc_id": doc_ids, "shingle": hashes[is_first]})


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and the word count of each text."""
    data, offsets = get_text_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * positions_within_groups(
        chunk_counts
    )
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = sliding_uint64_view(np.pad(data, (0, 8)))[chunk_starts] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    chunk_hashes = splitmix64_mix(chunks + remaining * np.uint64(0x9E3779B97F4A7C15))
    return np.add.reduceat(
        chunk_hashes, np.cumsum(chunk_counts) - chunk_counts
    ), np.diff(starts.searchsorted(offsets))


def _build_set_row(doc_id: int, ranks: np.ndarray, min_shared_ratio: float) -> dict:
    shared = np.unique_counts(ranks[ranks != 0]).values
    size = len(shared) + np.count_nonzero(ranks == 0)
    # A set with a shingle unique to its document cannot equal any other set.
    digest = (
        xxhash.xxh3_128_digest(shared)
        if len(shared) == size
        else np.int64(doc_id).tobytes()
    )
    row = {"doc_id": doc_id, "size": size, "digest": digest}
    if len(shared) >= max(1, math.floor(min_shared_ratio * size)):
        bit_indices = (
            splitmix64_mix(shared.view(np.uint64)) % (64 * SIGNATURE_WORDS)
        ).astype(np.intp)
        parities = np.bincount(bit_indices, minlength=64 * SIGNATURE_WORDS) & 1
        row |= {"ranks": shared, "signature": np.packbits(parities).view(np.int64)}
    return row
