"""Pack documents into training sequences of roughly equal compute cost.

With cross-document attention masked, a piece of ``n`` tokens costs ``n + attention_cost * n**2``,
so full sequences can still differ widely in cost and leave devices waiting on stragglers. Each
task buffers a pool of documents, allocates the minimum number of sequences for their tokens, and
greedily assigns the documents, longest first, to the lowest-cost sequence with enough capacity.

No shuffle is needed, and a task holds one pool in memory at a time regardless of key skew. Which
documents share a sequence therefore depends on the input partitioning.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from dueline.llm.tasks import (
    split_batches_by_size,
    batch_items_by_size,
    repartition_small_input,
    select_texts,
)
from dueline.llm.tokens import BYTES_PER_ID, make_encoder, id_bytes

# A transformer layer of width d spends 24 n d^2 FLOPs on weights and 4 n^2 d on attention.
ATTENTION_COST_AT_WIDTH_2048 = 1 / (6 * 2048)

_PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "cost": pa.float64(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
    }
)
_SEQUENCES_PER_TASK = 2**32
_TEXT_BYTES_PER_BATCH = 2**21


class Piece(NamedTuple):
    """A span of ``length`` tokens from ``start`` in the document at pool index ``document``."""

    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    attention_cost: float = ATTENTION_COST_AT_WIDTH_2048,
    sequences_per_pool: int = 1024,
) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to every document, so null or empty text yields just that token. Each
    row is a separate document, even if its ``doc_id`` is duplicated or null. Every token belongs
    to exactly one piece, and the unused capacity per pool is less than one sequence.

    Returns:
        One row per sequence: a unique ``sequence_id``, its token ``ids`` as little-endian unsigned
        32-bit integers, its ``cost``, and its ``pieces`` in order. Each piece has the ``doc_id``
        and ``doc_tokens`` of its document, its ``start`` in the document, its ``length`` and its
        ``offset`` in the sequence.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Tokenizer.from_file(tokenizer_file))

    def compute_cost(length: int) -> float:
        return length + attention_cost * length**2

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder(broadcast_tokenizer.value)
        end_bytes = id_bytes([end_id])
        tokenized = (
            (doc_id, ids + end_bytes)
            for batch in map(
                pa.RecordBatch.to_pydict,
                split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH),
            )
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"]), strict=True)
        )
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        pool_bytes = sequences_per_pool * capacity * BYTES_PER_ID
        for pool in batch_items_by_size(
            tokenized, lambda document: len(document[1]), pool_bytes
        ):
            lengths = [len(ids) // BYTES_PER_ID for _, ids in pool]
            rows = [
                _build_sequence_row(sequence_id, pieces, pool, compute_cost)
                for sequence_id, pieces in enumerate(
                    balance_sequences(lengths, capacity, compute_cost), next_id
                )
            ]
            next_id += len(rows)
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    binary_texts = select_texts(repartition_small_input(documents)).withColumn(
        "text", F.col("text").cast("binary")
    )
    return binary_texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``ids`` sliced to that piece."""
    first_byte = (F.col("offset") * BYTES_PER_ID + 1).cast("int")
    token_ids = F.col("ids").substr(
        first_byte, (F.col("length") * BYTES_PER_ID).cast("int")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", token_ids
    )


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> list[list[Piece]]:
    """Assign documents, longest first, to the lowest-cost sequence with enough free capacity.

    Uses the minimum number of sequences. A document that fits in none of them is split to fill the
    sequence with the most free capacity, and its remainder is requeued.
    """
    sequences: list[list[Piece]] = [[] for _ in range(-(-sum(lengths) // capacity))]
    queue = [
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths) if length
    ]
    heapq.heapify(queue)
    # Lengths are non-increasing, so a sequence that fits one document also fits any later one.
    candidates: list[tuple[float, int, int]] = []
    by_free_space = [(-capacity, 0.0, seq_index) for seq_index in range(len(sequences))]
    while queue:
        neg_length, doc_index, start = heapq.heappop(queue)
        length = -neg_length
        while by_free_space and (-by_free_space[0][0] >= length or not candidates):
            neg_free_space, cost, seq_index = heapq.heappop(by_free_space)
            heapq.heappush(candidates, (cost, seq_index, -neg_free_space))
        cost, seq_index, free_space = heapq.heappop(candidates)
        packed = min(length, free_space)
        sequences[seq_index].append(Piece(doc_index, start, packed))
        if packed < length:
            heapq.heappush(queue, (packed - length, doc_index, start + packed))
        if packed < free_space:
            heapq.heappush(
                by_free_space, (packed - free_space, cost + cost_fn(packed), seq_index)
            )
    return sequences


def _build_sequence_row(
    sequence_id: int,
    pieces: list[Piece],
    pool: list[tuple],
    cost_fn: Callable[[int], float],
) -> dict:
    id_slices, piece_rows, offset = [], [], 0
    for doc_index, start, length in pieces:
        doc_id, ids = pool[doc_index]
        id_slices.append(ids[start * BYTES_PER_ID : (start + length) * BYTES_PER_ID])
        piece_rows.append((doc_id, len(ids) // BYTES_PER_ID, start, length, offset))
        offset += length
    cost = sum(cost_fn(piece.length) for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(id_slices),
        "cost": cost,
        "pieces": piece_rows,
    }
