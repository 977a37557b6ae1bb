"""A byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved with learned
filters and max-pooled. A hidden layer scores the chunk from the pooled features, and the mean over
all chunks is converted to a probability. No vocabulary is needed, so one network handles every
language.

The filters are too narrow to detect repeated words. To compensate, a byte is replaced by a repeat
marker (``_ECHO``) when it ends an 8-byte n-gram that occurred shortly before in the same chunk.

Null text is treated as empty. It yields a single chunk of padding and is scored like any other.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.llm.bounded import first_rows
from dueline.llm.tasks import (
    split_batches_by_size,
    positions_within_groups,
    sliding_uint64_view,
    get_text_buffers,
    select_texts,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 112

# The input symbols are the 256 byte values, plus padding and the repeat marker.
_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_LOOKBACK = 24
_EMBEDDING_SIZE = 8
_FILTER_WIDTH = 5
_FILTERS = 32
_HIDDEN_SIZE = 24

_TEXTS_PER_STEP = 32
_CHUNKS_PER_STEP = 5
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02

_TEXT_BYTES_PER_BATCH = 2**20
_CHUNKS_PER_BATCH = 1200
# The convolution activations for this many chunks fit in the CPU cache.
_CHUNKS_IN_CACHE = 24


class Network(NamedTuple):
    """The model parameters, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_chunks: int = 24,
    steps: int = 500,
    seed: int = 0,
) -> Network:
    """Train a network on a bounded sample of the labelled documents.

    If either class is missing from the sample, every text is scored with the smoothed prior of
    label 1, which is 0.5 when there are no labels.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored. If an id
            has several labels, the minimum is used.
        max_texts: Maximum number of labelled documents to train on, sampled by a hash of their id.
        max_chunks: Maximum number of training chunks per document, evenly spaced over its length.
        steps: Number of gradient steps.
        seed: Seed for sampling and weight initialization.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = first_rows(
        matched_labels, max_texts, F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            chunks, sampled = Chunks(batch["text"]), []
            for start, count in zip(chunks.firsts, chunks.counts, strict=True):
                offsets = np.linspace(0, count - 1, min(count, max_chunks)).astype(int)
                sampled.append(chunks.symbols(start + offsets).tobytes())
            yield batch.drop_columns("text").append_column(
                "chunks", pa.array(sampled, pa.binary())
            )

    labelled = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    chunked = labelled.selectExpr(
        "doc_id", "CAST(label AS int) AS label", "text"
    ).mapInArrow(sample_chunks, "doc_id long, label int, chunks binary")
    rows = sorted(
        chunked.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return _train(examples, np.array([row.label for row in rows]), steps, seed)


def score(network: Network, text: Column | str = "text") -> Column:
    """Return the predicted probability of label 1, computed over the full text."""

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
        )
        scores = [predict_probabilities(network, batch["text"]) for batch in batches]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return quality_score(F.coalesce(text, F.lit("")))


class Chunks:
    """The overlapping chunks of a text column, indexed consecutively across all texts.

    The last chunk of each text is aligned to the end of that text.

    Attributes:
        counts: The number of chunks in each text.
        firsts: The index of each text's first chunk.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_text_buffers(texts)
        lengths = np.diff(offsets)
        last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // CHUNK_STRIDE) + 1
        self.firsts = np.cumsum(self.counts) - self.counts
        text_indices = np.repeat(np.arange(len(lengths)), self.counts)
        local_starts = np.minimum(
            positions_within_groups(self.counts) * CHUNK_STRIDE,
            last_starts[text_indices],
        )
        self._starts = offsets[text_indices] + local_starts
        self._text_lengths = lengths[text_indices]
        self._windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def symbols(self, indices: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Encode the selected chunks as input symbols, one row per chunk."""
        chunks = self._windows[self._starts[indices]]
        hashes = sliding_uint64_view(np.pad(chunks.ravel(), (0, 7))) * np.uint64(
            0x9E3779B97F4A7C15
        )
        ngrams = (hashes >> 32).astype(np.uint32).reshape(chunks.shape)[:, :-7].T.copy()
        is_repeat = np.zeros(ngrams.shape, bool)
        for distance in range(1, _REPEAT_LOOKBACK + 1):
            is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
        chunks = chunks.astype(np.uint16)
        chunks[:, 7:][is_repeat.T] = _ECHO
        chunks[np.arange(CHUNK_BYTES) >= self._text_lengths[indices, None]] = _PADDING
        return chunks


def predict_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Predict the probability of label 1 for each text in a non-empty array."""
    chunks, logits = Chunks(texts), []
    for start in range(0, chunks.counts.sum(), _CHUNKS_PER_BATCH):
        symbols = chunks.symbols(slice(start, start + _CHUNKS_PER_BATCH))
        blocks = np.split(
            symbols, range(_CHUNKS_IN_CACHE, len(symbols), _CHUNKS_IN_CACHE)
        )
        pooled = np.concatenate(
            [_convolve(network, block).max(axis=0) for block in blocks]
        )
        logits.append(_apply_hidden_layer(network, pooled) @ network.output)
    means = (
        np.add.reduceat(np.concatenate(logits), chunks.firsts, dtype=float)
        / chunks.counts
    )
    return _sigmoid(means + network.output_bias)


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution activations, indexed by position, chunk and filter."""
    symbols = sliding_window_view(chunks.T, _FILTER_WIDTH, axis=0)
    patches = network.embedding.take(symbols, axis=0).reshape(-1, len(network.filters))
    return (patches @ network.filters).reshape(len(symbols), len(chunks), _FILTERS)


def _apply_hidden_layer(network: Network, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_gradient(
    network: Network, chunks: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean log loss. All texts must have the same number of chunks."""
    activations = _convolve(network, chunks)
    pooled = activations.max(axis=0)
    max_positions = activations.argmax(axis=0)
    hidden = _apply_hidden_layer(network, pooled)
    chunks_per_text = len(chunks) // len(labels)
    logits = (hidden @ network.output).reshape(-1, chunks_per_text).mean(
        axis=1
    ) + network.output_bias

    d_chunk_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(chunks)
    d_hidden = d_chunk_logits[:, None] * network.output * (1 - hidden**2)
    d_pooled = d_hidden @ network.hidden.T
    # Max pooling propagates the gradient only to the bytes in each filter's argmax window.
    windows = sliding_window_view(chunks, _FILTER_WIDTH, axis=1)
    symbols = windows[np.arange(len(chunks))[:, None], max_positions]
    patches = network.embedding.take(symbols, axis=0).reshape(len(chunks), _FILTERS, -1)
    d_patches = (d_pooled[:, :, None] * network.filters.T).reshape(-1, _EMBEDDING_SIZE)
    symbols = symbols.ravel().astype(np.intp)
    return Network(
        embedding=np.column_stack(
            [np.bincount(symbols, d, _SYMBOLS) for d in d_patches.T]
        ),
        filters=np.einsum("cfp,cf->pf", patches, d_pooled),
        hidden=pooled.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=hidden.T @ d_chunk_logits,
        output_bias=d_chunk_logits.sum(keepdims=True),
    )


def initialize_network(rng: np.random.Generator) -> Network:
    """Initialize random weights and a zero output layer, so that every text scores 0.5."""

    def sample_normal(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    patch_size = _FILTER_WIDTH * _EMBEDDING_SIZE
    return Network(
        embedding=sample_normal(_SYMBOLS, _EMBEDDING_SIZE, 0.3),
        filters=sample_normal(patch_size, _FILTERS, patch_size**-0.5),
        hidden=sample_normal(_FILTERS, _HIDDEN_SIZE, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN_SIZE, np.float32),
        output=np.zeros(_HIDDEN_SIZE, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _train(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train with Adam on class-balanced batches, then add the prior log odds to the output bias."""
    rng = np.random.default_rng(seed)
    network = initialize_network(rng)
    negatives = np.flatnonzero(labels == 0)
    positives = np.flatnonzero(labels == 1)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(negatives) and len(positives) else 0):
        batch = np.concatenate(
            [
                rng.choice(indices, _TEXTS_PER_STEP // 2)
                for indices in (negatives, positives)
            ]
        )
        chunks = np.concatenate(
            [rng.choice(examples[i], _CHUNKS_PER_STEP) for i in batch]
        )
        grads = compute_gradient(network, chunks, labels[batch].astype(np.float32))
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    network.output_bias[:] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return network
