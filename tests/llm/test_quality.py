import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dueline.llm import quality, queries
from tests.llm.corpus import documents, make_df, random_text, read_table_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_network = quality.initialize_network(rng)
    return quality.Network(
        *(weights + rng.normal(0, 0.1, weights.shape) for weights in initial_network)
    )


def test_overlapping_chunks_cover_every_byte():
    lengths = [0, 1, 127, 128, 129, 240, 241, 255]
    chunks = quality.Chunks(pa.array([b"skip", *map(bytes, map(range, lengths))])[1:])
    assert chunks.counts.tolist() == [1, 1, 1, 1, 2, 2, 3, 3]
    for length, symbols in zip(
        lengths, np.split(chunks.symbols(), chunks.firsts[1:]), strict=True
    ):
        assert set(symbols[symbols < 256].tolist()) == set(range(length))


def test_marks_only_bytes_that_end_a_repeated_ngram():
    (chunk,) = quality.Chunks(pa.array(["buy now buy now buy it"])).symbols()
    rendered = "".join("*" if symbol > 256 else chr(symbol) for symbol in chunk[:22])
    assert rendered == "buy now buy now*****it"


def test_gradient_matches_finite_differences(network):
    rng = random.Random(11)
    texts = pa.array([rng.randbytes(200) for _ in range(4)])
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - quality.predict_probabilities(network, texts))
        ).mean()

    gradients = quality.compute_gradient(
        network, quality.Chunks(texts).symbols(), labels
    )
    for weights, gradient in zip(network, gradients, strict=True):
        perturbation = np.random.default_rng(1).normal(0, 1e-8, weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_scores_use_full_text_and_are_independent_of_batch(network):
    long_text = random_text(random.Random(12), 100_000)
    scores = quality.predict_probabilities(
        network, pa.array([long_text + "a" * 50, "x", long_text + "#" * 50, ""])
    )
    assert scores[0] != scores[2]
    assert quality.predict_probabilities(network, pa.array(["", "x"])) == pytest.approx(
        scores[[3, 1]]
    )


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    result_rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(result_rows) == len(read_table_rows(medium_dir, "documents", "doc_id"))
    for row in result_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        held_out_rows = [
            row
            for row in result_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_edge_case_rows_and_labels(spark):
    rng = random.Random(13)
    # Deliberately corrupt documents with even IDs to create low-quality examples.
    rows = [
        (doc_id, random_text(rng, 60).replace(" ", " " if doc_id % 2 else "$$ "))
        for doc_id in range(40)
    ]
    rows += [rows[0], (None, rows[1][1]), (40, None), (41, "")]
    labels = [(doc_id, doc_id % 2) for doc_id in range(20)] * 2 + [
        (None, 1),
        (40, None),
        (41, 7),
        (99, 0),
    ]
    input_df = documents(spark, rows)
    network = quality.fit(input_df, make_df(spark, labels, LABELS_SCHEMA), steps=60)
    scores = [score for (score,) in input_df.select(quality.score(network)).collect()]
    assert [score > 0.5 for score in scores[:42]] == [False, True] * 21
    assert scores[42] == pytest.approx(scores[43])


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    input_df = documents(spark, [(1, "a"), (2, None)])
    score_col = quality.score(
        quality.fit(input_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert [
        value for (value,) in input_df.select(score_col).collect()
    ] == pytest.approx([expected] * 2)
    assert documents(spark, []).select(score_col).collect() == []
