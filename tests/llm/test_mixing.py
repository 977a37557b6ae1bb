import random
from collections import Counter

import pytest

from dueline.llm import queries
from dueline.llm.mixing import Mix, weight_round_robin, weight_by_name
from tests.llm.corpus import documents, read_table_rows, split_words


def allocate_budget(source_sizes: Counter, budget: float) -> dict[str | None, float]:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, unallocated = (
        dict.fromkeys(source_sizes, 0.0),
        budget * source_sizes.total(),
    )
    while unallocated > 1e-9 and weights:
        for source, weight in weights.items():
            targets[source] += unallocated * weight / sum(weights.values())
        unallocated = sum(
            max(0, targets[source] - 3 * source_sizes[source])
            for source in source_sizes
        )
        targets = {
            source: min(targets[source], 3 * source_sizes[source])
            for source in source_sizes
        }
        weights = {
            name: weight
            for name, weight in weights.items()
            if targets[name] < 3 * source_sizes[name]
        }
    return targets


def assert_meets_targets(
    result_rows: list, input_rows: list[tuple], budget: float
) -> None:
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = allocate_budget(source_sizes, budget)
    assert Counter((row.doc_id, row.size) for row in result_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    for row in result_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in source_sizes
    )


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(8)
    doc_counts = {
        "": 3,
        "B": 20_000,
        "a": 900,
        "b": 40,
        "～": 500,
        "😀": 2000,
        None: 700,
    }
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\xa0w\t" * rng.randrange(30), name)
        for doc_id, name in enumerate(sources)
    ]
    return [*rows, (-1, None, "silent"), (-2, "w " * 50_000, "a"), (None, "w", "a")]


def test_increasing_budgets_meet_targets_with_nested_samples(spark):
    rows = make_skewed_corpus()
    budgets = (0.0, 0.3, 1.0, 4.0)
    result_rows = (
        Mix(documents(spark, rows), weight_round_robin((5, 2, 1)), budgets)
        .copies()
        .collect()
    )
    previous_copies = Counter()
    for budget in budgets:
        budget_rows = [row for row in result_rows if row.budget == budget]
        assert_meets_targets(budget_rows, rows, budget)
        copies = Counter({row.doc_id: row.copies for row in budget_rows})
        assert previous_copies <= copies
        previous_copies = copies


@pytest.mark.usefixtures("as_if_large")
def test_query_on_sample_documents_is_independent_of_partitioning(spark, medium_dir):
    result_rows = queries.source_mix(spark, medium_dir).collect()
    assert_meets_targets(
        result_rows,
        read_table_rows(medium_dir, "documents", "doc_id", "text", "source"),
        1,
    )
    assert all(row.taken == row.copies * row.size for row in result_rows)

    repartitioned_df = queries.read(spark, medium_dir, "documents").repartition(7)
    mixed_rows = (
        Mix(repartitioned_df, weight_round_robin((5, 2, 1)))
        .apply(repartitioned_df)
        .collect()
    )
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {r.doc_id: r.copies for r in result_rows}
    )


def test_mixing_preserves_schema_and_values(spark):
    input_df = documents(
        spark, [(1, "x", "rare"), (1, "x", "rare"), (2, "x x x x", "unwanted")]
    )
    mixed_df = Mix(input_df, weight_by_name({"rare": 1})).apply(input_df)
    assert mixed_df.dtypes == input_df.dtypes
    assert mixed_df.collect() == input_df.take(1) * 6


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words(spark, rows):
    result_rows = (
        Mix(documents(spark, rows), weight_round_robin((5, 2, 1))).copies().collect()
    )
    assert [(row.target, row.copies) for row in result_rows] == [(0, 0)] * len(rows)
