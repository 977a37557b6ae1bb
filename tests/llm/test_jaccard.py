import random
from fractions import Fraction
from itertools import combinations

import pytest

from dueline.llm import queries
from dueline.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    documents,
    edited,
    random_text,
    read_table_rows,
    split_words,
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    count = max(len(words) - shingle_size + 1, min(len(words), 1))
    return frozenset(tuple(words[i : i + shingle_size]) for i in range(count))


def brute_force_links(
    shingle_sets: dict[int, frozenset], threshold: float
) -> dict[tuple, float]:
    min_similarity = Fraction(str(threshold))
    links = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if intersection_size and intersection_size >= min_similarity * union_size:
            links[left_id, right_id] = intersection_size / union_size
    return links


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in brute_force_links(shingle_sets, threshold):
        min_id, max_id = sorted(group_ids[doc_id] for doc_id in pair)
        if min_id != max_id:
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), group_ids[doc_id])
        for doc_id in shingle_sets
    )


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one ",
        "one two",
        "ONE\x0btwo",
        "É",
        "é",
        "one\xa0two",
    ]
    texts += [
        "a\0",
        "a",
        "abcdefgh" * 2,
        "abcdefgh" * 3,
        "x x x x x x",
        "x x x x x x x",
    ]
    for num_words, num_copies in [(150, 150), (40, 30), (400, 15)]:
        base_text = random_text(rng, num_words)
        texts += [edited(rng, base_text, rng.randint(1, 7)) for _ in range(num_copies)]
    revisions = [random_text(rng, 120)]
    for _ in range(30):
        revisions.append(edited(rng, revisions[-1], 2))
    texts += (
        revisions
        + revisions[:5]
        + [random_text(rng, rng.randint(1, 12), "a") for _ in range(60)]
    )
    return list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.6)])
def test_groups_and_links_match_brute_force(spark, words, threshold):
    rows = make_overlapping_corpus()
    join = JaccardJoin(documents(spark, rows), words, threshold, postings_per_task=5000)
    assert sorted(join.groups().collect()) == brute_force_groups(rows, words, threshold)

    shingle_sets = {
        doc_id: shingles(text, words) for doc_id, text in rows if split_words(text)
    }
    canonical_ids = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    assert dict(join.members().collect()) == {
        doc_id: canonical_ids[shingle_set]
        for doc_id, shingle_set in shingle_sets.items()
    }
    links = {
        (row.left_id, row.right_id): row.similarity for row in join.links().collect()
    }
    assert links == brute_force_links(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()},
        threshold,
    )


def make_near_duplicates_and_excerpts(num_copies: int) -> list[tuple]:
    """Build near-duplicates of two versions of a text, plus excerpts too short to match either."""
    rng = random.Random(8)
    words = random_text(rng, 150).split()
    versions = [" ".join(words[:125]) + " " + random_text(rng, 25), " ".join(words)]
    texts = [
        f"{text} copy{n} {random_text(rng, 17)}"
        for text in versions
        for n in range(num_copies)
    ]
    for version_words in map(str.split, versions):
        texts += [" ".join(version_words[start : start + 5]) for start in range(146)]
    return list(enumerate(texts))


def test_excerpts_do_not_cause_quadratic_candidate_pairs_in_large_groups(spark):
    class PairCountingJoin(JaccardJoin):
        pairs = 0

        def _similar(self, pairs):
            self.pairs += pairs.select("x.doc_id", "y.doc_id").distinct().count()
            return super()._similar(pairs)

    rows = make_near_duplicates_and_excerpts(400)
    join = PairCountingJoin(documents(spark, rows))
    assert sorted(join.groups().collect()) == brute_force_groups(rows, 5, 0.8)
    assert join.pairs < 30 * len(rows)


def test_candidate_pruning_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr("dueline.llm.jaccard._MAX_PARTIES", 2)
    rows = make_overlapping_corpus()
    groups_df = JaccardJoin(documents(spark, rows)).groups()
    assert sorted(groups_df.collect()) == brute_force_groups(rows, 5, 0.8)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    word_lists = [words[:10], words[:9], words[100:], words[100:189]]
    rows = list(enumerate(map(" ".join, word_lists)))
    groups_df = JaccardJoin(documents(spark, rows), words=1, threshold=0.9).groups()
    assert sorted(groups_df.collect()) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 100, 2),
        (3, 89, 3),
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 60_000)
    short_text = random_text(rng, 50)
    shared_prefix_text = long_text[:200_000] + random_text(rng, 25_000)
    rows = [
        (4, long_text),
        (3, edited(rng, long_text, 300)),
        (5, shared_prefix_text),
        (6, None),
        (7, None),
    ]
    rows += [(8, short_text), (8, short_text), (None, short_text), (None, short_text)]
    input_df = documents(spark, rows)
    deduped_df = JaccardJoin(input_df).one_per_group()
    assert deduped_df.dtypes == input_df.dtypes
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        3,
        5,
        6,
        7,
        8,
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words(spark, rows):
    groups_df = JaccardJoin(documents(spark, rows)).groups()
    assert sorted(groups_df.collect()) == brute_force_groups(rows, 5, 0.8)


def test_query_on_sample_documents(spark, small_dir):
    expected = brute_force_groups(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 3, 0.9
    )
    assert sorted(queries.near_copy_groups(spark, small_dir).collect()) == expected
