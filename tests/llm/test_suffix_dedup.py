import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dueline.llm import queries
from dueline.llm.multikey_sort import multikey_quicksort
from dueline.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import documents, edited, random_text, read_table_rows


def brute_force_dedup(rows: list[tuple], window: int) -> dict[int, tuple[list, bytes]]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduped_bytes
    return result


def run_suffix_dedup(spark, rows, **options) -> dict[int, tuple[list, bytes]]:
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), **options
    ).collect()
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    }


def make_overlapping_corpus(window: int) -> list[tuple]:
    rng = random.Random(window)
    base_text = random_text(rng, 200)
    shared_line = random_text(rng, 50, "abc")[: window - 3]
    texts = [
        None,
        "",
        "short",
        base_text,
        base_text,
        "a" * 700,
        "ab" * 400,
        "\0" * 300,
        "x" + "\0" * 150,
    ]
    texts += [
        base_text[:window],
        base_text[5 : 4 + window],
        "né " * 200 + base_text[:300] + "né " * 90,
    ]
    texts += [edited(rng, base_text, rng.randint(1, 12)) for _ in range(25)]
    texts += [
        random_text(rng, 9, "ab") + shared_line + random_text(rng, 9, "ab")
        for _ in range(150)
    ]
    texts += [random_text(rng, 100, "a") for _ in range(10)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 2**64 - 1]), min_size=3, max_size=3))
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 3)
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(rows)))
    assert keys[order].tolist() == sorted(rows)


@pytest.mark.parametrize(
    ("window", "runs_per_bucket"), [(100, 100_000), (100, 20), (24, 60), (16, 500)]
)
def test_matches_brute_force_regardless_of_bucket_boundaries(
    spark, window, runs_per_bucket
):
    rows = make_overlapping_corpus(window)
    actual = run_suffix_dedup(
        spark, rows, min_length=window, runs_per_bucket=runs_per_bucket
    )
    assert actual == brute_force_dedup(rows, window)


def test_deduplicates_very_long_texts_without_truncation(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 70_000)
    rows = [
        (1, long_text + long_text[1000:1200]),
        (2, long_text[60_000:140_000] + "!" + long_text[-150:]),
    ]
    rows.append((3, "z" * 300_000))
    assert run_suffix_dedup(spark, rows) == brute_force_dedup(rows, 100)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(2), 100, "abcdef")[:300]
    rows = [(1, text[:150]), (2, text[150:]), (3, text[100:200])]
    assert [spans for spans, _ in run_suffix_dedup(spark, rows).values()] == [
        [],
        [],
        [],
    ]


def test_preserves_duplicate_rows_and_null_ids(spark):
    text = random_text(random.Random(3), 60)
    rows = [(1, text), (1, text), (None, text), (2, text), (2, text)]
    result_rows = (
        remove_duplicate_substrings(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.text) for row in result_rows] == [
        (None, text),
        *rows[:2],
        (2, ""),
        (2, ""),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_windows(spark, rows):
    assert run_suffix_dedup(spark, rows) == brute_force_dedup(rows, 100)


def test_query_on_sample_documents(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (spans, deduped_bytes) in brute_force_dedup(rows, 100).items()
    ]
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == expected
