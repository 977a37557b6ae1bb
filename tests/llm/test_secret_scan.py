"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from functools import cache

import pytest

from dueline.llm import queries, secret_scan
from dueline.llm.guess_cost import (
    COMMON_PASSWORDS,
    Segment,
    brute_force_bits,
    find_min_cost_segments,
    guess_bits,
    find_pattern_matches,
)
from tests.llm.corpus import documents

PASSWORD_RANKS = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)}
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_fixed_pattern_spans(text: str) -> list[tuple]:
    candidates = [
        *(
            ("assign", 6, match, 2)
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        ),
        *(("access", 20, match, 0) for match in re.finditer("AKIA[A-Z0-9]+", text)),
        *(("hex", 24, match, 0) for match in re.finditer("[0-9a-f]+", text)),
    ]
    spans = [
        (kind, *match.span())
        for kind, min_length, match, group in candidates
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon17.03.1984", ["word", "date"]),
        ("Kx9Kx9Kx9Kx9", ["repeat"]),
        ("qwertyuiop2019", ["walk", "date"]),
        ("1qazxsw2", ["walk"]),
        ("lmnopqrs", ["walk"]),
        ("T7#kq0Zmonkey", ["brute force", "word"]),
        ("", []),
    ],
)
def test_segments_match_expected_patterns(value, patterns):
    segments = find_min_cost_segments(value, PASSWORD_RANKS)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_segmentation_has_minimum_cost():
    def exhaustive_min_bits(value: str) -> float:
        segments = [
            Segment("", i, i + 1, brute_force_bits(value)) for i in range(len(value))
        ]
        segments += find_pattern_matches(value, PASSWORD_RANKS)

        @cache
        def get_suffix_costs(start: int) -> set[float]:
            candidates = (segment for segment in segments if segment.start == start)
            return {
                candidate.bits + suffix_cost
                for candidate in candidates
                for suffix_cost in get_suffix_costs(candidate.end)
            } or {0}

        return min(get_suffix_costs(0))

    rng = random.Random(0)
    fragments = ["pass", "word", "1999", "01", "asdf", "g", "xx", "Z!", "love", "é"]
    for _ in range(200):
        value = "".join(rng.choices(fragments, k=4))
        assert guess_bits(value, PASSWORD_RANKS) == pytest.approx(
            exhaustive_min_bits(value)
        )


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ("DB_PASS=tr0ub4!x#Qz; next", ["tr0ub4!x#Qz"]),
        ('"passphrase": "glib Otter 9 fjord"', ["glib Otter 9 fjord"]),
        ("open db://ann:k8$Lw2pq@example.org/x", ["k8$Lw2pq"]),
        ("run --password Zq81-mmT0x now", ["Zq81-mmT0x"]),
        ("Authorization: Bearer mF9.x2Lq7Vb", ["mF9.x2Lq7Vb"]),
        ("My password is vK4tz!9w.", ["vK4tz!9w"]),
        ("The password is forgotten.", []),
        (
            "pwd: changeme, pwd=******** pwd: qwerty123 pwd = ${DB_PWD} pwd: <put it here>",
            [],
        ),
        ('secret = os.environ["NAME"]', []),
    ],
)
def test_detects_credentials_and_ignores_placeholders(text, secrets):
    findings = secret_scan.scan_text(text, PASSWORD_RANKS, min_bits=20)
    assert [
        text[start:end] for kind, start, end, *_ in findings if kind == "credential"
    ] == secrets


def test_query_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["MADEUP000", "0123456789ab", "x.y", "abcdef"]
    texts = [None, "", "token=token: abcdefg", "é " * 300_000 + "secret=" + "f0" * 2000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [*enumerate(texts), (2, texts[2])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_rows = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(result_rows) == len(rows)
    assert all(
        sum(row[count_col] for row in result_rows)
        for count_col in ("n_assign", "n_access", "n_hex")
    )
    for row in result_rows:
        spans = find_fixed_pattern_spans(texts[row.doc_id] or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )


def test_assignment_span_starts_at_key_and_detection_depends_on_value(spark, tmp_path):
    expected = {
        "😀 Token = 'aaaaaa'": "assign:2:17",
        "password = aaaaa": "",
        "0" * 23 + "apikey=" + "0" * 24: "hex:0:24,assign:23:54,hex:30:54",
        "secret=hqzvkwpxj": "assign:0:16,credential:7:16",
    }
    documents(spark, [*enumerate(expected)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans_df = queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    assert dict(spans_df.collect()) == dict(enumerate(expected.values()))


def test_corpus_words_are_not_flagged_as_secrets(spark):
    input_df = documents(
        spark, [(1, "pwd: Vergessen"), (None, "vergessen pwd: hqzvkwpxj"), (3, None)]
    )
    findings_col = secret_scan.detect_secrets(secret_scan.collect_word_ranks(input_df))
    redacted_df = input_df.select(
        "doc_id", secret_scan.redact(input_df.text, findings_col)
    )
    expected = {1: "pwd: Vergessen", None: "vergessen pwd: [secret]", 3: None}
    assert dict(redacted_df.collect()) == expected


def test_rarest_word_in_large_vocabulary_is_not_flagged_as_secret(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(40_000)]
    texts = [" ".join(words * 3), "vergessen pwd: vergessen", "pwd: hqzvkwpxj"]
    documents(spark, [*enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans")
    assert dict(spans_df.collect()) == {0: "", 1: "", 2: "credential:5:14"}


def test_scores_from_joined_ranks_match_full_vocabulary(spark):
    rng = random.Random(3)
    fragments = [
        "V3rg3ss3n",
        "größe",
        "OTTER",
        "fjord",
        "dragon",
        "1999",
        "x!",
        "😀",
        "zq",
    ]
    texts = ["pwd: " + "".join(rng.choices(fragments, k=4)) for _ in range(100)]
    texts += ["vergessen größe otter fjord dragon " * 2, texts[0], "", None]
    word_counts = Counter(
        re.findall(r"[^\W\d_]+", " ".join(filter(None, texts)).lower())
    )
    repeated_words = sorted(
        (-n, word) for word, n in word_counts.items() if n > 1 and 3 <= len(word) <= 20
    )
    vocabulary = dict.fromkeys(
        [*COMMON_PASSWORDS, *(word for _, word in repeated_words)]
    )
    ranks = {word: rank for rank, word in enumerate(vocabulary, 1)}
    input_df = documents(spark, [(None, text) for text in texts])
    result_rows = secret_scan.with_findings(input_df, "text", min_bits=0).collect()
    assert Counter(row.text for row in result_rows) == Counter(texts)
    for text, findings in result_rows:
        assert list(map(tuple, findings)) == secret_scan.scan_text(
            text or "", ranks, min_bits=0
        )


def test_overlapping_findings_are_redacted_once(spark):
    input_df = documents(
        spark, [(1, f'é token = "{"9f3a07c1e5" * 4}" and pwd=u7!Rk2zq.')]
    )
    redacted_df = input_df.select(
        secret_scan.redact(input_df.text, secret_scan.detect_secrets(PASSWORD_RANKS))
    )
    assert redacted_df.first()[0] == 'é token = "[secret]" and pwd=[secret].'


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        empty_df.select(
            secret_scan.detect_secrets(secret_scan.collect_word_ranks(empty_df))
        ).collect()
        == []
    )
    assert secret_scan.with_findings(empty_df, "doc_id").collect() == []
