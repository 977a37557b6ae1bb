"""Secret detection using fixed regex patterns and credential strength estimation.

The fixed patterns match assignments, access keys and long hexadecimal strings. In addition, every
value that appears in a credential context is scored by ``guess_cost``. The score separates real
secrets from ordinary words and placeholders in contexts too common to flag on syntax alone.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dueline.llm.guess_cost import (
    COMMON_PASSWORDS,
    MAX_WORD_LENGTH,
    MIN_WORD_LENGTH,
    find_min_cost_segments,
    iter_candidate_words,
)
from dueline.operators.ordered import with_global_row_number
from dueline.operators.rows import union_all
from dueline.workspace import store

# Maps each kind to (regex, minimum secret length). The capture group holds the secret.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CREDENTIAL = "credential"
KINDS = (*FIXED_PATTERNS, CREDENTIAL)

_SECRET_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|(?:\b|_)pass|pwd|secret|token|credentials?|(?:[_ -]|api)key)"
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
# Credential contexts: assignments, CLI options, URLs, HTTP headers and prose.
CONTEXT_PATTERNS = (
    rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_SECRET_VALUE_PATTERN}""",
    rf"--(?i:password|pass|secret|token|api-key)[ \t]+{_SECRET_VALUE_PATTERN}",
    r"://[^\s:/@]*:([^\s/@]+)@",
    r"(?i:authorization): *(?i:bearer|basic|token) +([A-Za-z0-9._~+/=-]+)",
    r"""(?i:pass(?:word|phrase|code) (?:is|was)):? +["']?([A-Za-z]*[0-9!#$%&*@_][^\s"'.,;]*)""",
)

_COMPILED_FIXED_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), n)
    for kind, (pattern, n) in FIXED_PATTERNS.items()
}
_COMPILED_CONTEXT_PATTERNS = [
    re.compile(pattern, re.ASCII) for pattern in CONTEXT_PATTERNS
]
_ANY_PATTERN = "|".join(
    [*(pattern for pattern, _ in FIXED_PATTERNS.values()), *CONTEXT_PATTERNS]
)
# Variables, template placeholders and function calls reference a secret without exposing it.
_VARIABLE_REFERENCE_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|\{\{.*|<.*>|%\w+%|[A-Za-z_.]+[(\[]\w*]?"
)
_MIN_VALUE_LENGTH = 6

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "guess_bits": pa.float64(),
            "patterns": pa.list_(pa.string()),
            "match_start": pa.int32(),
        }
    )
)
# Fixed-pattern matches, plus credential spans whose values have not been scored yet.
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "match_start": pa.int32(),
        }
    )
)
_WORDS_PER_BATCH = 2**16


def rank_words(documents: DataFrame) -> DataFrame:
    """Return each ``word`` a dictionary attack would try, with its 1-based ``rank``.

    Common passwords rank first, followed by all repeated corpus words in descending frequency.
    """
    passwords = list(dict.fromkeys(COMMON_PASSWORDS))
    words = F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")
    has_valid_length = F.length("word").between(MIN_WORD_LENGTH, MAX_WORD_LENGTH)
    counts = documents.select(words).where(has_valid_length).groupBy("word").count()
    repeated_words = store(
        counts.where((F.col("count") > 1) & ~F.col("word").isin(passwords))
    )
    ranked_words = with_global_row_number(
        repeated_words, [F.desc("count"), "word"], "place"
    )
    password_ranks = documents.sparkSession.range(
        1, len(passwords) + 1, numPartitions=1
    ).toDF("rank")
    return union_all(
        password_ranks.select(
            F.lit(passwords)[F.col("rank") - 1].alias("word"), "rank"
        ),
        ranked_words.select("word", (F.col("place") + len(passwords)).alias("rank")),
    )


def collect_word_ranks(documents: DataFrame) -> dict[str, int]:
    """Collect ``rank_words`` to the driver. For a large vocabulary, use ``with_findings``."""
    return dict(rank_words(documents).collect())


def with_findings(
    documents: DataFrame, *columns: str, min_bits: float = 20
) -> DataFrame:
    """Select ``columns`` and add a ``found`` column of findings (see ``detect_secrets``).

    Values are scored against the full ``rank_words`` vocabulary of the documents. It stays
    distributed, and a join gives each document only the ranks of words in its candidate values.
    """

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(list(_iter_candidates_per_text(texts)), _CANDIDATES_TYPE)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def score_batch(candidates: pa.Array, ranks: pa.Array) -> pa.Array:
        findings = [
            _score_candidates(
                map(dict.values, row_candidates.as_py()),
                dict(row_ranks.as_py() or ()),
                min_bits,
            )
            for row_candidates, row_ranks in zip(candidates, ranks, strict=True)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    # IDs may be null or duplicated, so add a surrogate key, materialized to be stable across reads.
    row_id = F.monotonically_increasing_id().alias("_row")
    scanned = store(
        documents.select(*columns, row_id, find_candidates("text").alias("_candidates"))
    )
    values = scanned.select(
        "_row", F.explode("_candidates.value").alias("value")
    ).dropna()
    words = values.mapInArrow(_extract_lookup_words, "_row long, word string")
    # Force a sort-merge join: Spark cannot estimate either side's size and must not broadcast one.
    ranked_words = words.join(rank_words(documents).hint("merge"), "word")
    rank_map = F.map_from_entries(F.collect_set(F.struct("word", "rank")))
    ranks_by_row = ranked_words.groupBy("_row").agg(rank_map.alias("_ranks"))
    findings = score_batch("_candidates", "_ranks").alias("found")
    return scanned.join(ranks_by_row, "_row", "left").select(*columns, findings)


def _extract_lookup_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    pairs = (
        (row["_row"], word)
        for row in rows
        for word in iter_candidate_words(row["value"])
    )
    for chunk in batched(pairs, _WORDS_PER_BATCH):
        row_ids, words = zip(*dict.fromkeys(chunk), strict=True)
        yield pa.record_batch(
            {"_row": pa.array(row_ids, pa.int64()), "word": pa.array(words)}
        )


def detect_secrets(
    word_ranks: Mapping[str, int], text: Column | str = "text", min_bits: float = 20
) -> Column:
    """Return an array of all secrets in the text, sorted by ``start`` and then by ``KINDS`` order.

    Each finding has a ``kind``, ``start`` and ``end`` (in code points, end exclusive). A
    ``credential`` is a value of six or more characters that needs at least ``2 ** min_bits``
    guesses. It also has ``guess_bits`` and the ``patterns`` of its minimum-cost segmentation.
    ``match_start`` is the offset of the key name for an ``assign``, and equals ``start`` for other
    kinds. Findings of different kinds may overlap. Null or empty text yields no findings.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        findings = [
            _score_candidates(candidates, word_ranks, min_bits)
            for candidates in _iter_candidates_per_text(texts)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    return find_secrets(text)


def scan_text(text: str, word_ranks: Mapping[str, int], min_bits: float) -> list[tuple]:
    """Scan a single text for secrets and return each finding as a tuple of its fields."""
    return _score_candidates(_candidates(text), word_ranks, min_bits)


def _iter_candidates_per_text(texts: pa.Array) -> Iterator[list[tuple]]:
    # Prefilter with one combined regex pass so that most texts skip the individual patterns.
    for i, has_match in enumerate(
        pc.match_substring_regex(texts, _ANY_PATTERN).to_pylist()
    ):
        yield _candidates(texts[i].as_py()) if has_match else []


def _candidates(text: str) -> list[tuple]:
    candidates = [
        (kind, *match.span(1), None, match.start())
        for kind, (pattern, min_length) in _COMPILED_FIXED_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    spans = _find_credential_spans(text)
    candidates += [
        (CREDENTIAL, start, end, text[start:end], start) for start, end in spans
    ]
    return sorted(
        candidates, key=lambda candidate: (candidate[1], KINDS.index(candidate[0]))
    )


def _score_candidates(
    candidates: Iterable, word_ranks: Mapping[str, int], min_bits: float
) -> list[tuple]:
    findings = []
    for kind, start, end, value, match_start in candidates:
        if kind != CREDENTIAL:
            findings.append((kind, start, end, None, None, match_start))
            continue
        segments = find_min_cost_segments(value, word_ranks)
        if (bits := sum(segment.bits for segment in segments)) >= min_bits:
            patterns = [segment.pattern for segment in segments]
            findings.append((kind, start, end, bits, patterns, match_start))
    return findings


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    matches = (
        match
        for pattern in _COMPILED_CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    )
    previous_end = 0
    for start, end in sorted(match.span(match.lastindex) for match in matches):
        is_candidate = (
            end - start >= _MIN_VALUE_LENGTH
            and not _VARIABLE_REFERENCE_PATTERN.fullmatch(text, start, end)
        )
        if is_candidate and start >= previous_end:
            previous_end = end
            yield start, end


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """Replace each finding in the text with ``mask``, merging overlapping findings."""

    def mask_finding(acc: Column, finding: Column) -> Column:
        gap = text.substr(acc["end"] + 1, finding["start"] - acc["end"])
        fragment = F.when(
            finding["start"] >= acc["end"], F.concat(gap, F.lit(mask))
        ).otherwise("")
        end = F.greatest(acc["end"], finding["end"])
        return F.struct(F.concat(acc["text"], fragment).alias("text"), end.alias("end"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], text.substr(acc["end"] + 1, F.length(text)))

    initial_value = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(findings, initial_value, mask_finding, append_remainder)
