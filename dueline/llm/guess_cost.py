"""Estimate guessing cost, based on Wheeler, "Low-Budget Password Strength Estimation" (2016).

An attacker tries words, dates, repeats and keyboard walks long before random strings. Each pattern
match has a cost in bits, and dynamic programming finds the minimum-cost segmentation of a value
into matches and brute-forced characters.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from typing import NamedTuple

# Common passwords and placeholder values, most likely first.
COMMON_PASSWORDS = """
    password qwerty admin welcome login letmein secret changeme default example test guest root
    master dragon monkey football baseball iloveyou sunshine princess shadow hunter summer winter
    spring autumn hello love pass user token key api your here none null true false redacted
    placeholder dummy sample required optional string value todo
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_LAYOUTS = [
    {
        key: (row, column)
        for rows in layers
        for row, keys in enumerate(rows)
        for column, key in enumerate(keys)
        if key != " "
    }
    for layers in [
        (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS),
        ([string.ascii_lowercase], [string.ascii_uppercase]),
    ]
]

# Normalize uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@31!05$7", string.ascii_lowercase + "aaeiiosst"
)
MIN_WORD_LENGTH, MAX_WORD_LENGTH = 3, 20
# Any non-ASCII character may be a letter, depending on the Unicode version.
_LETTERS_PATTERN = re.compile(r"[a-z\x80-\U0010ffff]+")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_MONTH_PATTERN = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
# Date formats, each with the number of plausible dates in its search space.
_DATE_PATTERNS = [
    (re.compile(f"(?=({_YEAR}))"), 150),
    (re.compile(f"(?=({_DAY_MONTH_PATTERN}[-./]?[0-9]{{2}}))"), 2 * 366 * 100),
    (re.compile(f"(?=({_DAY_MONTH_PATTERN}[-./]?{_YEAR}))"), 2 * 366 * 150),
    (re.compile(f"(?=({_YEAR}[-./]?{_DAY_MONTH_PATTERN}))"), 2 * 366 * 150),
]
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1++", re.DOTALL)
_ALPHABETS = [
    (re.compile(pattern), size)
    for pattern, size in [
        ("[a-z]", 26),
        ("[A-Z]", 26),
        ("[0-9]", 10),
        ("[^a-zA-Z0-9]", 33),
    ]
]
# Cost of guessing which pattern type comes next.
_BITS_PER_MATCH = 2
BRUTE_FORCE = "brute force"


class Segment(NamedTuple):
    """A span from ``start`` (inclusive) to ``end`` (exclusive), guessed as a single pattern."""

    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segments(value: str, word_ranks: Mapping[str, int]) -> list[Segment]:
    """Return the segments that cover ``value`` at the lowest total cost in bits."""
    matches_by_end = defaultdict(list)
    bits_per_char = brute_force_bits(value)
    for match in find_pattern_matches(value, word_ranks):
        matches_by_end[match.end].append(match)
    # Track each prefix's minimum cost and its final match, if it does not end in brute force.
    min_bits, last_match = [0.0], {}
    for end in range(1, len(value) + 1):
        min_bits.append(min_bits[-1] + bits_per_char)
        for match in matches_by_end.pop(end, ()):
            if min_bits[match.start] + match.bits < min_bits[end]:
                min_bits[end], last_match[end] = (
                    min_bits[match.start] + match.bits,
                    match,
                )

    segments, end = [], len(value)
    while end:
        start = next(i for i in range(end, -1, -1) if i in last_match or i == 0)
        brute_force_segment = Segment(
            BRUTE_FORCE, start, end, (end - start) * bits_per_char
        )
        segments.append(last_match.get(end, brute_force_segment))
        end = segments[-1].start
    return segments[::-1]


def guess_bits(value: str, word_ranks: Mapping[str, int]) -> float:
    """Return the base-2 logarithm of the number of guesses needed to find ``value``."""
    return sum(segment.bits for segment in find_min_cost_segments(value, word_ranks))


def find_pattern_matches(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Find all word, date, repeat and walk matches in ``value``."""
    matches_by_type = (
        _words(value, word_ranks),
        _match_dates(value),
        _match_repeats(value, word_ranks),
        _match_walks(value),
    )
    return (
        match._replace(bits=match.bits + _BITS_PER_MATCH)
        for match in chain(*matches_by_type)
    )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in ``value``."""
    return math.log2(
        sum(size for pattern, size in _ALPHABETS if pattern.search(value)) or 1
    )


def iter_candidate_words(value: str) -> Iterator[str]:
    """Yield all alphabetic words whose rank can affect the cost of ``value``, with duplicates."""
    for run in _LETTERS_PATTERN.findall(value.translate(_LEET_TRANSLATION)):
        yield from (run[start:end] for start, end in _iter_word_spans(len(run)))


def _iter_word_spans(length: int) -> Iterator[tuple[int, int]]:
    for start in range(length):
        for end in range(
            start + MIN_WORD_LENGTH, min(start + MAX_WORD_LENGTH, length) + 1
        ):
            yield start, end


def _words(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    normalized = value.translate(_LEET_TRANSLATION)
    for start, end in _iter_word_spans(len(value)):
        if rank := word_ranks.get(word := normalized[start:end]):
            original = value[start:end]
            variation_bits = (
                1 if original == word.upper() else sum(map(str.__ne__, original, word))
            )
            yield Segment("word", start, end, math.log2(rank) + variation_bits)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, count in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(
                "date", *match.span(1), math.log2(count) + 2 * (not match[1].isdigit())
            )


def _match_repeats(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        repeats = len(match[0]) // len(match[1])
        yield Segment(
            "repeat",
            *match.span(),
            guess_bits(match[1], word_ranks) + math.log2(repeats),
        )


def _match_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks and alphabet sequences, scored by starting key, length and turns."""
    for layout in _LAYOUTS:
        start, turns, direction = 0, 0, None
        for end, (prev_pos, curr_pos) in enumerate(pairwise(map(layout.get, value)), 2):
            step = (
                prev_pos
                and curr_pos
                and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
            )
            if step not in _ADJACENT_KEY_OFFSETS:
                start, turns, direction = end - 1, 0, None
                continue
            turns = turns + (step != direction)
            direction = step
            if end - start >= 3:
                bits = math.log2(len(layout) * (end - start)) + turns * math.log2(
                    len(_ADJACENT_KEY_OFFSETS)
                )
                yield Segment("walk", start, end, bits)
