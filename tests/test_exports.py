"""Test raw export parsing. File bodies are synthetic, and many are intentionally corrupted."""

import json
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dueline.functions.json_values import parse_value
from dueline.session import temporary_settings
from dueline.sources import exports
from dueline.sources.schemas import EXPORT_FILES
from tests.builders import collect_multiset, make_delivery, make_df, collect_tuples


def deliveries(spark, *bodies):
    rows = [
        make_delivery(file_id, f"{file_id}.json", body)
        for file_id, body in enumerate(bodies)
    ]
    return make_df(spark, EXPORT_FILES, rows)


def flatten_records(spark, *records):
    return exports.with_flat_fields(
        exports.parse_raw_records(deliveries(spark, json.dumps(records)))
    )


def is_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


@pytest.fixture(params=["small bodies", "large bodies"])
def any_size(request, monkeypatch):
    if request.param == "large bodies":
        monkeypatch.setattr(exports, "LARGE_BODY_BYTES", 0)


def generate_corrupted_copies(valid_json, count=1500):
    rng = random.Random(3)
    for _ in range(count):
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", "NaN", "'", *'[]{},:" 1\\'])
        yield valid_json[:offset] + inserted + valid_json[offset + rng.randrange(3) :]


@pytest.mark.usefixtures("any_size")
def test_corrupted_body_yields_all_records_or_none(spark):
    def count_records(body):
        value = json.loads(body) if is_json(body) else []
        records = value.get("issues") if isinstance(value, dict) else value
        return len(records) if isinstance(records, list) else 0

    bodies = [
        *generate_corrupted_copies('[{"id": "a"}, null, [1], 2]'),
        *generate_corrupted_copies(
            '{"n": ["x", 1], "issues": [{"id": "a"}, 2], "m": 1}'
        ),
    ]
    parsed_df = exports.parse_deliveries(deliveries(spark, *bodies))
    actual = collect_tuples(parsed_df.select(F.size("records"), F.size("bad_lines")))
    assert actual == [(count_records(body), not is_json(body)) for body in bodies]


def test_parse_value_accepts_exactly_one_json_value(spark):
    texts = [
        '{"a":1} {"a":2}',
        '{"a":1},',
        "1,2",
        "1],[2",
        '{"a":1}]',
        "[1,]",
        "NaN",
        "{'a':1}",
    ]
    texts += [
        "",
        " ",
        "null",
        "01",
        '"${name}',
        '{"a":1,"a":2}',
        '"tab\there"',
        "1 // note",
    ]
    texts += generate_corrupted_copies('{"a": [1, {"b": null}, "x]"], "c": -2.5e3}')
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    actual = collect_tuples(df.select("text", parse_value(F.col("text")).isNotNull()))
    assert dict(actual) == {text: is_json(text) for text in texts}


@pytest.mark.usefixtures("any_size")
def test_parse_deliveries_returns_layout_records_and_bad_lines(spark):
    expected = {
        None: ("empty", 0, []),
        " \t\r\n": ("empty", 0, []),
        '\n [{"id": 1}, null, 3]\n': ("array", 3, []),
        '{"issues": [{}, {}]}': ("envelope", 2, []),
        '{"\\u0069ssues": [{}]}': ("envelope", 1, []),
        '{"Issues": [{}]}': ("envelope", 0, []),
        '{"issues": {"id": 1}}': ("envelope", 0, []),
        '{"id": "a lone record"}\n': ("envelope", 0, []),
        "null": ("lines", 1, []),
        '{"id": 1}\r\n\r\n \t\n[2]\r': ("lines", 2, []),
        '{"id": 1}\n\n  {"id": 2},\r\n{"id":': (
            "lines",
            0,
            [(3, '  {"id": 2},'), (4, '{"id":')],
        ),
        "1\n\r\r\n2": ("lines", 0, [(2, "\r")]),
    }
    parsed_df = exports.parse_deliveries(deliveries(spark, *expected))
    actual = collect_tuples(parsed_df.select("layout", F.size("records"), "bad_lines"))
    assert dict(zip(expected, actual, strict=True)) == expected


def test_records_with_type_mismatches_keep_valid_fields(spark):
    mistyped = {
        "id": 7,
        "ID": "x",
        "status": {"b": [1, True]},
        "timestamps": '[{"created_at": "x"}]',
    }
    mistyped["assignee"] = ["junk", {"id": 8, "name": "Ana", "active": True}, None]
    records_df = exports.parse_raw_records(
        deliveries(spark, json.dumps([mistyped, "withheld"]))
    )
    assert collect_tuples(
        exports.with_issue_fields(records_df), "id", "status", "assignee", "timestamps"
    ) == [
        ("7", '{"b":[1,true]}', [None, ("8", "Ana", None), None], None),
        (None, None, None, None),
    ]


def test_numbers_are_normalized_to_canonical_strings(spark):
    cases = {
        **dict.fromkeys(["100", "100.0", "1e2", "1.00E+2"], "100"),
        **dict.fromkeys(["0.0000001", "1e-7"], "0.0000001"),
        **{
            "-2.5e10": "-25000000000",
            "10.05": "10.05",
            "1e400": "1e999",
            "-1e400": "-1e999",
        },
        **{'"1.0E7"': "1.0E7", '"Infinity"': "Infinity", "null": None},
        '[1e2, {"1.0": "2.0", "x": 3e7}, true]': '[100,{"1.0":"2.0","x":30000000},true]',
    }
    lines = (f'{{"id": {text}, "assignee": [{{"id": {text}}}]}}' for text in cases)
    records_df = exports.with_issue_fields(
        exports.parse_raw_records(deliveries(spark, "\n".join(lines)))
    )
    assert collect_tuples(records_df, "id", "assignee.id") == [
        (text, [text]) for text in cases.values()
    ]


def leaves(value, keys=()):
    """Recursively flatten a JSON value into its expected long-format rows."""
    if isinstance(value, dict):
        return [
            row for key, child in value.items() for row in leaves(child, (*keys, key))
        ]
    path = ".".join(keys)
    match value:
        case None:
            return [(path, "null", None, None, None)]
        case bool():
            return [(path, "boolean", json.dumps(value), None, None)]
        case str():
            return [(path, "string", value, None, None)]
        case list():
            return [(path, "list", None, None, len(value))]
        case _:
            return [(path, "number", None, float(value), None)]


def summarize_parsed_records(parsed_df):
    basename_expr = "substring_index(file_name, '/', -1)"
    columns = [basename_expr, "bad_line_count", "record_pos", "to_json(record)"]
    return collect_multiset(
        parsed_df.filter("record_pos > 0 OR bad_line_count > 0").selectExpr(*columns)
    )


def test_numbers_are_normalized_across_string_fields(spark):
    cases = {
        "1e2": "100",
        "[1e-7]": "[0.0000001]",
        "-1e400": "-1e999",
        '"v1.0"': "v1.0",
    }
    templates = [f'"{name}": %s' for name in ("id", "issue_type", "status", "priority")]
    templates += [
        f'"assignee": [null, {{"{name}": %s}}]' for name in ("id", "name", "email")
    ]
    body = "\n".join(
        f"{{{template % value}}}" for template in templates for value in cases
    )
    typed_df = exports.with_issue_fields(
        exports.parse_raw_records(deliveries(spark, body))
    )
    string_columns = (
        "id, issue_type, status, priority, assignee.id, assignee.name, assignee.email"
    )
    expected = {(text,): len(templates) for text in cases.values()}
    assert (
        collect_multiset(typed_df.selectExpr(f"concat_ws('', {string_columns})"))
        == expected
    )


def make_adversarial_records(rng):
    """Build records with JSON delimiters inside strings, including some longer than one chunk."""

    def random_text():
        return "".join(
            rng.choices(['"', "\\", "\\\\", "},{", "]", ",", "[", "é€", "\n"], k=9)
        )

    records = [
        {"id": random_text(), "issues": [{random_text(): [1, 2]}] * (n % 7)}
        for n in range(40)
    ]
    return [*records, None, 7, random_text(), [[], {}], "\\" * 200, *records[:5]]


def test_json_lines_record_positions_are_preserved_across_splits(spark, tmp_path):
    lines = [json.dumps({"id": i}) + "\r\n \t" * (i % 3) for i in range(1, 2001)]
    (tmp_path / "large.json").write_text("\n".join(lines), newline="")
    (tmp_path / "small.json").write_text('{"id": 1}\nnull\n')
    (tmp_path / "broken.json").write_text("\n".join(["{", *lines, '{"id": 1},']))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        records_df = exports.with_issue_fields(
            exports.read_line_files(spark, str(tmp_path))
        )

    basename = F.substring_index("file_name", "/", -1)
    assert collect_multiset(
        records_df.select(basename, "bad_line_count", "record_pos", "id")
    ) == Counter(
        [("large.json", 0, i, str(i)) for i in range(1, 2001)]
        + [
            ("small.json", 0, 1, "1"),
            ("small.json", 0, 2, None),
            ("broken.json", 2, None, None),
        ]
    )
