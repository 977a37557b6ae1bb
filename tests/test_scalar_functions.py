import random
from datetime import date, datetime
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from dueline.functions.arithmetic import fraction_sort_key, mean_hours, round2
from dueline.functions.dates import parse_date, parse_timestamp
from tests.builders import make_df, collect_tuples

FRACTION_SCHEMA = {"top": "bigint", "bottom": "bigint"}


def parse_texts(spark, parser, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(collect_tuples(df.select("text", parser(F.col("text")))))


def test_parse_timestamp_normalizes_to_utc(spark):
    expected = {
        "2026-01-05": datetime(2026, 1, 5),
        "2026-01-05 10:00:00": datetime(2026, 1, 5, 10),
        "2026-01-05T10:00:00Z": datetime(2026, 1, 5, 10),
        "2026-01-05T22:00:00-03:00": datetime(2026, 1, 6, 1),
        "2026-01-05T10:00:00.25+0530": datetime(2026, 1, 5, 4, 30, 0, 250000),
        "2024-02-29T10:00:00.000001Z": datetime(2024, 2, 29, 10, 0, 0, 1),
        "2026-01-05T10:00:00+19:00": datetime(2026, 1, 4, 15),
        "2026-01-05 10:00:00.5-2359": datetime(2026, 1, 6, 9, 59, 0, 500000),
        "2026-01-05T10:00:00-18:01": datetime(2026, 1, 6, 4, 1),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31T23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    assert parse_texts(spark, parse_timestamp, expected) == expected


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        *(None, "", "now", "epoch", "10:00:00", "2026", "2026-01", "31/12/2025 10:00"),
        *(
            "2026-1-5",
            "2026-02-29",
            "2026-13-01",
            "1677-12-31",
            "2262-01-01",
            "２０２６-01-05",
        ),
        *(
            " 2026-01-05",
            "2026-01-05 ",
            "2026-01-05\n",
            "2026-01-05Z",
            "2026-01-05T10:00",
        ),
        *("2026-01-05T24:00:00", "2026-01-05T10:00:60", "2026-01-05T10:00:00.1234567"),
        *(
            "2026-01-05T10:00:00+03",
            "2026-01-05T10:00:00+03:60",
            "2026-01-05T10:00:00 UTC",
        ),
        *(
            "2026-01-05T10:00:00+24:00",
            "2026-02-30T10:00:00+19:00",
            "2026-01-05T10:00:00+19:60",
        ),
    ]
    assert parse_texts(spark, parse_timestamp, invalid_inputs) == dict.fromkeys(
        invalid_inputs
    )


def test_parse_date_accepts_unpadded_dates_and_rejects_invalid_input(spark):
    invalid_inputs = [
        "2026-02-31",
        "26-3-9",
        "2026-03",
        "2026-03-09 ",
        "2026-03-09T00",
        "0000-01-01",
    ]
    expected = dict.fromkeys(["2026-03-09", "2026-3-9"], date(2026, 3, 9))
    expected |= dict.fromkeys(invalid_inputs)
    assert parse_texts(spark, parse_date, expected) == expected


def test_round2_matches_numpy(spark):
    rounded_df = spark.range(0, 50_000, numPartitions=1).select(
        round2(F.col("id") / 100 / 8)
    )
    assert [value for (value,) in rounded_df.collect()] == list(
        (np.arange(50_000) / 100 / 8).round(2)
    )


def test_mean_rounds_half_to_even_at_any_magnitude(spark):
    cases = [(total, count) for total in range(40) for count in range(1, 9)]
    cases += [(4001 * 10**15 + offset, 2 * 10**15) for offset in (-1, 0, 1)]
    means_df = make_df(spark, FRACTION_SCHEMA, cases).select(
        mean_hours(F.col("top"), F.col("bottom"))
    )
    assert collect_tuples(means_df) == [
        (round(Fraction(*case)) / 100,) for case in cases
    ]


def test_fraction_sort_key_preserves_order_beyond_double_precision(spark):
    rng = random.Random(1)
    cases = [
        (7 * 10**17 + rng.randrange(9), 3 * 10**17 + rng.randrange(9))
        for _ in range(40)
    ]
    cases += [(0, 5), (1, 3), (2, 6), (7, 3), (9, 1)]
    keys = collect_tuples(
        make_df(spark, FRACTION_SCHEMA, cases).select(
            fraction_sort_key(F.col("top"), F.col("bottom"))
        )
    )
    exact = [Fraction(*case) for case in cases]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(exact).index(f) for f in exact
    ]
