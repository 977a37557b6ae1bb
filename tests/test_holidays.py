"""Test the holiday calendar. Holidays and API responses are synthetic, and some are malformed."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dueline.operators.calendars import UnreadableCalendarError, load_clock
from dueline.sources.schemas import HOLIDAY_FEED, HOLIDAYS
from dueline.tracker import Tracker
from tests.builders import make_arrow_table, make_df, holiday


def make_holiday_payload(*days):
    return [
        {"date": day, "localName": "São João", "counties": ["BR-PE"]} for day in days
    ]


def feed(spark, *fetches):
    return make_df(spark, HOLIDAY_FEED, list(fetches))


def test_invalid_date_discards_holidays_for_its_country_only(spark, caplog):
    rows = [holiday("2026-1-1"), holiday("2026-01-01"), holiday("2026-02-31", "XC")]
    assert load_clock(make_df(spark, HOLIDAYS, rows)).holidays == {date(2026, 1, 1)}

    invalid_df = make_df(spark, HOLIDAYS, [*rows, holiday("soon")])
    assert load_clock(invalid_df).holidays == set()
    assert "unreadable date" in caplog.text
    with pytest.raises(UnreadableCalendarError):
        load_clock(invalid_df, strict=True)


def test_non_parquet_holiday_table_is_treated_as_empty(spark, tmp_path):
    (tmp_path / "holidays.parquet").write_text("this is not a Parquet file")
    assert Tracker(spark, str(tmp_path)).clock.holidays == set()


def test_one_corrupt_file_discards_all_holidays_and_logs_warning(
    spark, tmp_path, caplog
):
    table_dir = tmp_path / "holidays.parquet"
    table_dir.mkdir()
    pq.write_table(
        make_arrow_table(HOLIDAYS, [holiday("2026-01-01")]), table_dir / "sound.parquet"
    )
    (table_dir / "damaged.parquet").write_text("this is not a Parquet file")
    tracker = Tracker(spark, str(tmp_path))
    assert (tracker.clock.holidays, tracker.holidays.count()) == (set(), 0)
    assert caplog.text.count("unreadable file") == 2
