"""Row and table builders for tracker test data. All people and issues are fictional."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dueline.sources import schemas

TABLE_SCHEMAS = {
    "issues": schemas.ISSUES,
    "issue_updates": schemas.ISSUE_UPDATES,
    "export_files": schemas.EXPORT_FILES,
    "holidays": schemas.HOLIDAYS,
    "holiday_feed": schemas.HOLIDAY_FEED,
    "work_calendars": schemas.WORK_CALENDARS,
    "sla_targets": schemas.SLA_TARGETS,
}


def _string_struct_list_type(*field_names: str) -> pa.DataType:
    return pa.list_(pa.struct(dict.fromkeys(field_names, pa.string())))


_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    schemas.ISSUE_LISTS["assignee"]: _string_struct_list_type("id", "name", "email"),
    schemas.ISSUE_LISTS["timestamps"]: _string_struct_list_type(
        "created_at", "resolved_at"
    ),
}


def make_arrow_table(
    schema: schemas.Schema, rows: list[dict] | list[tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all tracker tables to a directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(rows, *columns))


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def person(analyst: str | None, name: str | None = None) -> dict:
    return {"id": analyst, "name": name or analyst, "email": f"{analyst}@example.com"}


def pair(created_at: str | None, resolved_at: str | None = None) -> dict:
    return {"created_at": created_at, "resolved_at": resolved_at}


def record(issue_id: str | None, **overrides: object) -> dict:
    """Build an issue, by default a High bug closed by one analyst in two business hours."""
    return {
        "id": issue_id,
        "project": "HELP",
        "issue_type": "Bug",
        "status": "Done",
        "priority": "High",
        "summary": "the printer is on fire",
        "assignee": [person("ana")],
        "timestamps": [pair("2026-01-05T09:00:00Z", "2026-01-05T11:00:00Z")],
        **overrides,
    }


def number_records(*records: dict) -> list[dict]:
    return [
        {"record_no": record_no, **row}
        for record_no, row in enumerate(records, start=1)
    ]


def update(
    update_id: int,
    issue_id: str | None,
    updated_at: str,
    received: str | None = None,
    **overrides: object,
) -> dict:
    timestamps = {
        "updated_at": utc(updated_at),
        "received_at": utc(received or updated_at),
    }
    return {
        "update_id": update_id,
        "is_deleted": False,
        **timestamps,
        **record(issue_id, **overrides),
    }


def make_delivery(
    file_id: int, name: str, body: str | None, exported_at: str = "2026-02-01"
) -> dict:
    return {
        "file_id": file_id,
        "file_name": name,
        "exported_at": utc(exported_at),
        "body": body,
    }


def holiday(holiday_date: str, country: str = "BR", **overrides: object) -> dict:
    year = int(holiday_date[:4]) if holiday_date[:4].isdigit() else 2026
    return {
        "holiday_date": holiday_date,
        "country_code": country,
        "feed_year": year,
        **overrides,
    }


def make_holiday_fetch(
    fetch_id: int, payload: list | str | None, country: str = "BR", year: int = 2026
) -> dict:
    return {
        "fetch_id": fetch_id,
        "country_code": country,
        "feed_year": year,
        "fetched_at": utc("2026-01-01"),
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
    }
