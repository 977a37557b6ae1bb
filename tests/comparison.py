"""Compare Spark results with DuckDB reference results over the same Parquet files."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dueline.catalog import get_reference_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


@cache
def gold_rows(data_dir: str) -> list[dict]:
    """Compute the Gold rows, including their source record columns, without Spark."""
    return run_sql(get_reference_sql("gold_rows"), data_dir).to_pylist()


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual_table = _normalize_types(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_table = _normalize_types(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _normalize_types(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
