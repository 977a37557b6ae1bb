"""I/O for Parquet tables and CSV reports. Each is a folder that is overwritten on every write."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dueline.sources.filesystem import is_committed
from dueline.sources.schemas import Schema, to_ddl

log = logging.getLogger(__name__)

# RFC 4180 quoting. Whitespace is not trimmed, null is an empty field and the empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingTableError(RuntimeError):
    """Raised when a required table does not exist or its write was never committed."""


@dataclass(frozen=True)
class TableShape:
    """The row count, column types and non-null counts of a written table."""

    row_count: int
    column_types: dict[str, str]
    non_null_counts: dict[str, int]

    def __str__(self) -> str:
        lines = [f"{self.row_count} rows, {len(self.column_types)} columns"]
        for name, data_type in self.column_types.items():
            lines.append(
                f"  {name:<20} {data_type:<10} {self.non_null_counts[name]} non-null"
            )
        return "\n".join(lines)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    null_columns = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns of a Parquet file or folder."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def is_read_failure(error: Exception) -> bool:
    """Return whether a Spark job failed because one of its input files could not be read."""
    return "[FAILED_READ_FILE" in str(error)


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an upstream job's table, raising :class:`MissingTableError` if it is not committed."""
    if not is_committed(spark, path):
        raise MissingTableError(
            f"No finished table at {path}; run the job that writes it first"
        )
    return read_parquet(spark, path, schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_validate(df: DataFrame, path: str) -> TableShape:
    """Write ``df`` as Parquet, collecting row and non-null counts during the write."""
    observation = Observation()
    count_exprs = (F.count(name).alias(name) for name in df.columns)
    df.observe(observation, F.count("*").alias("_rows"), *count_exprs).write.mode(
        "overwrite"
    ).parquet(path)
    non_null_counts = dict(observation.get)
    shape = TableShape(non_null_counts.pop("_rows"), dict(df.dtypes), non_null_counts)
    log.info("Wrote %s: %s", path, shape)
    return shape


def write_csv_report(report_df: DataFrame, path: str, sort_column: str) -> None:
    """Write an aggregated report as one CSV file, sorted by ``sort_column``, which is dropped.

    A single task writes the file, so the report should be materialized beforehand.
    """
    sorted_df = (
        report_df.coalesce(1).sortWithinPartitions(sort_column).drop(sort_column)
    )
    sorted_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    log.info("Wrote %s", path)
