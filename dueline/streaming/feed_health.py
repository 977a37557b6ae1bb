"""Hourly change feed health metrics: volume, lateness and records that are invalid for Silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, parse_timestamp
from dueline.operators.unnest import TIME_COLUMNS
from dueline.sources.batched import KeyedTable, VersionedTable
from dueline.streaming.job import StreamJob

LATE_AFTER_MICROS = MICROS_PER_HOUR
HOURLY_TOTALS_SCHEMA = {
    "window_start": "timestamp",
    "update_count": "bigint",
    "late_count": "bigint",
    "max_lag_seconds": "double",
    "no_id_count": "bigint",
    "bad_time_count": "bigint",
}


class FeedHealth(StreamJob):
    """Totals per hourly window of ``updated_at``, deduplicated by ``update_id``.

    Duplicates can arrive arbitrarily late, so all update IDs are retained in a state table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.updates = VersionedTable(
            spark,
            f"{root}/updates",
            {"update_id": "bigint", **HOURLY_TOTALS_SCHEMA},
            ["update_id"],
            ["update_id"],
        )
        self.hours = KeyedTable(
            spark, f"{root}/hours", HOURLY_TOTALS_SCHEMA, ["window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lag_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
        has_invalid_time = F.coalesce(
            F.exists("timestamps", _has_invalid_timestamp), F.lit(False)
        )
        return stream.select(
            "update_id",
            F.date_trunc("hour", "updated_at").alias("window_start"),
            F.lit(1).cast("long").alias("update_count"),
            (lag_micros > LATE_AFTER_MICROS).cast("long").alias("late_count"),
            (lag_micros / MICROS_PER_SECOND).alias("max_lag_seconds"),
            F.isnull("id").cast("long").alias("no_id_count"),
            has_invalid_time.cast("long").alias("bad_time_count"),
        )

    def apply(self, batch_id: int, batch: DataFrame) -> None:
        new_rows = self.updates.merge(batch_id, batch).select(*HOURLY_TOTALS_SCHEMA)
        existing = self.hours.lookup(
            new_rows.select("window_start").distinct(), before=batch_id
        )
        aggs = (
            (F.sum if name.endswith("_count") else F.max)(name).alias(name)
            for name in list(HOURLY_TOTALS_SCHEMA)[1:]
        )
        self.hours.replace(
            batch_id, new_rows.union(existing).groupBy("window_start").agg(*aggs)
        )

    def read(self) -> DataFrame:
        return self.hours.read()


def _has_invalid_timestamp(pair: Column) -> Column:
    invalid_created, invalid_resolved = (
        pair[name].isNotNull() & parse_timestamp(pair[name]).isNull()
        for name in TIME_COLUMNS
    )
    return invalid_created | invalid_resolved
