"""Access to a directory of tracker tables, the input to every named query."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dueline.functions.business_clock import BusinessClock
from dueline.operators import scoring
from dueline.operators.calendars import load_clock
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.session import configure
from dueline.sources import exports, schemas
from dueline.sources.filesystem import exists
from dueline.sources.tables import empty_table, is_read_failure, read_parquet

log = logging.getLogger(__name__)


class Tracker:
    """The tables ``<data_dir>/<name>.parquet``, read with explicit schemas, and their main views.

    Tables are loaded lazily, so the directory only needs to contain those that are used.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, policy: SlaPolicy = STANDARD_POLICY
    ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.policy = policy

    @cached_property
    def issues(self) -> DataFrame:
        """A snapshot of the tracker: one row per exported record, with nested arrays."""
        return self._read("issues", schemas.ISSUES)

    @cached_property
    def issue_updates(self) -> DataFrame:
        """The change feed since the snapshot, with the full record after each change."""
        return self._read("issue_updates", schemas.ISSUE_UPDATES)

    @property
    def feed_path(self) -> str:
        """The path to the change feed files."""
        return self._path("issue_updates")

    @cached_property
    def export_files(self) -> DataFrame:
        """Raw JSON exports: one row per file delivery."""
        return self._read("export_files", schemas.EXPORT_FILES)

    @cached_property
    def holidays(self) -> DataFrame:
        """Stored holiday records. Empty, with a warning, if any part is missing or corrupt."""
        try:
            self._unchecked_holidays.write.format("noop").mode("overwrite").save()
        except Exception as error:
            if not is_read_failure(error):
                raise
            log.warning(
                "The holiday table at %s has an unreadable file", self._path("holidays")
            )
            return empty_table(self.spark, schemas.HOLIDAYS)
        return self._unchecked_holidays

    @cached_property
    def holiday_feed(self) -> DataFrame:
        """Holiday service responses: one row per fetch."""
        return self._read("holiday_feed", schemas.HOLIDAY_FEED)

    @cached_property
    def work_calendars(self) -> DataFrame:
        """Working-time settings for projects with a custom calendar."""
        return self._read("work_calendars", schemas.WORK_CALENDARS)

    @cached_property
    def sla_targets(self) -> DataFrame:
        """Per-project overrides of the standard SLA targets."""
        return self._read("sla_targets", schemas.SLA_TARGETS)

    @cached_property
    def clock(self) -> BusinessClock:
        """The business clock for the policy and the stored holidays."""
        return load_clock(self._unchecked_holidays, self.policy)

    @cached_property
    def silver(self) -> DataFrame:
        """Scored snapshot rows, including the source record's other columns and positions."""
        return scoring.silver_rows(self.issues, self.clock, self.policy)

    @cached_property
    def gold(self) -> DataFrame:
        """The Silver rows of issues that are not open."""
        return scoring.gold_rows(self.issues, self.clock, self.policy)

    @cached_property
    def current_exports(self) -> DataFrame:
        """Each export file's latest delivery."""
        return exports.current_deliveries(self.export_files)

    @cached_property
    def _unchecked_holidays(self) -> DataFrame:
        if not exists(self.spark, self._path("holidays")):
            log.warning("No holiday table at %s", self._path("holidays"))
            return empty_table(self.spark, schemas.HOLIDAYS)
        return self._read("holidays", schemas.HOLIDAYS)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return read_parquet(self.spark, self._path(name), schema)
