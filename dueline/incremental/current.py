"""The current record of each issue, and incrementally maintained scored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.incremental.arrivals import SNAPSHOT_BATCH
from dueline.operators.rows import latest_per_key, union_all
from dueline.sources.batched import BatchedTable, KeyedTable, VersionedTable
from dueline.sources.schemas import SCORED_ISSUE, SCORED_RECORD, FULL_RECORD, Schema

# Updates are ordered by the first two columns. A snapshot record has only the third, so any update
# supersedes it, and among snapshot records the last one exported takes precedence.
RECORD_VERSION = {
    "updated_at": "timestamp",
    "update_id": "bigint",
    "record_no": "bigint",
}


def to_change_records(records: DataFrame) -> DataFrame:
    """Add any missing version and deletion columns to snapshot records or updates."""
    defaults = {
        name: F.lit(None).cast(data_type) for name, data_type in RECORD_VERSION.items()
    }
    defaults["is_deleted"] = F.lit(False)
    return records.withColumns(
        {name: value for name, value in defaults.items() if name not in records.columns}
    )


def union_changes(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Union snapshot records and updates, dropping rows with a null issue ID."""
    return union_all(to_change_records(issues), to_change_records(updates)).filter(
        "id IS NOT NULL"
    )


def latest(value: Column | str) -> Column:
    """Aggregate an issue's changes to the value in its latest one, which may be a deletion."""
    return F.max_by(value, F.struct(*RECORD_VERSION))


def get_latest_records(changes: DataFrame) -> DataFrame:
    """Return the latest record of each non-deleted issue, without using a stored table."""
    keyed_changes = to_change_records(changes).filter("id IS NOT NULL")
    return latest_per_key(keyed_changes, ["id"], [*RECORD_VERSION]).filter(
        "NOT is_deleted"
    )


class CurrentIssues:
    """The latest record of every issue, regardless of how updates are ordered or batched.

    Deletions are stored as tombstones, so that an older, late-arriving update cannot undo them.
    Records without an ID cannot be merged and are quarantined in ``without_id``.
    """

    def __init__(
        self, spark: SparkSession, root: str, record_schema: Schema = FULL_RECORD
    ):
        schema = {**record_schema, **RECORD_VERSION, "is_deleted": "boolean"}
        self.root = root
        self.without_id = BatchedTable(spark, f"{root}/without_id", schema)
        self.records = VersionedTable(
            spark, f"{root}/records", schema, ["id"], [*RECORD_VERSION]
        )
        self.tables = [self.without_id, self.records]

    def seed(self, issues: DataFrame) -> None:
        """Load the initial snapshot, unless it is already loaded."""
        self.apply(SNAPSHOT_BATCH, issues)

    def apply(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Merge a batch and return the changed records, including deletions."""
        changes = to_change_records(updates)
        self.without_id.append(batch_id, changes.filter("id IS NULL"))
        return self.records.merge(batch_id, changes.filter("id IS NOT NULL"))

    def read(self) -> DataFrame:
        """Return the current records."""
        return self.records.read().filter("NOT is_deleted").drop("is_deleted")


class ScoredIssues:
    """A Silver or Gold table that rescores only the issues changed by each batch.

    All rows of those issues are replaced in one write, so no issue ever shows a mix of old and new.
    """

    def __init__(
        self, spark: SparkSession, root: str, score: Callable[[DataFrame], DataFrame]
    ):
        self.root, self.score = root, score
        self.current = CurrentIssues(spark, root, SCORED_RECORD)
        self.rows = KeyedTable(spark, f"{root}/scored", SCORED_ISSUE, ["id"])
        self.tables = [*self.current.tables, self.rows]

    def seed(self, issues: DataFrame) -> None:
        """Load the initial snapshot, unless it is already loaded."""
        self.apply(SNAPSHOT_BATCH, issues)

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Merge a batch and rescore the changed issues."""
        if self.rows.has(batch_id):
            return
        changed = self.current.apply(batch_id, updates)
        scored = self.score(changed.filter("NOT is_deleted"))
        self.rows.replace(batch_id, scored, cleared=changed, is_clustered=True)

    def read(self) -> DataFrame:
        """Return the scored rows of the current records."""
        return self.rows.read()
