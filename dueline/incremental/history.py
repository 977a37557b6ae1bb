"""An SCD Type 2 history table of each issue's status, priority and lead assignee."""

from pyspark.sql import DataFrame, SparkSession

from dueline.operators import timeline
from dueline.sources.batched import BatchedTable, KeyedTable

_TRACKED_COLUMNS = {
    "status": "string",
    "priority": "string",
    "lead_assignee_id": "string",
    "is_deleted": "boolean",
}
_UPDATE_SCHEMA = {
    "id": "string",
    "updated_at": "timestamp",
    "update_id": "bigint",
    **_TRACKED_COLUMNS,
}
VERSION_SCHEMA = {
    "id": "string",
    "version_no": "int",
    **_TRACKED_COLUMNS,
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}


class IssueHistory:
    """Issue versions with validity intervals that account for late-arriving updates.

    A late update can turn a no-op update into the start of a version. The tracked values of all
    updates are therefore retained, and the issues in a batch are rebuilt from them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.updates = BatchedTable(spark, f"{root}/updates", _UPDATE_SCHEMA, ["id"])
        self.versions = KeyedTable(spark, f"{root}/versions", VERSION_SCHEMA, ["id"])
        self.tables = [self.updates, self.versions]

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Append a batch and rebuild the versions of the affected issues."""
        self.updates.append(batch_id, timeline.select_tracked_values(updates))
        update_history = self.updates.lookup(
            self.updates.added_by(batch_id).select("id").distinct()
        )
        self.versions.replace(batch_id, timeline.versions(update_history))

    def read(self) -> DataFrame:
        """Return all versions of all issues."""
        return self.versions.read()
