"""Issue update history in event-time order, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.operators.ordered import (
    Lead,
    Lag,
    Rank,
    has_skewed_group,
    with_window_measures,
)

# Sort key for an issue's updates, from earliest to latest.
UPDATE_ORDER = ("updated_at", "update_id")
# A change in any of these starts a new version of the issue.
TRACKED_COLUMNS = ("status", "priority", "lead_assignee_id", "is_deleted")


def select_tracked_values(updates_df: DataFrame) -> DataFrame:
    """Select the issue id, sort key and tracked columns from updates with a non-null issue id."""
    valid_df = updates_df.filter("id IS NOT NULL")
    lead_assignee_df = valid_df.withColumn("lead_assignee_id", F.get("assignee.id", 0))
    return lead_assignee_df.select("id", *UPDATE_ORDER, *TRACKED_COLUMNS)


def with_adjacent_updates(
    tracked_df: DataFrame, sliced: bool | None = None
) -> DataFrame:
    """Deduplicate updates and add values from each one's previous and next update.

    ``before`` holds the previous update's tracked values, null for an issue's first update.
    ``next_update_at`` is the next update's timestamp, null for the last.
    """
    return with_window_measures(
        tracked_df.distinct(),
        ["id"],
        UPDATE_ORDER,
        sliced=has_skewed_group(tracked_df, ["id"]) if sliced is None else sliced,
        before=Lag(F.struct(*TRACKED_COLUMNS)),
        next_update_at=Lead(F.col("updated_at")),
    )


def is_version_start() -> Column:
    """Return whether an update is its issue's first or changes a tracked value.

    Applies to the output of :func:`with_adjacent_updates`.
    """
    return ~F.col("before").eqNullSafe(F.struct(*TRACKED_COLUMNS))


def versions(tracked_df: DataFrame) -> DataFrame:
    """Build each issue's SCD Type 2 history, with contiguous, non-overlapping validity periods."""
    is_skewed = has_skewed_group(tracked_df, ["id"])
    changes_df = (
        with_adjacent_updates(tracked_df, is_skewed)
        .filter(is_version_start())
        .select(*tracked_df.columns)
    )
    versions_df = with_window_measures(
        changes_df,
        ["id"],
        UPDATE_ORDER,
        sliced=is_skewed,
        version_no=Rank(),
        valid_to=Lead(F.col("updated_at")),
    )
    return versions_df.selectExpr(
        "id",
        "int(version_no) AS version_no",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "valid_to"
    )
