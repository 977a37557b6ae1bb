"""First response times and ownership attribution, derived from the snapshot and change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dueline.functions.arithmetic import micros_to_rounded_hours, to_wide_integer
from dueline.functions.business_clock import BusinessClock
from dueline.functions.dates import MICROS_PER_HOUR, timestamp_literal
from dueline.incremental.current import union_changes, latest
from dueline.operators import timeline
from dueline.operators.rows import union_all
from dueline.operators.scoring import is_closed, with_deadline
from dueline.operators.unnest import parsed_pairs, unnest_pairs
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.workspace import checkpoint


def compute_first_response_times(
    issues: DataFrame,
    updates: DataFrame,
    clock: BusinessClock,
    as_of: datetime,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute business hours from creation until each current issue first left the open status.

    Issues without a response are measured up to ``as_of``. Issues already answered or resolved in
    the snapshot are excluded, because their response time is unknown.
    """
    changes = union_changes(issues, updates).withColumn("pairs", parsed_pairs())
    created_at = F.array_min("pairs.created_at").alias("created_at")
    is_answered = is_closed(policy) | F.array_max("pairs.resolved_at").isNotNull()
    is_response = (
        is_closed(policy)
        & ~F.col("is_deleted")
        & (F.col("updated_at") <= timestamp_literal(as_of))
    )
    per_issue = changes.groupBy("id").agg(
        latest(F.struct("is_deleted", "project", "priority", created_at)).alias(
            "current"
        ),
        F.max_by(is_answered, "record_no").alias("was_answered"),
        F.min(F.when(is_response, F.col("updated_at"))).alias("responded_at"),
    )
    wait_hours = clock.hours_between(
        F.col("created_at"), F.coalesce("responded_at", timestamp_literal(as_of))
    )
    return (
        per_issue.select("*", "current.*")
        .filter(
            "NOT is_deleted AND created_at IS NOT NULL AND was_answered IS NOT TRUE"
        )
        .select("id", "project", "priority", "created_at", "responded_at")
        .withColumn("wait_hours", wait_hours)
    )


def attribute_hours_to_leads(
    issues: DataFrame,
    updates: DataFrame,
    clock: BusinessClock,
    policy: SlaPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Attribute the resolution time of current issues to their lead assignee at each point in time.

    ``held_hours`` is the time spent as lead, while ``final_hours`` attributes the full duration to
    the last lead. A breach is attributed to the lead at the deadline. A null ``assignee_id``
    represents time without a lead.
    """
    intervals = checkpoint(_build_resolved_intervals(issues, updates, clock, policy))
    lead_periods = timeline.with_adjacent_updates(
        timeline.select_tracked_values(updates)
    ).selectExpr(
        "id",
        "lead_assignee_id AS assignee_id",
        "updated_at AS since",
        "next_update_at AS until",
    )
    assignments = union_all(
        intervals.join(lead_periods, "id"),
        intervals.withColumns(
            {"assignee_id": F.col("first_lead"), "until": F.col("first_update_at")}
        ),
    )
    since = F.col("since")
    until = F.col("until")
    due_at = F.col("due_at")
    overlap = F.least("end", clock.reading(until)) - F.greatest(
        "start", clock.reading(since)
    )
    is_due_in_period = (since.isNull() | (since <= due_at)) & (
        until.isNull() | (due_at < until)
    )
    attributions = union_all(
        assignments.select(
            "assignee_id",
            F.greatest(overlap, F.lit(0)).alias("held"),
            (F.col("is_breach") & is_due_in_period).alias("is_breach"),
        ),
        intervals.selectExpr("last_lead AS assignee_id", "end - start AS final"),
    )

    def sum_hours(micros_col: str) -> Column:
        total = F.sum(to_wide_integer(F.coalesce(micros_col, F.lit(0))))
        return (total.cast("double") / MICROS_PER_HOUR).alias(f"{micros_col}_hours")

    totals = attributions.groupBy("assignee_id").agg(
        sum_hours("held"),
        sum_hours("final"),
        F.count_if("is_breach").alias("breach_count"),
    )
    return totals.filter("held_hours > 0 OR final_hours > 0 OR breach_count > 0")


def _build_resolved_intervals(
    issues: DataFrame, updates: DataFrame, clock: BusinessClock, policy: SlaPolicy
) -> DataFrame:
    """Return current resolved pairs as business-time intervals, with their first and last lead."""
    # Wrap the lead in a struct to distinguish a null lead from a missing record.
    lead = F.struct(F.get("assignee.id", 0).alias("id"))
    update_order = F.when(F.isnotnull("update_id"), F.struct(*timeline.UPDATE_ORDER))
    changes = union_changes(issues, updates).withColumn("lead", lead)
    per_issue = changes.groupBy("id").agg(
        latest(F.struct("is_deleted", "priority", "timestamps", "lead")).alias(
            "current"
        ),
        F.coalesce(F.max_by("lead", "record_no"), F.min_by("lead", update_order)).alias(
            "first"
        ),
        F.min("updated_at").alias("first_update_at"),
    )
    pairs = unnest_pairs(per_issue.select("*", "current.*").filter("NOT is_deleted"))
    start = clock.reading(F.col("created_at"))
    end = clock.reading(F.col("resolved_at"))
    return with_deadline(
        pairs.filter("created_at < resolved_at"), clock, policy
    ).select(
        "id",
        F.col("first.id").alias("first_lead"),
        F.col("lead.id").alias("last_lead"),
        "first_update_at",
        start.alias("start"),
        end.alias("end"),
        "due_at",
        (micros_to_rounded_hours(end - start) > F.col("sla_expected_hours")).alias(
            "is_breach"
        ),
    )
