"""Analytics reports exposed as named queries over a directory of tracker tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from dueline.analytics import (
    analysts,
    breaches,
    compliance,
    deadlines,
    durations,
    flow,
    lifecycle,
    ownership,
    project_terms,
    status_changes,
)
from dueline.operators import calendars
from dueline.tracker import Tracker

# Default as-of timestamps, and default date ranges for the calendar and backlog reports.
SNAPSHOT_AT = datetime(2026, 7, 1, tzinfo=UTC)
FEED_END_AT = datetime(2026, 10, 1, tzinfo=UTC)
CALENDAR_DAYS = (date(2023, 1, 1), date(2027, 12, 31))
BACKLOG_DAYS = (date(2023, 10, 1), date(2026, 6, 30))


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct holiday dates for each country."""
    return calendars.distinct_holiday_dates(Tracker(spark, data_dir).holidays)


def business_days(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = CALENDAR_DAYS
) -> DataFrame:
    """Build a per-country business-day calendar for downstream joins."""
    return calendars.build_working_day_table(
        Tracker(spark, data_dir).holidays, *date_range
    )


def business_hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each resolution time into business hours per day."""
    tracker = Tracker(spark, data_dir)
    return deadlines.split_hours_by_day(tracker.issues, tracker.clock)


def business_hours_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution times using each project's hours, time zone and regional holidays."""
    tracker = Tracker(spark, data_dir)
    return project_terms.compute_local_business_hours(
        tracker.issues, tracker.holidays, tracker.work_calendars
    )


def sla_dated_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each issue against the project SLA target in effect when it was created."""
    tracker = Tracker(spark, data_dir)
    return project_terms.apply_effective_dated_targets(
        tracker.gold, tracker.sla_targets
    )


def sla_due_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's deadline by adding its target business hours to its creation time."""
    tracker = Tracker(spark, data_dir)
    return deadlines.compute_due_times(tracker.issues, tracker.clock)


def open_issue_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compute how much of its SLA target each unresolved issue has used."""
    tracker = Tracker(spark, data_dir)
    return deadlines.compute_aging(tracker.issues, tracker.clock, as_of)


def issue_level_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one SLA result per issue, without duplicate, per-assignee or per-reopening rows."""
    tracker = Tracker(spark, data_dir)
    return lifecycle.evaluate_issue_sla(tracker.issues, tracker.clock)


def reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reopen rates and rework time by project and issue type."""
    tracker = Tracker(spark, data_dir)
    return lifecycle.reopenings(tracker.issues, tracker.clock)


def compliance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, prior-month and year-to-date SLA compliance by project and priority."""
    return compliance.compute_monthly_compliance(Tracker(spark, data_dir).gold)


def compliance_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 28-day SLA compliance and mean hours for each project and day."""
    return compliance.compute_rolling_compliance(Tracker(spark, data_dir).gold)


def compliance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SLA compliance cube over project, priority and issue type for dashboards."""
    return compliance.cube(Tracker(spark, data_dir).gold)


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate SLA compliance under alternative business hours and targets."""
    tracker = Tracker(spark, data_dir)
    return compliance.simulate_policies(tracker.gold, tracker.clock)


def attainable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strictest target that achieves 90% compliance for each project and priority."""
    return compliance.compute_attainable_targets(Tracker(spark, data_dir).gold)


def worst_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's top ten issues by SLA overrun."""
    return breaches.worst(Tracker(spark, data_dir).gold)


def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive SLA breaches per analyst, a sign of overload."""
    return breaches.find_streaks(Tracker(spark, data_dir).gold)


def approx_breach_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project and assignee combinations with at least 0.2% of all SLA breaches."""
    return breaches.find_hotspots(Tracker(spark, data_dir).gold)


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of resolution hours by priority and issue type."""
    return durations.compute_exact_percentiles(Tracker(spark, data_dir).gold)


def approx_assignee_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of resolution hours from per-assignee histograms."""
    return durations.compute_approx_percentiles(Tracker(spark, data_dir).gold)


def resolution_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal range of resolution hours by priority and type, excluding outliers."""
    return durations.compute_outlier_limits(Tracker(spark, data_dir).gold)


def resolution_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Estimate the share of issues unresolved after each business hour, including open issues."""
    tracker = Tracker(spark, data_dir)
    return durations.estimate_survival_curve(tracker.issues, tracker.clock, as_of)


def daily_backlog(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = BACKLOG_DAYS
) -> DataFrame:
    """Compute each project's daily intake, resolutions, open backlog and overdue backlog."""
    tracker = Tracker(spark, data_dir)
    return flow.compute_daily_backlog(tracker.issues, tracker.clock, *date_range)


def arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issue arrivals and their wait until business hours, by weekday and hour."""
    tracker = Tracker(spark, data_dir)
    return flow.aggregate_arrivals_by_hour(tracker.issues, tracker.clock)


def approx_distinct_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of resolved issues and active analysts per project and period."""
    return flow.estimate_distinct_activity(Tracker(spark, data_dir).issues)


def analyst_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analyst's current name and email, with a count of spelling variants."""
    return analysts.build_analyst_directory(Tracker(spark, data_dir).issues)


def analyst_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank analysts within each project and month by SLA compliance and resolution time."""
    return analysts.rank_analysts_monthly(Tracker(spark, data_dir).gold)


def analyst_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each analyst's concurrent issue count and business hours with any open issue."""
    tracker = Tracker(spark, data_dir)
    return analysts.compute_concurrent_load(tracker.gold, tracker.clock)


def analyst_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group analysts who share issues into teams and compute each team's SLA compliance."""
    tracker = Tracker(spark, data_dir)
    return analysts.assign_teams(tracker.issues, tracker.gold)


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the business hours that issues spend in each status, by priority."""
    tracker = Tracker(spark, data_dir)
    return status_changes.aggregate_hours_by_status(
        tracker.issue_updates, tracker.clock
    )


def sla_paused_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate SLAs excluding time spent waiting on the requester."""
    tracker = Tracker(spark, data_dir)
    return status_changes.score_excluding_pauses(tracker.issue_updates, tracker.clock)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and the lead assignee changes that accompany them."""
    return status_changes.count_transitions(Tracker(spark, data_dir).issue_updates)


def priority_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolutions that met their SLA only because the priority was downgraded."""
    tracker = Tracker(spark, data_dir)
    return status_changes.find_sla_met_by_downgrade(
        tracker.issue_updates, tracker.clock
    )


def first_response_times(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_END_AT
) -> DataFrame:
    """Compute each issue's time to first response in business hours."""
    tracker = Tracker(spark, data_dir)
    return ownership.compute_first_response_times(
        tracker.issues, tracker.issue_updates, tracker.clock, as_of
    )


def handover_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute hours and SLA breaches to each issue's lead assignee at the time."""
    tracker = Tracker(spark, data_dir)
    return ownership.attribute_hours_to_leads(
        tracker.issues, tracker.issue_updates, tracker.clock
    )
