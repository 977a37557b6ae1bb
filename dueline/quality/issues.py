"""Data quality checks on issue records: rows dropped before Gold and data that distorts reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.functions.arithmetic import percent
from dueline.operators.calendars import distinct_holiday_dates
from dueline.operators.ordered import top_per_group
from dueline.operators.rows import join_null_safe
from dueline.operators.scoring import is_closed
from dueline.operators.unnest import unnest
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.schemas import ROW_KEY, FULL_RECORD

AUDIT_SAMPLE_SIZE = 50


def dropped_rows(
    issues_df: DataFrame, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each unnested row excluded from Gold, with the layer that drops it and the reason."""
    reason = (
        F.when(F.coalesce(F.array_size("timestamps"), F.lit(0)) == 0, "no_timestamps")
        .when(F.isnull("raw_resolved_at"), "unresolved")
        .when(F.isnull("resolved_at"), "invalid_resolved_at")
        .when(F.isnull("status"), "null_status")
        .otherwise("open_status")
    )
    layer = F.when(F.isnull("resolved_at"), "silver").otherwise("gold")
    unnested_df = unnest(issues_df, ["resolved_at"])
    return unnested_df.filter(F.isnull("resolved_at") | ~is_closed(policy)).select(
        *ROW_KEY,
        "id",
        "status",
        "raw_resolved_at",
        layer.alias("layer"),
        reason.alias("reason"),
    )


def reconcile_layers(
    issues_df: DataFrame, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return per-project row counts at each stage from raw records to reported issues."""
    in_silver = F.isnotnull("resolved_at")
    in_gold = in_silver & is_closed(policy)
    stage_conditions = {
        "record_count": F.expr("assignee_pos = 1 AND pair_pos = 1"),
        "unnested_rows": F.lit(True),
        "resolved_text_rows": F.isnotnull("raw_resolved_at"),
        "silver_rows": in_silver,
        "gold_rows": in_gold,
        "reported_issues": in_gold & F.isnotnull("id"),
    }
    unnested_df = unnest(issues_df, ["resolved_at"])
    return unnested_df.groupBy("project").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in stage_conditions.items()
        ),
        F.count_distinct(F.when(in_gold, F.col("id"))).alias("distinct_issues"),
    )


def find_duplicate_ids(issues_df: DataFrame) -> DataFrame:
    """Return ids exported more than once, with the number of distinct versions of each."""
    # Compare records by a SHA-256 hash of their JSON to avoid shuffling long text.
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*FULL_RECORD)), 256))
    versions_df = (
        issues_df.filter("id IS NOT NULL")
        .groupBy("id", content_hash)
        .agg(
            F.count("*").alias("copies"),
            F.min("record_no").alias("first"),
            F.max("record_no").alias("last"),
        )
    )
    id_counts_df = versions_df.groupBy("id").agg(
        F.sum("copies").alias("record_count"),
        F.count("*").alias("version_count"),
        F.min("first").alias("first_record_no"),
        F.max("last").alias("last_record_no"),
    )
    return id_counts_df.filter("record_count > 1")


def measure_score_distortion(gold_df: DataFrame) -> DataFrame:
    """Compare each project's reported SLA compliance with its compliance over valid rows only.

    A ``created_at`` that is null or not before ``resolved_at`` scores 0 hours and meets any target;
    a missing target always fails.
    """
    sla_met = F.col("sla_met")
    is_valid = F.expr("created_at < resolved_at AND sla_expected_hours IS NOT NULL")
    return gold_df.groupBy("project").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(created_at IS NULL) AS no_start_count"),
        F.expr("count_if(created_at >= resolved_at) AS reversed_count"),
        F.expr("count_if(sla_expected_hours IS NULL) AS no_target_count"),
        F.count_if(is_valid).alias("sound_count"),
        percent(F.count_if(sla_met), F.count("*")).alias("reported_pct"),
        percent(F.count_if(is_valid & sla_met), F.count_if(is_valid)).alias(
            "sound_pct"
        ),
    )


def check_calendar_coverage(
    silver_df: DataFrame, holidays_df: DataFrame, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each year spanned by scored rows, flagging those with no holidays in the calendar."""
    year_ranges_df = (
        silver_df.filter("created_at < resolved_at")
        .groupBy(
            F.year("created_at").alias("first"), F.year("resolved_at").alias("last")
        )
        .agg(F.count("*").alias("rows"), F.expr("count_if(NOT sla_met) AS failed"))
    )
    yearly_counts_df = (
        year_ranges_df.withColumn(
            "calendar_year", F.explode(F.sequence("first", "last"))
        )
        .groupBy("calendar_year")
        .agg(F.sum("rows").alias("row_count"), F.sum("failed").alias("failed_count"))
    )
    holiday_counts_df = (
        distinct_holiday_dates(
            holidays_df.filter(F.col("country_code") == policy.country_code)
        )
        .groupBy(F.year("holiday_date").alias("calendar_year"))
        .agg(F.count("*").alias("holiday_count"))
    )
    coverage_df = yearly_counts_df.join(
        holiday_counts_df, "calendar_year", "left"
    ).fillna({"holiday_count": 0})
    return coverage_df.withColumn("is_gap", F.col("holiday_count") == 0)


def stratified_sample(
    gold_df: DataFrame, sample_size: int = AUDIT_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per priority and SLA outcome, with weights, for auditing.

    Rows are selected by a hash of their key, so the same data and seed give the same sample
    regardless of partitioning or row order.
    """
    strata_cols = ["priority", "sla_met"]
    stratum_sizes_df = gold_df.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    hashed_df = gold_df.withColumn("lot", F.xxhash64(F.lit(seed), *ROW_KEY))
    sampled_df = top_per_group(
        hashed_df, strata_cols, ["lot", *ROW_KEY], sample_size, "draw_no"
    )
    stratum_size = F.col("stratum_rows")
    return join_null_safe(sampled_df, stratum_sizes_df, strata_cols).select(
        *strata_cols,
        "draw_no",
        "stratum_rows",
        (stratum_size / F.least(stratum_size, F.lit(sample_size))).alias(
            "sample_weight"
        ),
        *ROW_KEY,
        "id",
        "resolution_hours",
    )
