"""Validation of delivered export files and change detection between redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.operators.ordered import Lead, Lag, with_window_measures
from dueline.operators.rows import broadcast_if_small, ensure_min_parallelism
from dueline.operators.unnest import unnest
from dueline.sources import exports
from dueline.sources.schemas import DELIVERY, FLAT_ISSUE
from dueline.sources.tables import write_table
from dueline.workspace import scratch_folder


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return each delivery's layout, bad line and record counts, and accepted and current flags."""
    validated_df = exports.parse_deliveries(
        ensure_min_parallelism(deliveries_df, "file_id")
    ).selectExpr(
        "file_id",
        "file_name",
        "layout",
        "CAST(size(bad_lines) AS bigint) AS bad_line_count",
        "size(bad_lines) = 0 AS is_accepted",
        "CAST(size(records) AS bigint) AS record_count",
    )
    latest_df = exports.current_versions(deliveries_df).selectExpr(
        "file_id", "true AS is_current"
    )
    return validated_df.join(latest_df, "file_id", "left").fillna({"is_current": False})


def bad_lines(deliveries_df: DataFrame) -> DataFrame:
    """Return rejected deliveries' malformed lines, with line numbers so the sender can fix them."""
    parsed_df = exports.parse_deliveries(
        ensure_min_parallelism(deliveries_df, "file_id")
    )
    lines_df = parsed_df.select("file_id", "file_name", F.inline_outer("bad_lines"))
    return lines_df.filter("line_no IS NOT NULL").select(
        "file_id", "line_no", "file_name", "line_text"
    )


def changes(deliveries_df: DataFrame) -> DataFrame:
    """Return issues added, removed or changed between consecutive accepted deliveries of a file.

    Issues are compared by their flattened rows with parsed timestamps, so differences in layout,
    order, extra fields and timestamp format are ignored.
    """
    flattened_df = _flatten_redelivered_files(deliveries_df)
    adjacent_ids_df = with_window_measures(
        flattened_df.filter("is_first AND bad_line_count = 0").select(*DELIVERY),
        ["file_name"],
        exports.DELIVERY_VERSION,
        previous_id=Lag(F.col("file_id")),
        next_id=Lead(F.col("file_id")),
    )
    # Emit each row with sign +1 for the diff against the previous delivery, and -1 for the next.
    signed_df = (
        flattened_df.filter("id IS NOT NULL")
        .select("file_id", *FLAT_ISSUE)
        .join(adjacent_ids_df, "file_id")
        .selectExpr(
            "file_name",
            *FLAT_ISSUE,
            "stack(2, file_id, previous_id, 1, next_id, file_id, -1) AS (later, earlier, sign)",
        )
        .filter("later IS NOT NULL AND earlier IS NOT NULL")
    )
    comparison_keys = ["file_name", "later", "earlier"]
    row_counts_df = signed_df.groupBy(*comparison_keys, *FLAT_ISSUE).agg(
        F.expr("count_if(sign > 0) AS now"), F.expr("count_if(sign < 0) AS before")
    )
    change_type = F.expr("""CASE WHEN sum(before) = 0 THEN 'added'
                WHEN sum(now) = 0 THEN 'removed'
                WHEN bool_or(now != before) THEN 'changed'
           END AS change_type""")
    return (
        row_counts_df.groupBy(*comparison_keys, "id")
        .agg(change_type)
        .filter("change_type IS NOT NULL")
        .selectExpr(
            "later AS file_id",
            "id",
            "file_name",
            "earlier AS previous_file_id",
            "change_type",
        )
    )


def _flatten_redelivered_files(deliveries_df: DataFrame) -> DataFrame:
    """Flatten redelivered files and materialize the rows so that each body is parsed only once.

    ``is_first`` flags one row per delivery.
    """
    redelivered_names_df = broadcast_if_small(
        deliveries_df.groupBy("file_name").count().filter("count > 1")
    )
    redelivered_df = ensure_min_parallelism(deliveries_df, "file_id").join(
        redelivered_names_df, "file_name", "left_semi"
    )
    records_df = exports.with_issue_fields(
        exports.parse_records_with_status(redelivered_df)
    )
    flattened_df = unnest(records_df).selectExpr(
        *DELIVERY,
        "bad_line_count",
        "greatest(record_pos, assignee_pos, pair_pos) = 1 AS is_first",
        *FLAT_ISSUE,
    )
    return write_table(
        flattened_df, scratch_folder(deliveries_df.sparkSession, "export-rows")
    )
