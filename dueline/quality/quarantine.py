"""Jobs that write rejected data to quarantine tables. Each run overwrites the previous output."""

from pyspark.sql import DataFrame

from dueline.plans.lake import Lake
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.quality.deliveries import bad_lines
from dueline.quality.issues import dropped_rows
from dueline.sources.tables import write_table


def store_bad_lines(deliveries_df: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine and return the malformed lines of rejected exports."""
    return write_table(bad_lines(deliveries_df), lake.quarantine("bad_lines"))


def store_dropped_rows(
    issues_df: DataFrame, lake: Lake, policy: SlaPolicy = STANDARD_POLICY
) -> DataFrame:
    """Quarantine and return the unnested rows excluded from Gold."""
    return write_table(dropped_rows(issues_df, policy), lake.quarantine("dropped_rows"))
