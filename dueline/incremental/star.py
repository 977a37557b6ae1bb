"""Gold as a star schema: a fact table, and dimensions with surrogate keys stable across loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dueline.functions.business_clock import BusinessClock
from dueline.incremental.current import get_latest_records
from dueline.operators.ordered import with_global_row_number
from dueline.operators.rows import broadcast_if_small, join_null_safe
from dueline.operators.scoring import gold_rows
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.sources.batched import BatchedTable
from dueline.workspace import store

DIMENSIONS = {
    "analyst": ("assignee_id", "assignee_name", "assignee_email"),
    "category": ("project", "issue_type", "status", "priority"),
}
FACT_KEY = {"id": "string", "assignee_pos": "int", "pair_pos": "int"}
MEASURES = {
    "created_at": "timestamp",
    "resolved_at": "timestamp",
    "resolution_hours": "double",
    "sla_expected_hours": "bigint",
    "sla_met": "boolean",
}


class Dimension:
    """One row per distinct combination of values seen in any load, treating null as a value.

    Members get a surrogate key when they first appear, and are never updated or deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, columns: Sequence[str]
    ):
        self.name = name
        self.key = f"{name}_key"
        self.columns = list(columns)
        schema = {
            self.key: "bigint",
            **dict.fromkeys(columns, "string"),
            "first_load": "bigint",
        }
        self.members = BatchedTable(spark, f"{root}/{name}", schema)

    def extend(self, load_id: int, df: DataFrame) -> None:
        """Insert the members in ``df`` that are not yet in the dimension."""
        existing = self.members.read()
        max_key = existing.agg(F.max(self.key)).first()[0] or 0
        new_members = join_null_safe(
            df.select(self.columns).distinct(), existing, self.columns, "left_anti"
        )
        generated_columns = {
            self.key: F.col(self.key) + max_key,
            "first_load": F.lit(load_id).cast("long"),
        }
        keyed_members = with_global_row_number(
            new_members, self.columns, self.key
        ).withColumns(generated_columns)
        self.members.append(self.members.last_batch + 1, keyed_members)


class StarSchema:
    """The tables ``analyst``, ``category`` and ``facts`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.dimensions = [
            Dimension(spark, root, *entry) for entry in DIMENSIONS.items()
        ]
        foreign_keys = {dimension.key: "bigint" for dimension in self.dimensions}
        self.facts = BatchedTable(
            spark, f"{root}/facts", {**FACT_KEY, **foreign_keys, **MEASURES}
        )

    def load(
        self,
        changes: DataFrame,
        clock: BusinessClock,
        policy: SlaPolicy = STANDARD_POLICY,
    ) -> None:
        """Overwrite the facts with the Gold rows of each issue's latest record in ``changes``.

        Facts are written last, so they never reference a missing dimension member. Reloading the
        same changes, even after an interruption, leaves all keys and facts unchanged.
        """
        load_id = self.facts.last_batch + 1
        dimension_columns = [
            name for dimension in self.dimensions for name in dimension.columns
        ]
        gold = gold_rows(get_latest_records(changes.drop("summary")), clock, policy)
        facts = staged = store(gold.select(*FACT_KEY, *dimension_columns, *MEASURES))
        for dimension in self.dimensions:
            dimension.extend(load_id, staged)
            members = dimension.members.read().drop("first_load")
            facts = join_null_safe(
                facts, broadcast_if_small(members), dimension.columns
            )
        self.facts.publish(load_id, facts)

    def read(self, baseline_loads: int = 1) -> DataFrame:
        """Join facts to dimensions. Members added after the first ``baseline_loads`` are new."""
        df, dimension_columns = self.facts.read(), []
        for dimension in self.dimensions:
            is_new_column = f"{dimension.name}_is_new"
            members = dimension.members.read().selectExpr(
                "* EXCEPT (first_load)",
                f"first_load >= {baseline_loads} AS {is_new_column}",
            )
            df = df.join(members, dimension.key)
            dimension_columns += members.columns
        return df.select(*FACT_KEY, *dimension_columns, *MEASURES)
