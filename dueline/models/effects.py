"""Estimate each analyst's resolution speed, adjusted for case mix.

Each row's log hours are modelled as the overall mean plus an analyst effect and a case effect, with
a ridge penalty on all effects. Given the case effects, each analyst effect is a shrunken mean.
Substituting it leaves a linear system in the case effects alone, which is solved by preconditioned
conjugate gradients. All solver vectors are DataFrames; only scalar aggregates are collected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dueline.operators.ordered import DEFAULT_MAX_GROUP_ROWS
from dueline.operators.rows import measure_side, union_all
from dueline.workspace import checkpoint_and_measure

CASE = ("project", "priority", "issue_type")
PENALTY = 20
TOLERANCE = 1e-6


def estimate_adjusted_speed(
    gold: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each analyst's hours relative to the average, both raw and adjusted for case mix.

    A factor below 1 means faster. Every effect is within ``tolerance`` of the exact solution.
    """
    cells, metrics = checkpoint_and_measure(
        gold.filter("assignee_id IS NOT NULL AND created_at < resolved_at")
        .groupBy("assignee_id", F.to_json(F.array(*CASE)).alias("case_key"))
        .agg(
            F.count("*").alias("n"), F.sum(F.log1p("resolution_hours")).alias("total")
        ),
        mean=F.expr("sum(total) / sum(n)"),
        cells=F.count("*"),
    )
    cells = cells.withColumn(
        "total", F.col("total") - F.col("n") * (metrics["mean"] or 0.0)
    )
    num_partitions = 1 + metrics["cells"] // DEFAULT_MAX_GROUP_ROWS
    cells_by_analyst = cells.repartition(
        num_partitions, "assignee_id"
    ).sortWithinPartitions("assignee_id")
    # Lost cached partitions are recomputed from the checkpoint.
    cells_by_analyst.persist()
    try:
        case_effects = _solve_case_effects(cells_by_analyst, penalty, tolerance)
    finally:
        cells_by_analyst.unpersist()
    return (
        cells.join(case_effects, "case_key")
        .groupBy("assignee_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("exp(sum(total) / sum(n)) AS raw_factor"),
            F.exp(F.expr("sum(total - n * effect)") / (F.sum("n") + penalty)).alias(
                "adjusted_factor"
            ),
        )
    )


def absorbed(cells: DataFrame, value: Column, penalty: float) -> DataFrame:
    """Return the part of ``value`` absorbed by the analyst effect in each (analyst, case) cell.

    Each analyst has at most one cell per case. Input partitioned by analyst is not shuffled.
    """
    analyst_window = Window.partitionBy("assignee_id")
    analyst_effect = F.sum(value).over(analyst_window) / (
        F.sum("n").over(analyst_window) + penalty
    )
    return cells.select("case_key", (F.col("n") * analyst_effect).alias("absorbed"))


def _solve_case_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    join_side = measure_side(
        union_all(cells, absorbed(cells, F.col("total"), penalty))
        .groupBy("case_key")
        .agg(
            (F.sum("n") + penalty).alias("weight"),
            F.lit(0.0).alias("effect"),
            F.expr("sum(total) - sum(absorbed) AS residual"),
        )
        .withColumn("direction", F.expr("residual / weight"))
    )
    cases = join_side.rows
    state_cols = ["weight", "effect", "residual", "direction"]
    while True:
        joined = cells.join(join_side.hint(cases), "case_key")
        cases, metrics = checkpoint_and_measure(
            union_all(cases, absorbed(joined, F.expr("n * direction"), penalty))
            .groupBy("case_key")
            .agg(
                *(F.max(name).alias(name) for name in state_cols),
                F.expr("max(weight * direction) - sum(absorbed) AS response"),
            ),
            worst=F.expr("coalesce(max(abs(residual)), 0)"),
            progress=F.expr("sum(residual * residual / weight)"),
            curvature=F.expr("sum(direction * response)"),
            mixed=F.expr("sum(residual * response / weight)"),
            squared=F.expr("sum(response * response / weight)"),
        )
        # The system is diagonally dominant by the penalty, so the max residual bounds the error.
        if metrics["worst"] / penalty <= tolerance:
            return join_side.hint(cases.select("case_key", "effect"))
        alpha = metrics["progress"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["squared"] - 2 * metrics["mixed"])
            / metrics["progress"]
        )
        residual = F.col("residual") - alpha * F.col("response")
        cases = cases.select(
            "case_key",
            "weight",
            (F.col("effect") + alpha * F.col("direction")).alias("effect"),
            residual.alias("residual"),
            (residual / F.col("weight") + beta * F.col("direction")).alias("direction"),
        )
