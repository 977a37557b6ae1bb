import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dueline.operators import ordered
from dueline.operators.components import connected_components
from dueline.operators.ordered import (
    Lead,
    GroupSum,
    Lag,
    Rank,
    RunningSum,
    with_window_measures,
)
from dueline.operators.profile import profile_table
from dueline.session import temporary_settings
from tests.builders import collect_multiset, make_df, collect_tuples


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + [f"k{position % 9}"]),
            position,
            rng.choice([None, -1, 4]),
        )
        for position in rng.sample(range(600), 600)
    ]
    return make_df(spark, {"key": "string", "place": "int", "value": "int"}, rows)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []])
def test_partitioned_scan_matches_native_window(skewed, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    result_df = with_window_measures(
        skewed,
        keys,
        ["place"],
        running=RunningSum("place"),
        total=GroupSum("place"),
        before=Lag(value),
        after=Lead(value),
    )
    expected_df = skewed.select(
        "*",
        F.sum("place").over(window),
        F.sum("place").over(Window.partitionBy(*keys)),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_ties_share_a_rank_across_partitions(skewed):
    native_rank = F.rank().over(Window.partitionBy("key").orderBy("value"))
    assert collect_multiset(
        with_window_measures(skewed, ["key"], ["value"], rank=Rank())
    ) == collect_multiset(skewed.select("*", native_rank))


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(6000).withColumn("key", F.lit("hot"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        ranked_df = with_window_measures(df, ["key"], ["id"], rank=Rank())
        row_partitions = ranked_df.select(
            "rank", F.spark_partition_id().alias("task")
        ).toPandas()
    assert row_partitions.task.value_counts().max() < 600


def test_skew_is_detected_only_above_row_limit(spark):
    df = spark.range(10).selectExpr("if(id < 4, NULL, id) AS key")
    for limit, expected in (("3", True), ("4", False)):
        with temporary_settings(spark, {ordered.MAX_GROUP_ROWS_SETTING: limit}):
            assert ordered.has_skewed_group(df, ["key"]) is expected


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_partitions(skewed):
    numbered_df = ordered.with_global_row_number(skewed, [F.desc("place")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_tuples(numbered_df, "number", "place") == [
        (n, 600 - n) for n in range(1, 601)
    ]


def test_ascending_chain_converges_to_one_component_without_local_contraction(spark):
    edges = spark.range(20_000).selectExpr("id", "id + 1").orderBy(F.xxhash64("id"))
    small_batch_settings = {
        ordered.MAX_GROUP_ROWS_SETTING: "50",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with temporary_settings(spark, small_batch_settings):
        components = connected_components(edges)
    assert collect_multiset(components, "component") == {(0,): 20_000}
    assert (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(450, spoke) for spoke in range(400, 500)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)] * 2

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        (node, min(component)): 1
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_multiset(
            connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
        )
        == expected
    )


def test_profile_handles_special_characters_in_column_names(spark):
    df = make_df(spark, {"a": "string", "b": "int"}, [("", None), (None, None)]).toDF(
        "a.b", "c`"
    )
    assert collect_tuples(profile_table(df)) == [
        ("all", "a.b", 1, "string", 2, 1),
        ("all", "c`", 2, "int", 2, 0),
    ]
