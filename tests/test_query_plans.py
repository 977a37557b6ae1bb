"""Test the physical plan properties required to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dueline import BusinessClock, workspace
from dueline.analytics import queries as analytics
from dueline.analytics.status_changes import score_excluding_pauses
from dueline.models import effects
from dueline.operators.rows import MAX_BROADCAST_BYTES_SETTING, broadcast_if_small
from dueline.plans import queries as plans
from dueline.session import temporary_settings
from dueline.sources import exports
from dueline.sources.schemas import ISSUE_UPDATES, SCORED_ISSUE
from dueline.tracker import Tracker
from tests.builders import make_df, update

TINY_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(spark, capsys):
    def capture_plan(df):
        full_plan_settings = {"spark.sql.maxMetadataStringLength": "9999"}
        full_plan_settings["spark.sql.debug.maxToStringFields"] = "999"
        with temporary_settings(spark, full_plan_settings):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_scoring_plan_has_no_shuffle_join_or_python_udf(spark, small_dir, plan):
    plan_text = plan(Tracker(spark, small_dir).silver.select(*SCORED_ISSUE))
    assert not re.search("Exchange|Join|Python|Arrow", plan_text)


def test_filters_do_not_repeat_parsing_or_scoring(spark, small_dir, plan):
    plan_text = plan(
        Tracker(spark, small_dir).gold.filter(
            "created_at < resolved_at AND NOT sla_met"
        )
    )
    assert plan_text.count("RLIKE") == 2
    assert not re.search(r"Filter .*bit_count", plan_text)


def test_export_is_parsed_at_most_once_as_json_and_once_as_json_lines(
    spark, small_dir, plan
):
    records = exports.parse_raw_records(Tracker(spark, small_dir).export_files)
    assert (
        plan(exports.with_issue_fields(records).filter("id > ''")).count("parseJson")
        == 2
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan):
    plan_text = plan(analytics.worst_breaches(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan_text)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("limit", "is_broadcast"), [("20000", True), ("10000", False)])
def test_keys_are_broadcast_only_when_measured_size_is_within_limit(
    spark, plan, limit, is_broadcast
):
    keys_df = spark.range(100).selectExpr("lpad(string(id), 100, '0') AS key")
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_SETTING: limit}):
        joined_df = keys_df.join(broadcast_if_small(keys_df), "key", "left_semi")
    assert ("BroadcastHashJoin" in plan(joined_df)) == is_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_hot_key_when_other_side_is_too_large_to_broadcast(
    spark, plan
):
    df = spark.range(30_000).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "xxhash64(id) AS value"
    )
    with temporary_settings(spark, TINY_SKEW_LIMITS):
        joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_issue_with_many_pauses(spark, plan):
    waiting_df = make_df(
        spark, ISSUE_UPDATES, [update(0, "hot", "2026-01-05 09:00", status="Waiting")]
    )
    updates_df = waiting_df.withColumn(
        "update_id", F.explode(F.expr("sequence(0L, 30000)"))
    ).withColumns(
        {
            "id": F.expr("if(update_id % 100 = 1, string(update_id), id)"),
            "updated_at": F.expr("updated_at + make_dt_interval(0, 0, 0, update_id)"),
        }
    )
    with temporary_settings(spark, TINY_SKEW_LIMITS):
        scored_df = score_excluding_pauses(updates_df, BusinessClock())
        assert {row.id: row.net_hours for row in scored_df.collect()}["hot"] == 0
    assert re.search(r"skew=true.*paused_id", plan(scored_df))


def test_effects_fit_does_not_reshuffle_cached_cells_each_iteration(
    spark, small_dir, plan, monkeypatch
):
    captured_plans = []
    original_measure = effects.checkpoint_and_measure

    def explain_and_measure(df, **metrics):
        captured_plans.append(plan(df))
        return original_measure(df, **metrics)

    monkeypatch.setattr(effects, "checkpoint_and_measure", explain_and_measure)
    effects.estimate_adjusted_speed(Tracker(spark, small_dir).gold, tolerance=0.1)
    plan_above_cache, cache_node, _ = captured_plans[-1].partition("InMemoryRelation")
    assert cache_node
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_cache) == [
        "case_key"
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.scratch_folder(spark, "rows").startswith(f"{checkpoint_dir}/")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert (
        b"ReliableCheckpointRDD"
        in workspace.checkpoint(spark.range(3)).rdd.toDebugString()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
