"""Tests for physical plan properties that affect scalability: pushdown, scan counts and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fibreledger import GMM, Feeds
from fibreledger.cli import available_queries
from fibreledger.config import DEFAULT_SCOPE
from fibreledger.extracts import tables
from fibreledger.operators.joins import fan_out_join, lookup_join, timeline_join
from fibreledger.operators.sampling import stratified_sample
from fibreledger.quality.queries import orphan_routers
from fibreledger.stages.devices import get_router_readings
from fibreledger.stages.portfolio import build_current_portfolio, keyed_portfolio
from fibreledger.stages.services import build_services_stage
from fibreledger.stages.snapshots import preaggregate_snapshots, split_at_period_start
from tests.feed_rows import day, make_gmm_box, make_snapshot, values

REPORT_QUERIES = [
    query
    for query in available_queries().values()
    if query.__module__ == "fibreledger.reports.queries"
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def cluster(spark):
    """Return a session that simulates cluster scale on small data, with tiny AQE thresholds and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


@pytest.fixture
def hot_rows(cluster):
    """Return a skewed DataFrame in which half of the rows share one key."""
    ids_df = cluster.range(40_000, numPartitions=16)
    return ids_df.selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) as key", "md5(string(id)) as id"
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_portfolio_scans_each_feed_once_with_filters_pushed_down(
    spark, sample_dir, plan_of
):
    plan = plan_of(keyed_portfolio(Feeds.in_folder(spark, sample_dir), DEFAULT_SCOPE))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 6
    assert "GreaterThanOrEqual(fecha_datos,20240901)" in plan
    assert "LessThanOrEqual(data_day_dt,2024-12-15)" in plan
    assert "EqualTo(kpi,eop)" in plan
    assert "identity_ds" not in plan
    assert re.search(r"fecha_datos.*row_number\(\), 1, Partial", plan)


def test_current_month_skips_earlier_snapshots(spark, sample_dir, plan_of):
    plan = plan_of(
        build_current_portfolio(
            Feeds.in_folder(spark, sample_dir), DEFAULT_SCOPE, with_boxes=False
        )
    )
    assert "GreaterThanOrEqual(fecha_datos,20241201)" in plan and "tv_gmm" not in plan


def test_roll_terms_forward_scans_two_months(spark, sample_dir, plan_of, monkeypatch):
    monkeypatch.setattr(tables, "materialize", lambda df: df)
    assert "GreaterThanOrEqual(fecha_datos,20241101)" in plan_of(
        tables.roll_terms_forward(spark, sample_dir)
    )


def test_incremental_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        Feeds.in_folder(spark, sample_dir).new_since(day("12-07"))["customer_base"]
    )
    assert re.search(
        r"PushedFilters: \[Or\(GreaterThanOrEqual\(loaded_at.*GreaterThan\(fecha_datos,20241207",
        plan,
    )


def test_split_at_period_start_pushes_filters_down_to_both_scans(
    cluster, sample_dir, plan_of
):
    before_start_df, since_start_df = split_at_period_start(
        Feeds.in_folder(cluster, sample_dir)["customer_base"], DEFAULT_SCOPE
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(fecha_datos,20240901\).*LessThan\(loaded_at",
        plan_of(before_start_df),
    )
    plan = plan_of(preaggregate_snapshots(since_start_df, DEFAULT_SCOPE))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fecha_datos,20240901.*GreaterThanOrEqual\(loaded_at",
        plan,
    )
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


def test_unused_struct_fields_are_pruned(spark, sample_dir, plan_of):
    assert "fix_access:struct<provisioning_code:string>" in plan_of(
        orphan_routers(spark, sample_dir)
    )


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_reports_avoid_python_udfs_and_cross_joins_and_broadcast_only_calendar(
    cluster, sample_dir, plan_of, report
):
    plan = plan_of(report(cluster, sample_dir), "simple")
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {"day"}


def test_portfolio_splits_skewed_customer_across_tasks(cluster, feeds_dir):
    snapshots = [
        make_snapshot(customer_id="C1" if n % 2 else f"D{n}", service_id=str(n))
        for n in range(20_000)
    ]
    feeds = Feeds.in_folder(
        cluster, feeds_dir(customer_base=snapshots, tv_gmm=[make_gmm_box()])
    )
    portfolio_df = keyed_portfolio(feeds, DEFAULT_SCOPE)
    assert largest_task_share(portfolio_df) < 0.15
    assert values(portfolio_df.groupBy("deco_model").count()) == [
        (None, 10_000),
        ("B1", 10_000),
    ]


def test_lookup_join_splits_hot_key_unlike_plain_join(hot_rows):
    lookup_df = hot_rows.groupBy("key").count()
    assert largest_task_share(hot_rows.join(lookup_df, "key", "left")) >= 0.5
    assert largest_task_share(lookup_join(hot_rows, lookup_df, ["key"])) < 0.15


def test_timeline_join_splits_hot_key(hot_rows):
    assert (
        largest_task_share(
            timeline_join(hot_rows, hot_rows.selectExpr("key", "1 as day"), ["key"])
        )
        < 0.15
    )


def test_fan_out_join_splits_matches_of_single_row_across_tasks(cluster, hot_rows):
    single_row_df = cluster.createDataFrame([("hot",)], "key string")
    assert largest_task_share(fan_out_join(single_row_df, hot_rows, ["key"])) < 0.15


def test_fan_out_join_scans_right_side_once(cluster, sample_dir, plan_of):
    feeds = Feeds.in_folder(cluster, sample_dir)
    period = DEFAULT_SCOPE.period
    stage_df = build_services_stage(
        feeds["service_kpis"],
        get_router_readings(feeds["routers_gmm"], GMM, period),
        GMM,
        period,
    )
    stage_df.collect()
    assert (
        plan_of(stage_df, "simple").split("== Initial Plan ==")[0].count("FileScan")
        == 2
    )


def test_stratified_sample_splits_large_stratum_across_tasks(hot_rows):
    assert (
        largest_task_share(stratified_sample(hot_rows, ["key"], ["id"], 1, seed=0))
        < 0.15
    )
