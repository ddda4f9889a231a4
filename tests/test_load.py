"""Tests for the load job against existing history tables: upserts, backfills, validation and recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fibreledger import (
    GMM,
    KRTV,
    Feeds,
    Mode,
    Period,
    Staging,
    Warehouse,
    delete_months,
    resume_load,
    run_load,
)
from fibreledger.config import DEFAULT_SCOPE
from fibreledger.definitions import render_sql
from fibreledger.operators.upsert import DuplicateKeyError
from fibreledger.plans import history
from fibreledger.plans.staging import STAGE_TABLES
from fibreledger.quality.validation import BlockingFaultError, blocking_faults
from fibreledger.sources.schemas import SchemaError
from fibreledger.sources.warehouse import Table
from fibreledger.stages.portfolio import Enrichment, monthly_portfolio
from fibreledger.stages.services import (
    get_best_matched_services,
    get_scope_routers,
    get_scope_services,
)
from tests.compare import assert_matches_sql
from tests.feed_rows import (
    access,
    at,
    day,
    make_gmm_box,
    gmm_router,
    make_indicator,
    make_snapshot,
    values,
    write_feeds,
)

NOVEMBER = day("11-01")
DECEMBER = day("12-01")
RUN_DATE = day("12-15")
NULL_KEY_SNAPSHOTS = [
    make_snapshot(phone_nm=None),
    make_snapshot(phone_nm=None, brand_ds="IBAIRA"),
]
NEW = make_snapshot(service_id="new")
INITIAL_FEED_ROWS = {
    "customer_base": [
        make_snapshot(20241130),
        make_snapshot(20241201),
        make_snapshot(service_id="gone"),
        *NULL_KEY_SNAPSHOTS,
    ],
    "service_kpis": [make_indicator()],
    "routers_gmm": [gmm_router("R1")],
    "tv_gmm": [make_gmm_box()],
}
UPDATED_FEED_ROWS = {
    "customer_base": [
        make_snapshot(20241130, plan_id=2),
        make_snapshot(20241210, plan_id=2),
        NEW,
        *NULL_KEY_SNAPSHOTS,
    ],
    "service_kpis": [make_indicator()],
    "routers_gmm": [gmm_router("R2")],
}


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    feeds = Feeds.in_folder(
        spark, write_feeds(tmp_path_factory.mktemp("earlier"), **INITIAL_FEED_ROWS)
    )
    return run_load(
        feeds,
        str(tmp_path_factory.mktemp("loaded")),
        run_date=day("12-07"),
        mode=Mode.FIRST_LOAD,
    )


@pytest.fixture
def loaded(spark, first_load, tmp_path):
    return Warehouse(spark, shutil.copytree(first_load.path, tmp_path / "warehouse"))


@pytest.fixture
def later(make_feeds):
    return make_feeds(**UPDATED_FEED_ROWS)


def read_unified_history(warehouse):
    return warehouse.table("unified_history").read()


def get_main_service_row(warehouse, month):
    service_df = read_unified_history(warehouse).filter(
        (F.col("pk") == "ALBORAC110001") & (F.col("mes") == month)
    )
    (row,) = values(
        service_df, "fecha_datos", "plan_id", "router_model_id", "device_type2"
    )
    return row


def get_december_services(warehouse):
    return values(
        read_unified_history(warehouse).filter(
            F.isnotnull("pk") & (F.col("mes") == DECEMBER)
        ),
        "service_id",
    )


def count_null_key_rows(warehouse):
    return values(
        read_unified_history(warehouse).filter("pk is null").groupBy("brand_ds").count()
    )


def get_stored_folders(warehouse):
    return {table.name: table.folders() for table in warehouse.tables()}


def test_daily_run_updates_enrichment_for_current_month_only(loaded, later):
    november_folders = loaded.table("gmm_history").folders([NOVEMBER])
    run_load(later, loaded.path, run_date=RUN_DATE)
    assert get_main_service_row(loaded, DECEMBER) == (20241201, 1, "R2", None)
    assert get_main_service_row(loaded, NOVEMBER) == (20241130, 1, "R1", "STB")
    assert loaded.table("gmm_history").folders([NOVEMBER]) == november_folders
    assert get_december_services(loaded) == ["10", "gone", "new"]
    assert count_null_key_rows(loaded) == [("ALBORA", 2), ("IBAIRA", 2)]
    assert values(loaded.table("gmm_routers").read(), "router_model_id") == ["R2"]
    assert loaded.table("gmm_set_top_boxes").read().isEmpty()


def test_run_flattens_indicators_once_and_removes_temp_files(
    spark, warehouse, make_feeds
):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda kpi: read_count.add(1) or kpi, "string"
    ).asNondeterministic()
    indicators = [
        make_indicator(fix_access=access(iua=iua)) for iua in ("IUA1", "IUA2", None)
    ]
    feeds = make_feeds(
        customer_base=[make_snapshot()],
        service_kpis=indicators,
        routers_gmm=[gmm_router()],
    )
    feeds = feeds.replacing(
        service_kpis=feeds["service_kpis"].withColumn("kpi", counting_udf("kpi"))
    )
    run_load(feeds, warehouse.path, run_date=RUN_DATE, mode=Mode.FIRST_LOAD)
    assert read_count.value == len(indicators)
    assert values(warehouse.table("gmm_services").read(), "router_model_id") == ["R1"]
    assert get_main_service_row(warehouse, DECEMBER) == (20241201, 1, "R1", None)
    assert not any(
        list(Path(urlparse(folder).path).rglob("*.parquet"))
        for folder in warehouse.unused_folders()
    )


def test_faults_are_counted_without_rescanning_in_period_snapshots(
    warehouse, make_feeds, monkeypatch
):
    validated_dates = []

    def spy_blocking_faults(feeds):
        validated_dates.extend(values(feeds["customer_base"], "fecha_datos"))
        return blocking_faults(feeds)

    monkeypatch.setattr(
        "fibreledger.plans.staging.blocking_faults", spy_blocking_faults
    )
    feeds = make_feeds(
        customer_base=[
            make_snapshot(),
            make_snapshot(20240931),
            make_snapshot(20240800, loaded_at=at("08-31")),
        ]
    )
    run_load(feeds, warehouse.path, run_date=RUN_DATE, stop_after="portfolios")
    assert validated_dates == [20240800]
    assert values(warehouse.table("load_faults").read()) == [
        ("customer_base", "bad_date", 2, True)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        lambda df: df.withColumn("odd.name", F.struct("plan_id")),
        lambda df: df.drop("loaded_at"),
        lambda df: df.withColumn("score", F.lit(0.5)),
    ],
)
def test_invalid_dates_are_counted_and_excluded_from_portfolio(
    warehouse, make_feeds, layout
):
    date_keys = [
        None,
        0,
        -1,
        241105,
        20240831,
        20240931,
        20241201,
        20241202,
        20241216,
        20241301,
    ]
    load_times = [None, at("08-31T23:59:59"), at("09-01")]
    edge_cases = [
        {},
        {"phone_nm": None},
        {"brand_ds": None},
        {"daily": False},
        {"service_id": ""},
    ]
    rows = [
        make_snapshot(date_key, loaded_at=ts, **fields)
        for date_key in date_keys
        for ts in load_times
        for fields in edge_cases
    ]
    feeds = make_feeds(
        customer_base=rows * 2, service_kpis=[make_indicator(account_id="x")]
    )
    feeds = feeds.replacing(customer_base=layout(feeds["customer_base"]))
    run_load(feeds, warehouse.path, run_date=RUN_DATE, stop_after="portfolios")
    faults = values(warehouse.table("load_faults").read(), "verdict", "row_count")
    assert faults == [("bad_account_id", 1), ("bad_date", 150)]
    expected_df = monthly_portfolio(
        feeds["customer_base"],
        Enrichment.from_feeds(feeds, DEFAULT_SCOPE),
        DEFAULT_SCOPE,
    )
    actual_df = warehouse.table("gmm_monthly_portfolio").read()
    assert (
        actual_df.dtypes == expected_df.dtypes
        and values(actual_df) == values(expected_df)
        and actual_df.count() == 3
    )


def test_run_without_staging_leaves_stage_tables_unchanged(loaded, later):
    folders_before = get_stored_folders(loaded)
    run_load(later, loaded.path, run_date=RUN_DATE, staging=Staging.NONE)
    assert all(
        get_stored_folders(loaded)[f"gmm_{stage}"] == folders_before[f"gmm_{stage}"]
        for stage in STAGE_TABLES
    )
    assert get_main_service_row(loaded, DECEMBER) == (20241201, 1, "R2", None)
    assert get_main_service_row(loaded, NOVEMBER) == (20241130, 1, "R1", "STB")


def test_backfill_avoids_join_explosion_on_many_to_many_hot_key(warehouse, make_feeds):
    """A plain join of these services and routers on provisioning code would produce 900 million rows."""
    numbers = [f"{number:05d}" for number in range(30_000)]
    feeds = make_feeds(
        customer_base=[make_snapshot(phone_nm=number) for number in numbers],
        service_kpis=[make_indicator(phone_nm=number) for number in numbers],
        routers_gmm=[gmm_router(f"R{number}") for number in numbers],
    )
    scope = DEFAULT_SCOPE
    assert get_best_matched_services(
        get_scope_services(feeds, scope), get_scope_routers(feeds, scope)
    ).count() == len(numbers)
    run_load(
        feeds,
        warehouse.path,
        run_date=RUN_DATE,
        mode=Mode.BACKFILL,
        staging=Staging.NONE,
    )
    assert values(
        read_unified_history(warehouse).groupBy("router_model_id").count()
    ) == [("R29999", len(numbers))]


@pytest.mark.parametrize(("new_model", "november_model"), [("R0", "R1"), ("R2", "R2")])
def test_incremental_run_does_not_rewrite_unchanged_partitions(
    loaded, make_feeds, new_model, november_model
):
    portfolio = loaded.table("gmm_monthly_portfolio")
    recent_load = {"loaded_at": at("12-10")}
    november_folders = portfolio.folders([NOVEMBER])
    new_rows = {
        "customer_base": [make_snapshot(20241210, **recent_load)],
        "routers_gmm": [gmm_router(new_model, **recent_load)],
    }
    feeds = make_feeds(
        **{
            feed: rows + new_rows.get(feed, [])
            for feed, rows in INITIAL_FEED_ROWS.items()
        }
    )
    run_load(feeds, loaded.path, run_date=RUN_DATE, staging=Staging.INCREMENTAL)
    actual = values(
        portfolio.read().filter("pk = 'ALBORAC110001'"),
        "fecha_datos",
        "router_model_id",
    )
    assert actual == [(20241130, november_model), (20241210, november_model)]
    assert (portfolio.folders([NOVEMBER]) == november_folders) == (
        november_model == "R1"
    )


def test_incremental_run_detects_value_moved_between_columns_without_joining_stored_enrichment(
    warehouse, make_feeds, monkeypatch
):
    long_text = "x" * 5000
    row_widths = []
    original_apply = Enrichment.apply

    def spy_apply(enrichment, df):
        row_widths.extend(len(str(row)) for row in df.collect())
        return original_apply(enrichment, df)

    monkeypatch.setattr(Enrichment, "apply", spy_apply)
    for fix_access in (access(remote_id=long_text), access(territoryowner=long_text)):
        feeds = make_feeds(
            customer_base=[make_snapshot(20241130)],
            service_kpis=[make_indicator(fix_access=fix_access)],
        )
        run_load(
            feeds,
            warehouse.path,
            run_date=RUN_DATE,
            staging=Staging.INCREMENTAL,
            stop_after="portfolios",
        )
    assert values(
        warehouse.table("gmm_monthly_portfolio").read(), "remote_id", "territoryowner"
    ) == [(None, long_text)]
    assert max(row_widths) < len(long_text)


def test_strict_incremental_run_fails_on_faults_in_old_rows(loaded, make_feeds):
    feeds = make_feeds(service_kpis=[make_indicator(account_id="x")])
    with pytest.raises(BlockingFaultError, match="bad_account_id"):
        run_load(
            feeds,
            loaded.path,
            run_date=RUN_DATE,
            staging=Staging.INCREMENTAL,
            strict=True,
        )


def test_incremental_runs_produce_same_stage_tables_as_full_run(
    spark, warehouse, messy_dir
):
    feeds = Feeds.in_folder(spark, messy_dir)
    for available_feeds, run_date in (
        (feeds.arrived_by(day("10-31")), day("10-31")),
        (feeds, DECEMBER),
        (feeds, RUN_DATE),
    ):
        run_load(
            available_feeds,
            warehouse.path,
            run_date=run_date,
            staging=Staging.INCREMENTAL,
            stop_after="stages",
        )
        resume_load(available_feeds, warehouse.path)
    for name in (
        "gmm_routers",
        "krtv_routers",
        "gmm_set_top_boxes",
        "krtv_services",
        "gmm_monthly_portfolio",
    ):
        statement = render_sql(name)
        assert (
            assert_matches_sql(warehouse.table(name).read(), statement, messy_dir) > 0
        )


@pytest.mark.parametrize(
    ("changes", "reads_old_rows"),
    [
        ({}, False),
        ({"groups": [GMM.with_brands(["ALBORA"]), KRTV]}, True),
        ({"start": day("08-01")}, True),
        ({"run_date": day("12-05")}, True),
    ],
)
def test_incremental_run_skips_old_rows_unless_scope_changed(
    loaded, make_feeds, changes, reads_old_rows
):
    load_times = {"old": at("12-06T23:59:59"), "new": at("12-07")}
    feeds = make_feeds(
        customer_base=[
            make_snapshot(service_id=name, loaded_at=ts)
            for name, ts in load_times.items()
        ]
    )
    run_load(
        feeds,
        loaded.path,
        **{"run_date": RUN_DATE, "staging": Staging.INCREMENTAL, **changes},
    )
    assert (
        get_december_services(loaded)
        == ["10", "gone", "new"] + ["old"] * reads_old_rows
    )


def test_single_group_backfill_updates_closed_months_and_preserves_other_group(
    loaded, later
):
    run_load(
        later,
        loaded.path,
        run_date=RUN_DATE,
        groups=[GMM],
        mode=Mode.BACKFILL,
        months=Period(NOVEMBER, NOVEMBER),
    )
    assert get_main_service_row(loaded, NOVEMBER) == (20241130, 1, "R2", None)
    assert get_main_service_row(loaded, DECEMBER) == (20241201, 1, "R1", "STB")
    assert count_null_key_rows(loaded) == [("ALBORA", 1), ("IBAIRA", 1)]


def test_replace_mode_refreshes_snapshots_and_deletes_rows_missing_from_source(
    loaded, make_feeds
):
    feeds = make_feeds(
        **UPDATED_FEED_ROWS | {"customer_base": UPDATED_FEED_ROWS["customer_base"][1:]}
    )
    run_load(
        feeds,
        loaded.path,
        run_date=RUN_DATE,
        mode=Mode.REPLACE,
        months=Period(NOVEMBER, RUN_DATE),
    )
    assert get_main_service_row(loaded, DECEMBER) == (20241210, 2, "R2", None)
    assert get_december_services(loaded) == ["10", "new"]
    assert count_null_key_rows(loaded) == [("ALBORA", 1), ("IBAIRA", 1)]
    assert set(values(read_unified_history(loaded), "mes")) == {DECEMBER}


def test_delete_months_matches_on_month_start_date(spark, loaded):
    for _ in range(2):
        delete_months(spark, loaded.path, Period(day("11-02"), DECEMBER))
        assert values(read_unified_history(loaded), "mes") == [NOVEMBER]


def test_new_snapshot_column_is_rejected_until_rebuild(loaded, later):
    evolved_feeds = later.replacing(
        customer_base=later["customer_base"].withColumn("segment", F.lit("home"))
    )
    folders_before = get_stored_folders(loaded)
    with pytest.raises(SchemaError, match=r"\+segment:string"):
        run_load(evolved_feeds, loaded.path, run_date=RUN_DATE)
    assert get_stored_folders(loaded) == folders_before

    run_load(evolved_feeds, loaded.path, run_date=RUN_DATE, mode=Mode.REBUILD)
    assert read_unified_history(loaded).columns[13:15] == ["segment", "mes"]
    assert get_december_services(loaded) == ["10", "new"]


def test_failed_rebuild_blocks_other_writes_until_resumed(
    spark, loaded, later, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(Table, "take_months", raise_os_error)
        run_load(
            later,
            loaded.path,
            run_date=RUN_DATE,
            mode=Mode.REBUILD,
            staging=Staging.NONE,
        )
    with pytest.raises(ValueError, match="rebuild of run 2 is unfinished"):
        run_load(later, loaded.path, run_date=RUN_DATE)
    with pytest.raises(ValueError, match="unfinished"):
        delete_months(spark, loaded.path, Period(NOVEMBER, NOVEMBER))
    assert get_december_services(loaded) == ["10", "gone"]

    resume_load(later, loaded.path)
    assert get_main_service_row(loaded, NOVEMBER) == (20241130, 2, "R2", None)
    delete_months(spark, loaded.path, Period(NOVEMBER, NOVEMBER))


def test_upsert_rejects_source_with_duplicate_keys(loaded):
    table = loaded.table("gmm_history")
    folders_before = get_stored_folders(loaded)
    with pytest.raises(DuplicateKeyError):
        history.upsert_months(table, table.read().union(table.read()), [DECEMBER])
    assert get_stored_folders(loaded) == folders_before


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"mode": Mode.FIRST_LOAD}, "already has rows"),
        ({"months": Period(NOVEMBER, DECEMBER)}, "takes no range"),
        (
            {
                "mode": Mode.REPLACE,
                "start": DECEMBER,
                "months": Period(NOVEMBER, DECEMBER),
            },
            "outside",
        ),
        ({"stop_after": "lunch"}, "cannot stop after"),
    ],
)
def test_invalid_run_options_are_rejected_before_any_write(
    loaded, later, options, message
):
    folders_before = get_stored_folders(loaded)
    with pytest.raises(ValueError, match=message):
        run_load(later, loaded.path, run_date=RUN_DATE, **options)
    assert get_stored_folders(loaded) == folders_before


def test_run_failing_in_second_upsert_resumes_without_rereading_feeds(
    spark, loaded, later, monkeypatch
):
    original_upsert = history.upsert

    def upsert_failing_for_krtv(*args):
        return original_upsert(*args).filter(
            "assert_true(brand_ds != 'IBAIRA', 'executor lost') is null"
        )

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="executor lost"
    ):
        patched.setattr(history, "upsert", upsert_failing_for_krtv)
        run_load(later, loaded.path, run_date=RUN_DATE)
    assert "new" in values(loaded.table("gmm_history").read(), "service_id")
    assert get_december_services(loaded) == ["10", "gone"]

    unreadable_feeds = Feeds(spark, lambda name: pytest.fail(f"{name} was read again"))
    resume_load(unreadable_feeds, loaded.path)
    assert get_december_services(loaded) == ["10", "gone", "new"]
    assert count_null_key_rows(loaded) == [("ALBORA", 2), ("IBAIRA", 2)]

    folders_after_resume = get_stored_folders(loaded)
    resume_load(unreadable_feeds, loaded.path)
    assert get_stored_folders(loaded) == folders_after_resume


def test_faults_are_reported_and_abort_strict_run(loaded, make_feeds, caplog):
    feeds = make_feeds(
        customer_base=[make_snapshot(20240931), NEW],
        service_kpis=[make_indicator(account_id="x")],
    )
    with pytest.raises(BlockingFaultError, match="bad_date"):
        run_load(feeds, loaded.path, run_date=RUN_DATE, strict=True)
    with pytest.raises(BlockingFaultError):
        resume_load(feeds, loaded.path)
    assert "new" not in values(loaded.table("gmm_history").read(), "service_id")

    run_load(feeds, loaded.path, run_date=RUN_DATE)
    assert "bad_account_id" in caplog.text
    faults = values(loaded.table("load_faults").read(), "verdict", "row_count")
    assert faults == [("bad_account_id", 1), ("bad_date", 1)]
    assert "new" in get_december_services(loaded)


def test_new_brand_group_requires_only_configuration(loaded, make_feeds):
    acquired_group = replace(
        GMM, name="acquired", brands=("NUEVA",), router_feed="routers_acquired"
    )
    rows = {
        "customer_base": [make_snapshot(brand_ds="NUEVA")],
        "service_kpis": [make_indicator(brand_ds="NUEVA")],
    }
    routers_df = make_feeds(routers_gmm=[gmm_router("R7")])["routers_gmm"]
    feeds = make_feeds(**rows).replacing(routers_acquired=routers_df)
    run_load(feeds, loaded.path, run_date=RUN_DATE, groups=[acquired_group])
    assert {("NUEVA", "R7"), ("ALBORA", "R1")} <= set(
        values(read_unified_history(loaded), "brand_ds", "router_model_id")
    )


def test_empty_feeds_produce_empty_history_with_full_schema(warehouse, make_feeds):
    run_load(make_feeds(), warehouse.path)
    assert (
        read_unified_history(warehouse).isEmpty()
        and len(read_unified_history(warehouse).columns) == 32
    )
