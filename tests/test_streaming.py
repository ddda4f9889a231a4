"""Tests for streaming jobs, including out-of-order input and recovery from mid-batch failures."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fibreledger import GMM, Feeds
from fibreledger.config import DEFAULT_SCOPE
from fibreledger.definitions import render_sql
from fibreledger.sources.warehouse import CommitMarker, Table
from fibreledger.stages.devices import router_months
from fibreledger.streaming.devices import (
    BoxActivity,
    CurrentRouters,
    RouterMonths,
    RouterSpells,
)
from fibreledger.streaming.job import read_landing_feeds
from fibreledger.streaming.keyed_table import UpsertTable
from fibreledger.streaming.replay import replay
from fibreledger.streaming.services import InstallConfirmations, ServiceAccess
from fibreledger.streaming.snapshots import ClosedMonthQueue, LivePortfolio
from tests.compare import assert_matches_sql
from tests.feed_rows import (
    access,
    at,
    day,
    make_gmm_box,
    gmm_router,
    make_indicator,
    make_krtv_router,
    make_snapshot,
    values,
    write_feed,
)
from tests.messy_feeds import generate_messy_rows

DEFINITIONS = {
    RouterMonths: "gmm_routers",
    LivePortfolio: "stream_history_upsert",
    ServiceAccess: "stream_service_access",
    CurrentRouters: "stream_current_router",
    RouterSpells: "stream_router_spells",
    BoxActivity: "stream_box_daily_activity",
    InstallConfirmations: "stream_install_confirmation",
    ClosedMonthQueue: "stream_closed_month_queue",
}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that adds a file to each feed, then resumes from the checkpoint with a new job instance."""
    file_counts = Counter()

    def write_and_replay(job_type, **rows_by_feed):
        job = job_type(warehouse, DEFAULT_SCOPE)
        for feed in job.feed_names():
            file_counts[feed] += 1
            write_feed(
                tmp_path / f"{feed}.parquet" / f"{file_counts[feed]}.parquet",
                feed,
                rows_by_feed.get(feed, []),
            )
        replay(job, str(tmp_path))
        return job

    return write_and_replay


@pytest.fixture
def progress_of(spark, tmp_path):
    """Return a function that runs a job on one micro-batch of rows and returns its ``StreamingQueryProgress``."""

    def run_one_batch(job, **rows_by_feed):
        for feed in job.feed_names():
            write_feed(
                tmp_path / feed / "rows.parquet", feed, rows_by_feed.get(feed, [])
            )
        query = job.start(read_landing_feeds(spark, str(tmp_path)), availableNow=True)
        query.awaitTermination()
        return query.recentProgress[0]

    return run_one_batch


@pytest.mark.parametrize("job_type", DEFINITIONS)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, warehouse, feeds_dir, deliver, monkeypatch, job_type
):
    rows_by_feed = generate_messy_rows(seed=11)
    input_dir = feeds_dir(**rows_by_feed)
    first_batch, second_batch, third_batch = (
        {feed: rows_by_feed[feed][offset::3] for feed in rows_by_feed}
        for offset in range(3)
    )
    if job_type is LivePortfolio:
        LivePortfolio(warehouse, DEFAULT_SCOPE).fix_enrichment(
            Feeds.in_folder(spark, input_dir)
        )
    original_publish, attempts = Table._publish, []

    def publish_once_then_crash(table, *args):
        attempts.append(table)
        if attempts[0] is table:
            original_publish(table, *args)
        raise OSError("power cut")

    deliver(job_type, **first_batch)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Table, "_publish", publish_once_then_crash)
        deliver(job_type, **second_batch)
    assert (
        assert_matches_sql(
            deliver(job_type, **third_batch).result(),
            render_sql(DEFINITIONS[job_type]),
            input_dir,
        )
        > 0
    )


def test_sharded_feeds_are_replayed_in_place(warehouse, feeds_dir, tmp_path):
    snapshots = generate_messy_rows(seed=11)["customer_base"]
    for shard in range(6):
        write_feed(
            tmp_path / f"customer_base_{shard}" / "rows.parquet",
            "customer_base",
            snapshots[shard::6],
        )
    job = ClosedMonthQueue(warehouse, DEFAULT_SCOPE)
    reference_sql = render_sql("stream_closed_month_queue")
    assert (
        assert_matches_sql(
            replay(job, str(tmp_path)),
            reference_sql,
            feeds_dir(customer_base=snapshots),
        )
        > 0
    )
    assert job.queue.has(CommitMarker(job.name, 2))


@pytest.mark.parametrize("job_type", DEFINITIONS)
def test_incremental_batch_writes_only_new_rows_without_reading_existing_data(
    warehouse, make_feeds, deliver, job_type
):
    def make_feed_rows(keys):
        late_fields = {"fecha_datos": 20240930, "loaded_at": at("10-02")}
        add_fields = {"kpi": "adds", "period": day("09-05")}
        return {
            "customer_base": [
                make_snapshot(service_id=key, **late_fields) for key in keys
            ],
            "service_kpis": [
                make_indicator(service_id=key, fix_access=access(key), **add_fields)
                for key in keys
            ],
            "routers_gmm": [gmm_router(provcode_id=key) for key in keys],
            "tv_gmm": [make_gmm_box(key) for key in keys],
        }

    def list_data_files():
        return set(Path(warehouse.path, "data").rglob("*.parquet"))

    if job_type is LivePortfolio:
        LivePortfolio(warehouse, DEFAULT_SCOPE).fix_enrichment(make_feeds())
    assert (
        not deliver(job_type, **make_feed_rows(list(map(str, range(200)))))
        .result()
        .isEmpty()
    )
    existing_files = list_data_files()
    for file in existing_files:
        if pq.read_metadata(file).num_rows:
            # Corrupt the file so that any read of the existing rows fails.
            file.write_bytes(b"not Parquet")
    deliver(job_type, **make_feed_rows(["new"]))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files() - existing_files
        )
        == 1
    )


def test_stale_snapshot_is_ignored_and_state_store_is_rocksdb(
    warehouse, make_feeds, deliver
):
    LivePortfolio(warehouse, DEFAULT_SCOPE).fix_enrichment(make_feeds())
    deliver(LivePortfolio, customer_base=[make_snapshot(20241210)])
    job = deliver(
        LivePortfolio, customer_base=[make_snapshot(20241210), make_snapshot(20241209)]
    )
    assert values(job.history.table.read(), "fecha_datos") == [20241210]
    assert any(Path(warehouse.path, "checkpoints").rglob("*.changelog"))


def test_file_with_old_modification_time_is_processed(deliver, tmp_path):
    deliver(RouterMonths, routers_gmm=[gmm_router("R1")])
    restored_file = tmp_path / "routers_gmm.parquet" / "restored.parquet"
    write_feed(restored_file, "routers_gmm", [gmm_router("R2")])
    os.utime(restored_file, (1_000_000_000, 1_000_000_000))
    assert values(deliver(RouterMonths).result(), "router_model_id") == ["R1", "R2"]


def test_late_reading_merges_two_sessions(deliver):
    initial_readings = [
        gmm_router(data_day_dt=day("09-01")),
        gmm_router(data_day_dt=day("09-29")),
    ]
    assert deliver(RouterSpells, routers_gmm=initial_readings).result().count() == 2
    sessions_df = deliver(
        RouterSpells, routers_gmm=[gmm_router(data_day_dt=day("09-15"))]
    ).result()
    assert values(sessions_df) == [("gmm", "PV1", day("09-01"), day("09-29"), 3)]


def test_reading_confirms_late_arriving_installation(deliver):
    deliver(InstallConfirmations, routers_gmm=[gmm_router(data_day_dt=day("10-09"))])
    expected = {day("09-24"): None, day("09-25"): 14, day("10-10"): None}
    job = deliver(
        InstallConfirmations,
        service_kpis=[
            make_indicator(kpi="adds", period=added_on) for added_on in expected
        ],
    )
    assert dict(values(job.result(), "added_on", "days_to_online")) == expected


def test_skewed_placeholder_code_keeps_one_state_row_per_quarter(
    warehouse, progress_of
):
    add_events = [
        make_indicator(kpi="adds", period=day("11-03"), service_id=str(i))
        for i in range(50)
    ]
    readings = [
        gmm_router(data_day_dt=day(f"11-{day_of_month:02d}"))
        for day_of_month in range(1, 31)
    ]
    job = InstallConfirmations(warehouse, DEFAULT_SCOPE)
    progress = progress_of(job, service_kpis=add_events, routers_gmm=readings * 10)
    assert [state.numRowsTotal for state in progress.stateOperators] == [1]
    assert values(job.result(), "days_to_online") == [0] * 50


def test_confirmations_handle_duplicates_nulls_year_boundary_and_compaction(
    warehouse, deliver
):
    def make_add(**overrides):
        return make_indicator(**{"kpi": "adds", "period": day("12-25"), **overrides})

    incomplete_adds = [
        make_add(service_id=None),
        make_add(brand_ds=None),
        make_add(period=None),
        make_add(fix_access=None),
    ]
    invalid_readings = [
        gmm_router(data_day_dt=None),
        gmm_router(provcode_id=None, data_day_dt=day("12-25")),
    ]
    first_batch = [
        make_add(),
        make_add(),
        make_add(brand_ds="J"),
        make_add(service_id="", fix_access=access("")),
        *incomplete_adds,
    ]
    deliver(
        InstallConfirmations,
        service_kpis=first_batch,
        routers_gmm=[gmm_router(data_day_dt=date(2025, 1, 8)), *invalid_readings],
    )
    deliver(InstallConfirmations, service_kpis=[make_add(), make_add(service_id="11")])
    job = deliver(
        InstallConfirmations,
        routers_krtv=[
            make_krtv_router(provcode_id="pv1", data_day_dt=date(2025, 1, 2))
        ],
    )
    expected = [
        ("ALBORA", "", None),
        ("ALBORA", "10", 8),
        ("ALBORA", "11", 8),
        ("J", "10", 8),
    ]
    assert values(job.result(), "brand_ds", "service_id", "days_to_online") == expected
    job.installations.table.replace(job.installations.read())
    assert values(job.result(), "brand_ds", "service_id", "days_to_online") == expected


def test_stream_extends_batch_loaded_stage_table(warehouse, make_feeds, deliver):
    readings_df = make_feeds(routers_gmm=[gmm_router("R1")])["routers_gmm"]
    warehouse.table("gmm_routers").replace(
        router_months(readings_df, GMM, DEFAULT_SCOPE.period)
    )
    job = deliver(RouterMonths, routers_gmm=[gmm_router("R1"), gmm_router("R2")])
    assert values(job.result(), "router_model_id") == ["R1", "R2"]


def test_null_key_snapshots_are_quarantined(warehouse, make_feeds, deliver):
    LivePortfolio(warehouse, DEFAULT_SCOPE).fix_enrichment(make_feeds())
    null_key_rows = [
        make_snapshot(phone_nm=None, remarks="whole"),
        make_snapshot(phone_nm=None, daily=False),
    ]
    job = deliver(LivePortfolio, customer_base=null_key_rows)
    assert job.result().isEmpty() and values(job.keyless.read(), "remarks") == ["whole"]


def test_live_portfolio_reads_each_snapshot_once(warehouse, make_feeds, progress_of):
    job = LivePortfolio(warehouse, DEFAULT_SCOPE)
    job.fix_enrichment(make_feeds())
    snapshots = [
        make_snapshot(20241201),
        make_snapshot(20241202),
        make_snapshot(phone_nm=None),
    ]
    assert progress_of(job, customer_base=snapshots).numInputRows == len(snapshots)


def test_null_key_snapshots_are_quarantined_exactly_once_including_duplicates(
    warehouse, make_feeds, deliver
):
    no_phone = make_snapshot(phone_nm=None)
    no_customer = make_snapshot(customer_id=None, plan_id=None)
    first_batch = [
        no_phone,
        no_phone,
        no_customer,
        make_snapshot(phone_nm=None, remarks=""),
    ]
    second_batch = [no_phone, make_snapshot(20241130, phone_nm=None)]
    feeds = make_feeds(customer_base=first_batch + second_batch)
    LivePortfolio(warehouse, DEFAULT_SCOPE).fix_enrichment(feeds)
    deliver(LivePortfolio, customer_base=first_batch)
    job = deliver(
        LivePortfolio, customer_base=[*second_batch, make_snapshot(), make_snapshot()]
    )
    assert job.keyless.read().dtypes == feeds["customer_base"].dtypes
    assert values(job.keyless.read()) == values(feeds["customer_base"])
    assert values(job.result(), "pk") == ["ALBORAC110001"]


def test_live_portfolio_requires_enrichment_data(deliver):
    with pytest.raises(LookupError, match="no services and boxes"):
        deliver(LivePortfolio, customer_base=[make_snapshot()])


def test_late_snapshots_are_queued_with_all_columns(deliver):
    on_time_row = make_snapshot(20241130, loaded_at=at("11-30T23:59:59"))
    late_row = make_snapshot(20241130, loaded_at=at("12-01"), remarks="whole")
    job = deliver(ClosedMonthQueue, customer_base=[on_time_row, late_row, late_row])
    assert values(job.queue.read(), "remarks") == ["whole", "whole"]
    assert values(job.result(), "timely_rows", "late_rows", "late_keys") == [(1, 2, 1)]


def test_upsert_table_compaction_preserves_rows(spark, warehouse):
    upsert_table = UpsertTable(warehouse.table("current"), ["id"], compact_after=2)
    for batch_id in range(4):
        upsert_table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} as batch"
            ),
            CommitMarker("test", batch_id),
        )
        assert len(upsert_table.table.folders()) <= 2
    assert values(upsert_table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
