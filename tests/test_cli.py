from __future__ import annotations

import re
import shlex
from pathlib import Path

import pytest

from fibreledger.cli import available_queries, main
from fibreledger.sources.schemas import FEED_SCHEMAS
from tests.feed_rows import gmm_router, make_snapshot, values, write_feed


@pytest.fixture
def run(spark, capsys):
    def run_command(command, status=0):
        assert main(shlex.split(command)) == status
        return "".join(capsys.readouterr())

    return run_command


def test_load_can_be_stopped_resumed_queried_and_partially_deleted(
    run, feeds_dir, warehouse
):
    input_dir = feeds_dir(
        customer_base=[
            make_snapshot(20241130, brand_ds="NEW"),
            make_snapshot(brand_ds="NEW"),
            make_snapshot(),
        ]
    )
    location_args = f"--feeds {input_dir} --warehouse {warehouse.path}"
    run(
        f"load {location_args} --mode first-load --run-date 2024-12-15 --brands gmm=NEW --stop-after stages"
    )
    assert not warehouse.table("unified_history").exists()

    run(f"resume {location_args}")
    statement = shlex.quote(
        "select count(*) || ' of ' || min(brand_ds) as n from unified_history"
    )
    assert "|2 of NEW|" in run(f"sql --warehouse {warehouse.path} {statement}")
    assert "already has rows" in run(
        f"load {location_args} --mode first-load", status=1
    )

    run(f"delete --warehouse {warehouse.path} --months 2024-12-01 2024-12-31")
    assert values(warehouse.table("unified_history").read(), "fecha_datos") == [
        20241130
    ]

    # The deleted month's files are shared with the portfolio table and stay in use while it references them.
    assert "2024-12-01" not in run(f"unused --warehouse {warehouse.path}")
    warehouse.table("gmm_monthly_portfolio").drop()
    assert "2024-12-01" in run(f"unused --warehouse {warehouse.path}")


def test_control_log_reports_stored_rows_for_each_staging_mode(
    run, feeds_dir, warehouse
):
    input_dir = feeds_dir(
        customer_base=[
            make_snapshot(20241031),
            make_snapshot(20241130),
            make_snapshot(20241201),
        ]
    )
    for staging, row_count, start in (
        ("full", 3, "09-01"),
        ("incremental", 3, "09-01"),
        ("none", 1, "12-01"),
    ):
        output = run(
            f"load --feeds {input_dir} --warehouse {warehouse.path} --run-date 2024-12-15 --staging {staging}"
        )
        assert f"|gmm|{row_count}|2024-{start}|2024-12-15|" in output.replace(" ", "")
        assert warehouse.table("gmm_monthly_portfolio").read().count() == 3


def test_feeds_and_results_can_be_catalog_tables(run, spark, make_feeds, warehouse):
    spark.sql("CREATE DATABASE raw")
    for feed, df in (
        make_feeds(customer_base=[make_snapshot(20241130), make_snapshot()])
        .open(list(FEED_SCHEMAS))
        .items()
    ):
        df.write.saveAsTable(
            "raw.snapshots_2024" if feed == "customer_base" else f"raw.{feed}"
        )
    location_args = f"--feed-database raw --feed-table customer_base=snapshots_* --warehouse {warehouse.path}"
    run(
        f"load {location_args} --mode first-load --run-date 2024-12-15 --database results --stop-after stages"
    )
    run(f"resume {location_args}")
    assert values(spark.table("results.unified_history"), "fecha_datos") == [
        20241130,
        20241201,
    ]
    run(f"delete --warehouse {warehouse.path} --months 2024-12-01 2024-12-31")
    assert values(spark.table("results.gmm_history"), "fecha_datos") == [20241130]
    assert "|customer_base|ok|2|" in run(f"validate {location_args}").replace(" ", "")


def test_query_result_can_be_saved(run, spark, feeds_dir, tmp_path):
    assert "router_model_catalog" in run("list")
    input_dir = feeds_dir(routers_gmm=[gmm_router("r1")])
    run(
        f"query router_model_catalog --feeds {input_dir} --to {tmp_path}/out --format csv"
    )
    assert values(
        spark.read.csv(f"{tmp_path}/out", header=True), "model", "readings"
    ) == [("R1", "1")]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "QUERIES.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == sorted(
        available_queries()
    )


def test_strict_validation_fails_with_a_message(run, feeds_dir, warehouse):
    command = f"validate --feeds {feeds_dir(customer_base=[make_snapshot(0)])} --warehouse {warehouse.path} --strict"
    assert "error: 1 rows of customer_base with bad_date" in run(command, status=1)


def test_stream_processes_available_files_and_stops(run, warehouse, tmp_path):
    for model in ("R1", "R2"):
        write_feed(
            tmp_path / "routers_gmm" / f"{model}.parquet",
            "routers_gmm",
            [gmm_router(model)],
        )
    run(
        f"stream router_months --landing {tmp_path} --warehouse {warehouse.path} --files-per-batch 1"
    )
    assert values(warehouse.table("gmm_routers").read(), "router_model_id") == [
        "R1",
        "R2",
    ]
