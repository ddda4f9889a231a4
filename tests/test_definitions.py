"""Check every exact query against its SQL definition, on both deliberately messy feeds and the sample feeds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fibreledger import GMM, KRTV, Period, Scope
from fibreledger.cli import available_queries
from fibreledger.definitions import render_sql
from tests.compare import assert_matches_sql

QUERIES = available_queries()

SHARED_DEFINITIONS = {
    "daily_run_incremental": "daily_run",
    "daily_run_restart": "daily_run",
    "merge_current_month": "daily_run",
    "unified_history": "initial_load",
    "stream_router_months": "gmm_routers",
    "stacked_tv_readings": "tv_readings",
}

# These have no single correct result. Their own test modules check them against error bounds or a brute-force search.
APPROXIMATE_QUERIES = {
    "approx_delivery_delay",
    "approx_feed_overlap",
    "approx_heavy_customers",
    "approx_model_reach",
    "churn_risk_model",
    "customer_segments",
    "router_probable_matches",
    "router_upgrade_effect",
    "stratified_audit_sample",
    "wifi_type_imputation",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir, sample_dir):
    """Run the selected comparisons concurrently, since each is dominated by single-threaded query planning."""
    input_dirs = {"messy": messy_dir, "sample": sample_dir}

    def compare(name, feeds):
        statement = render_sql(SHARED_DEFINITIONS.get(name, name))
        return assert_matches_sql(
            QUERIES[name](spark, input_dirs[feeds]), statement, input_dirs[feeds]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["feeds"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", ["initial_load", "portfolio_movements", "active_lines_rolling"]
)
def test_dates_and_brand_lists_are_configurable(spark, messy_dir, name):
    groups = (GMM.with_brands(["albora", "J", "it's"]), KRTV.with_brands(["ALBORA"]))
    scope = Scope(Period.parse("2024-08-01", "2024-11-29"), groups)
    assert (
        assert_matches_sql(
            QUERIES[name](spark, messy_dir, scope), render_sql(name, scope), messy_dir
        )
        > 0
    )
