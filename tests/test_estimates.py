"""Compare each estimate with the exact result, including on feeds whose cardinality exceeds the sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from fibreledger.definitions import render_sql
from fibreledger.estimates import queries
from tests.compare import run_sql
from tests.feed_rows import day, make_gmm_box, gmm_router, values, write_feeds


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    routers = [
        gmm_router(
            provcode_id=f"PV{number}",
            customer_id=f"C{number}",
            data_day_dt=day(month_day),
        )
        for month_day, numbers in (
            ("09-10", range(50_000)),
            ("10-10", range(30_000, 90_000)),
        )
        for number in numbers
    ]
    routers += [
        gmm_router(customer_id=f"heavy{row_count}")
        for row_count in (40, 55, 112, 500)
        for _ in range(row_count)
    ]
    set_top_boxes = [
        make_gmm_box(customer_id=f"C{number}") for number in range(60_000, 130_000)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("crowded"), routers_gmm=routers, tv_gmm=set_top_boxes
    )


@pytest.fixture(params=["messy_dir", "sample_dir", "crowded_dir"])
def both(request, spark):
    """Return a function that computes approximate and exact results, each keyed by the first ``key_length`` columns."""
    input_dir = request.getfixturevalue(request.param)

    def run_approx_and_exact(approx_query, exact_sql_name, key_length):
        approx_rows = values(approx_query(spark, input_dir))
        assert len({row[:key_length] for row in approx_rows}) == len(approx_rows)
        exact_rows = zip(
            *run_sql(render_sql(exact_sql_name), input_dir).to_pydict().values()
        )
        return [
            {row[:key_length]: row[key_length:] for row in rows}
            for rows in (approx_rows, exact_rows)
        ]

    return run_approx_and_exact


def test_model_reach_is_within_three_percent(both):
    estimates, exact = both(queries.approx_model_reach, "exact_model_reach", 3)
    assert estimates == {
        key: pytest.approx(counts, rel=0.03) for key, counts in exact.items()
    }


def test_feed_overlap_is_within_four_percent(both):
    estimates, exact = both(queries.approx_feed_overlap, "exact_feed_overlap", 1)
    assert estimates == {
        brand: pytest.approx(counts, rel=0.04) for brand, counts in exact.items()
    }


def test_delay_percentiles_are_observed_values_within_rank_error(both):
    estimates, exact = both(queries.approx_delivery_delay, "sorted_delivery_delays", 2)
    assert estimates.keys() == exact.keys()
    for key, (row_count, *percentiles, max_delay) in estimates.items():
        (delays,) = exact[key]
        assert (row_count, max_delay) == (len(delays), delays[-1])
        for quantile, delay in zip((0.5, 0.9, 0.99), percentiles):
            lower_rank = bisect_left(delays, delay)
            upper_rank = bisect_right(delays, delay)
            assert (
                lower_rank < upper_rank
                and lower_rank / row_count <= quantile + 0.002
                and upper_rank / row_count >= quantile - 0.002
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_customers(both):
    estimates, exact = both(queries.approx_heavy_customers, "rows_per_customer", 3)
    assert {
        customer
        for customer, (row_count, total) in exact.items()
        if row_count >= total / 1000
    } <= estimates.keys()
    for customer, (estimate, table_rows) in estimates.items():
        row_count, total = exact[customer]
        assert (
            table_rows == total
            and row_count >= total / 2000
            and abs(estimate - row_count) <= total / 2000
        )
