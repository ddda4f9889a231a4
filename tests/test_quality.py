from __future__ import annotations

import math
from collections import Counter

import pytest

from fibreledger.definitions import render_sql
from fibreledger.quality import queries
from fibreledger.quality.validation import BlockingFaultError
from tests.compare import run_sql
from tests.feed_rows import at, day, make_gmm_box, make_indicator, make_snapshot, values


def test_invalid_rows_are_quarantined_with_all_columns_and_first_fault(
    spark, feeds_dir, warehouse
):
    folder = feeds_dir(
        customer_base=[
            make_snapshot(),
            make_snapshot(20240931, remarks="kept"),
            make_snapshot(20240931, remarks="kept"),
        ],
        service_kpis=[
            make_indicator(service_id="L-1", account_id="x"),
            make_indicator(service_id=None),
        ],
        tv_gmm=[make_gmm_box(device_data=None), make_gmm_box("")],
    )
    with pytest.raises(
        BlockingFaultError, match="2 rows of customer_base with bad_date"
    ):
        queries.source_validation(spark, folder, output=warehouse.path, strict=True)
    quarantined_df = warehouse.table("quarantined_customer_base").read()
    assert values(quarantined_df, "remarks", "verdict") == [("kept", "bad_date")] * 2
    assert values(warehouse.table("quarantined_service_kpis").read(), "verdict") == [
        "bad_service_id"
    ]
    assert values(warehouse.table("quarantined_tv_gmm").read(), "verdict") == [
        "missing_model"
    ]


def test_load_audit_includes_empty_brand_group(spark, feeds_dir):
    audit_df = queries.load_audit(
        spark, feeds_dir(customer_base=[make_snapshot(), make_snapshot()])
    )
    assert values(audit_df) == [
        ("gmm", 1, day("09-01"), day("12-15")),
        ("krtv", 0, day("09-01"), day("12-15")),
    ]


def test_null_struct_is_not_duplicate_of_struct_with_null_fields(spark, feeds_dir):
    rows = [
        make_gmm_box(None),
        make_gmm_box(device_data=None),
        make_gmm_box(device_data=None, loaded_at=at("09-14")),
    ]
    freshness_df = queries.feed_freshness(spark, feeds_dir(tv_gmm=rows))
    assert values(freshness_df.filter("row_count > 0")) == [
        ("tv_gmm", day("09-10"), 3, 1, 1, 4)
    ]


def test_text_profile_reports_zero_counts_for_empty_feeds(spark, feeds_dir):
    profile = values(queries.source_text_profile(spark, feeds_dir()))
    assert len(profile) == 44 and {row[2:] for row in profile} == {
        (0, 0, 0, 0, 0, 0, None)
    }


@pytest.mark.parametrize("feeds", ["messy_dir", "large_sample_dir"])
def test_audit_sample_is_representative_five_percent_of_each_stratum(
    spark, request, feeds
):
    folder = request.getfixturevalue(feeds)
    columns = ["pk", "mes", "brand_ds", "router_model_id", "deco_model"]
    portfolio = list(
        zip(
            *run_sql(render_sql("keyed_portfolio"), folder)
            .select(columns)
            .to_pydict()
            .values()
        )
    )
    sample = values(queries.stratified_audit_sample(spark, folder))

    stratum_sizes = Counter(row[1:3] for row in portfolio)
    assert Counter(row[1:3] for row in sample) == {
        stratum: -(-size // 20) for stratum, size in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample) and set(sample) <= {
        (*row, stratum_sizes[row[1:3]]) for row in portfolio
    }
    sample_model_counts = Counter(row[3] for row in sample)
    for model, count in Counter(row[3] for row in portfolio).items():
        assert abs(
            sample_model_counts[model] / len(sample) - count / len(portfolio)
        ) <= 2 / math.sqrt(len(sample))
