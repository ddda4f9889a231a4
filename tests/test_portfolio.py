"""Tests for the portfolio's business rules, with one minimal case per rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE
from fibreledger.stages.portfolio import (
    Enrichment,
    build_history_schema,
    monthly_portfolio,
)
from tests.feed_rows import (
    access,
    day,
    make_gmm_box,
    gmm_router,
    make_indicator,
    make_krtv_router,
    make_snapshot,
    values,
)

SINGLE_SERVICE_FEED_ROWS = {
    "customer_base": [make_snapshot()],
    "service_kpis": [make_indicator()],
}


def build_portfolio(feeds):
    return monthly_portfolio(
        feeds["customer_base"],
        Enrichment.from_feeds(feeds, DEFAULT_SCOPE),
        DEFAULT_SCOPE,
    )


@pytest.fixture
def portfolio(make_feeds):
    return lambda **overrides: build_portfolio(
        make_feeds(**SINGLE_SERVICE_FEED_ROWS | overrides)
    )


def test_keeps_latest_valid_date_per_month_in_period(portfolio):
    date_keys = [
        20240831,
        20240901,
        20240931,
        20241005,
        20241020,
        20241215,
        20241216,
        241105,
        None,
    ]
    actual = values(
        portfolio(customer_base=[make_snapshot(date_key) for date_key in date_keys]),
        "fecha_datos",
        "mes",
    )
    assert actual == [
        (20240901, day("09-01")),
        (20241020, day("10-01")),
        (20241215, day("12-01")),
    ]


def test_filters_apply_before_latest_snapshot_is_selected(portfolio):
    excluded_cases = [
        {"billing_type": "PREPAID"},
        {"daily": None},
        {"service_type": "broadband"},
        {"brand_ds": "ALBORA "},
    ]
    df = portfolio(
        customer_base=[
            make_snapshot(20240905),
            *(make_snapshot(20240920, **fields) for fields in excluded_cases),
        ]
    )
    assert values(df, "fecha_datos") == [20240905]


def test_services_with_colliding_concatenated_keys_are_deduplicated(portfolio):
    colliding = [
        make_snapshot(customer_id="C1", service_id="23"),
        make_snapshot(customer_id="C12", service_id="3"),
    ]
    assert values(portfolio(customer_base=colliding), "pk", "customer_id") == [
        ("ALBORAC123001", "C12")
    ]


def test_keeps_one_null_key_row_per_brand_group(portfolio):
    brands = ["ALBORA", "BRUMAR", "IBAIRA"]
    df = portfolio(
        customer_base=[make_snapshot(brand_ds=brand, phone_nm=None) for brand in brands]
    )
    assert values(df, "pk", "brand_ds") == [(None, "BRUMAR"), (None, "IBAIRA")]


def test_selects_max_router_and_set_top_box_model(portfolio):
    df = portfolio(
        routers_gmm=list(map(gmm_router, ["R1", "R2", None])),
        tv_gmm=[make_gmm_box("B1"), make_gmm_box("B0")],
    )
    assert values(
        df, "router_model_id", "device_type", "deco_model", "device_type2"
    ) == [("R2", "CPE", "B1", "STB")]


def test_period_end_filter_applies_to_set_top_boxes_but_not_routers(portfolio):
    after_period = {"data_day_dt": day("12-20")}
    df = portfolio(
        customer_base=[make_snapshot(20240905)],
        routers_gmm=[gmm_router(**after_period)],
        tv_gmm=[make_gmm_box(**after_period)],
    )
    assert values(df, "router_model_id", "deco_model") == [("R1", None)]


def test_router_join_is_case_insensitive_and_excludes_padded_codes_and_inactive_routers(
    portfolio,
):
    mismatches = [
        {"provcode_id": "PVÑ "},
        {"provcode_id": None},
        {"active_router_lg": False},
        {"active_router_lg": None},
    ]
    routers = [
        gmm_router("R1", provcode_id="PvÑ"),
        *(gmm_router("R9", provcode_id="PVÑ") | fields for fields in mismatches),
    ]
    df = portfolio(
        service_kpis=[make_indicator(fix_access=access("pVñ"))], routers_gmm=routers
    )
    assert values(df, "router_model_id", "provisioning_code", "provcode_id_router") == [
        ("R1", "pVñ", "PvÑ")
    ]


def test_router_without_model_has_null_device_type(portfolio):
    assert values(
        portfolio(routers_gmm=[gmm_router(None)]), "provcode_id_router", "device_type"
    ) == [("PV1", None)]


def test_keeps_service_without_fibre_access_or_integer_account_id(portfolio):
    df = portfolio(
        service_kpis=[make_indicator(fix_access=None, account_id="x")],
        routers_gmm=[gmm_router()],
    )
    assert values(
        df, "service_id_semantic", "account_id_semantic", "router_model_id"
    ) == [(10, None, None)]


def test_set_top_box_joins_without_matching_service(portfolio):
    df = portfolio(service_kpis=[], tv_gmm=[make_gmm_box()])
    assert values(df, "service_id_semantic", "device_type2") == [(None, "STB")]


def test_krtv_router_join_requires_matching_access_line(portfolio):
    df = portfolio(
        customer_base=[make_snapshot(brand_ds="IBAIRA")],
        service_kpis=[make_indicator(brand_ds="IBAIRA")],
        routers_krtv=[
            make_krtv_router("R1", iua="iua1"),
            make_krtv_router("R2", iua="IUA2"),
            make_krtv_router("R3", iua=None),
        ],
        routers_gmm=[gmm_router("R4", router_model_alias="Four")],
    )
    assert values(df, "router_model_id", "router_model_alias") == [("R1", None)]


def test_only_gmm_enriches_from_other_service_with_same_phone_number(portfolio):
    brands = ["ALBORA", "IBAIRA"]
    df = portfolio(
        customer_base=[make_snapshot(brand_ds=brand) for brand in brands],
        service_kpis=[
            make_indicator(brand_ds=brand, service_id=other_id)
            for brand in brands
            for other_id in ("010", "11")
        ],
    )
    assert values(df, "brand_ds", "service_id_semantic") == [
        ("ALBORA", 11),
        ("IBAIRA", None),
    ]


def test_unknown_snapshot_columns_pass_through(make_feeds):
    feeds = make_feeds(customer_base=[make_snapshot(20241201), make_snapshot(20241202)])
    extra_columns = {
        "tags": F.create_map(F.lit("day"), "fecha_datos"),
        "odd.name": F.lit([1.5]),
        "brand_group": F.lit("own"),
    }
    extended_df = feeds["customer_base"].withColumns(extra_columns)
    df = build_portfolio(feeds.replacing(customer_base=extended_df))
    assert df.schema.simpleString() == build_history_schema(extended_df).simpleString()
    assert values(df, "tags", "`odd.name`", "brand_group") == [
        ({"day": 20241202}, [1.5], "own")
    ]


def test_accepts_int_or_string_ids_and_dates_with_case_insensitive_column_names(
    make_feeds,
):
    feeds = make_feeds(
        customer_base=[make_snapshot(brand_ds="IBAIRA")],
        service_kpis=[make_indicator(brand_ds="IBAIRA")],
    )
    cast_columns = {
        "FECHA_DATOS": F.col("fecha_datos").cast("string"),
        "SERVICE_ID": F.col("service_id").cast("int"),
    }
    df = build_portfolio(
        feeds.replacing(customer_base=feeds["customer_base"].withColumns(cast_columns))
    )
    assert values(df, "mes", "pk", "account_id_semantic") == [
        (day("12-01"), "IBAIRAC110001", 50)
    ]


def test_rejects_snapshot_column_colliding_with_enrichment_column(make_feeds):
    feeds = make_feeds()
    with pytest.raises(ValueError, match="remote_id"):
        build_portfolio(
            feeds.replacing(
                customer_base=feeds["customer_base"].withColumn("REMOTE_ID", F.lit(1))
            )
        )
