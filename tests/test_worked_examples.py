"""Edge-case tests for data quality checks and reports, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from fibreledger.cli import available_queries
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
    write_feeds,
)

SEP = day("09-01")
OCT = day("10-01")
NOV = day("11-01")
DEC = day("12-01")
PK = "ALBORAC110001"
LATE_ARRIVAL = {"loaded_at": at("12-08")}

# Maps each query name to a function returning (input rows by feed, expected rows).
EXAMPLES = {}


def example(case):
    EXAMPLES[case.__name__] = case
    return case


def make_household_feeds(*router_models, boxes=(), **columns):
    """Build feeds with one customer per router model (IDs 0, 1, ...), each with one December service."""
    customer_ids = [str(i) for i in range(len(router_models))]
    overrides = [
        {name: column[i] for name, column in columns.items()}
        for i in range(len(router_models))
    ]
    return {
        "customer_base": [
            make_snapshot(customer_id=cid, **fields)
            for cid, fields in zip(customer_ids, overrides)
        ],
        "service_kpis": [
            make_indicator(customer_id=cid, fix_access=access(cid, **fields))
            for cid, fields in zip(customer_ids, overrides)
        ],
        "routers_gmm": [
            gmm_router(model, provcode_id=cid, **fields)
            for cid, model, fields in zip(customer_ids, router_models, overrides)
        ],
        "tv_gmm": [
            make_gmm_box(model, customer_id=cid)
            for cid, model in zip(customer_ids, boxes)
        ],
    }


def to_decimal_fees(*amounts):
    return [amount and Decimal(amount) for amount in amounts]


@example
def base_kpi_reconciliation():
    snapshots = [
        make_snapshot(),
        make_snapshot(),
        make_snapshot(service_id="11"),
        make_snapshot(service_id=None),
    ]
    periods = {"10": "12-15", "010": "12-01", "11": "12-16"}
    indicators = [
        make_indicator(service_id=service_id, period=day(period))
        for service_id, period in periods.items()
    ]
    return {"customer_base": snapshots, "service_kpis": indicators}, [
        ("ALBORA", DEC, 1, 1, 1, 1 / 3)
    ]


@example
def enrichment_ambiguity():
    feeds = make_household_feeds("R1", "R1", "R1", boxes=["B1", "B1"])
    feeds["routers_gmm"] += [
        gmm_router("r1", provcode_id="0"),
        gmm_router(None, provcode_id="2"),
    ]
    feeds["tv_gmm"] += [make_gmm_box("B2", customer_id="1")]
    return feeds, [
        ("ALBORA010001", DEC, "ALBORA", 2, 1, 2, 1),
        ("ALBORA110001", DEC, "ALBORA", 1, 1, 1, 2),
    ]


@example
def feed_volume_anomalies():
    daily_counts = {**dict.fromkeys(range(1, 12), 4), 12: 2, 13: 6, 14: 7, 15: 1}
    rows = [
        make_gmm_box(data_day_dt=day(f"12-{day_of_month:02d}"))
        for day_of_month, count in daily_counts.items()
        for _ in range(count)
    ]
    anomalies = [(day("12-14"), 7, 4, "high"), (day("12-15"), 1, 4, "low")]
    return {"tv_gmm": rows}, [("tv_gmm", "ALBORA", *row) for row in anomalies]


@example
def history_drift():
    existing_rows = [
        make_snapshot(20241130),
        make_snapshot(),
        make_snapshot(phone_nm=None),
    ]
    late_rows = [
        make_snapshot(20241130, customer_id="C2", **LATE_ARRIVAL),
        make_snapshot(20241210, **LATE_ARRIVAL),
    ]
    feeds = {
        "customer_base": existing_rows + late_rows,
        "tv_gmm": [make_gmm_box(**LATE_ARRIVAL)],
    }
    return feeds, [("gmm", NOV, 1, 2, 1, 0, 1, 0), ("gmm", DEC, 3, 2, 0, 1, 0, 1)]


@example
def late_snapshot_losses():
    arrivals = [
        (20241129, "10", "12-03"),
        (20241130, "10", "12-01"),
        (20241130, "11", "11-30T23:59:59"),
    ]
    arrivals += [(20241130, "11", "12-01")]
    rows = [
        make_snapshot(date_key, service_id=service_id, loaded_at=at(load_time))
        for date_key, service_id, load_time in arrivals
    ]
    return {"customer_base": rows}, [
        (PK, NOV, 2, at("12-01").astimezone().replace(tzinfo=None), 1)
    ]


@example
def merge_change_log():
    feeds = make_household_feeds(None, None, remote_id=["PORT", "PORT"])
    feeds["service_kpis"] += [
        make_indicator(
            customer_id="0", account_id="51", fix_access=access("0"), **LATE_ARRIVAL
        )
    ]
    feeds["customer_base"] += [
        make_snapshot(20241210, customer_id="1", plan_id=2, **LATE_ARRIVAL),
        make_snapshot(phone_nm=None),
    ]
    return feeds, [
        ("gmm", None, "insert", [], 0),
        ("gmm", "ALBORA010001", "update", ["account_id_semantic", "remote_id"], 1),
        ("gmm", "ALBORA110001", "unchanged", [], 0),
    ]


@example
def null_key_losses():
    rows = [
        make_snapshot(phone_nm=""),
        make_snapshot(phone_nm=None),
        make_snapshot(customer_id=None, service_id=None),
    ]
    rows += [make_snapshot(service_id="11", phone_nm=None)] * 2
    return {"customer_base": rows}, [("ALBORA", DEC, 4, 1, 1, 3, 1)]


@example
def orphan_routers():
    readings = [
        gmm_router(provcode_id="pv1"),
        gmm_router(provcode_id="PV2", active_router_lg=False),
    ]
    readings += [gmm_router(provcode_id="pv1 ")] * 2 + [
        gmm_router(None, provcode_id="PV1 ", data_day_dt=SEP)
    ]
    indicators = [
        make_indicator(brand_ds="OTHER"),
        make_indicator(kpi="adds", fix_access=access("PV1 ")),
    ]
    return {"routers_gmm": readings, "service_kpis": indicators}, [
        ("gmm", "PV1 ", SEP, day("09-10"), 2, 1)
    ]


@example
def portfolio_filter_funnel():
    rows = [
        make_snapshot(20240931, daily=False),
        make_snapshot(20241216),
        make_snapshot(daily=None, billing_type="PREPAID"),
    ]
    rows += [
        make_snapshot(billing_type="postpaid"),
        make_snapshot(service_type=None),
        *[make_snapshot()] * 3,
        make_snapshot(brand_ds=None),
    ]
    drop_reasons = [
        "no_date",
        "not_broadband",
        "not_daily",
        "not_postpaid",
        "outside_period",
    ]
    expected = [("ALBORA", outcome, 1, 1, 1 / 8) for outcome in drop_reasons] + [
        ("ALBORA", "qualifies", 3, 1, 3 / 8)
    ]
    return {"customer_base": rows}, [(None, "unlisted_brand", 1, 1, 1.0), *expected]


@example
def portfolio_router_as_of():
    readings = [("R1", "10-31"), ("R2", "10-31"), ("R3", "11-01"), (None, "11-02")]
    feeds = {
        "customer_base": [
            make_snapshot(20240930),
            make_snapshot(20241031),
            make_snapshot(20241130),
        ],
        "service_kpis": [make_indicator()],
        "routers_gmm": [
            gmm_router(model, data_day_dt=day(month_day))
            for model, month_day in readings
        ],
    }
    expected = [
        (SEP, None, None, True),
        (OCT, "R2", day("10-31"), True),
        (NOV, "R3", NOV, False),
    ]
    return feeds, [(PK, month, "R3", *as_of) for month, *as_of in expected]


@example
def router_match_diagnosis():
    reasons = {
        None: "no_code",
        "A": "matched",
        "B": "no_model",
        "C": "inactive",
        "D": "padded_code",
        "E": "unseen",
    }
    readings = [
        gmm_router(provcode_id="a"),
        gmm_router(None, provcode_id="B"),
        gmm_router(provcode_id=" D"),
    ]
    feeds = {
        "service_kpis": [
            *(make_indicator(fix_access=access(code)) for code in reasons),
            make_indicator(brand_ds="J"),
        ],
        "routers_gmm": [*readings, gmm_router(provcode_id="C", active_router_lg=None)],
        "routers_krtv": [
            make_krtv_router(iua="IUA2"),
            make_krtv_router(provcode_id="E"),
        ],
    }
    expected = [
        ("ALBORA", "10", code, "IUA1", reason) for code, reason in reasons.items()
    ]
    return feeds, [*expected, ("J", "10", "PV1", "IUA1", "iua_differs")]


@example
def router_owner_mismatches():
    owners = [
        (" c1", "09-01"),
        (None, "09-02"),
        ("c2", "09-03"),
        ("C2 ", "09-04"),
        ("C2", "08-31"),
    ]
    readings = [
        gmm_router(customer_id=owner, data_day_dt=day(month_day))
        for owner, month_day in owners
    ]
    expected = [
        ("gmm", "PV1", "ALBORA", "C1", "ALBORA", "C2", day("09-03"), day("09-04"))
    ]
    return {"service_kpis": [make_indicator()] * 2, "routers_gmm": readings}, expected


@example
def service_key_collisions():
    rows = [
        make_snapshot(),
        make_snapshot(20241202),
        make_snapshot(customer_id="C11", service_id="0"),
        make_snapshot(20241130),
    ]
    services = [
        ("C1", "10", "001", 20241202, 2, True),
        ("C11", "0", "001", 20241201, 2, False),
    ]
    return {"customer_base": rows}, [
        (PK, DEC, "ALBORA", *service) for service in services
    ]


@example
def numbered_snapshots():
    rows = [
        make_snapshot(),
        make_snapshot(),
        make_snapshot(customer_id="C11", service_id="0"),
        make_snapshot(customer_id=None),
    ]
    rows += [make_snapshot(phone_nm=None), make_snapshot(phone_nm=None, service_id="9")]
    null_key_rows = [
        (None, "10", "001", 3, 3),
        ("C1", "10", None, 2, 3),
        ("C1", "9", None, 1, 3),
    ]
    expected_by_pk = {
        None: null_key_rows,
        PK: [("C1", "10", "001", 2, 2), ("C11", "0", "001", 1, 2)],
    }
    return {"customer_base": rows}, [
        ("gmm", pk, DEC, 20241201, "ALBORA", *row)
        for pk in expected_by_pk
        for row in expected_by_pk[pk]
    ]


@example
def churn_by_device():
    feeds = make_household_feeds(
        "R1", "R1", None, None, boxes=["B1", "B1"], fecha_datos=[20241130] * 4
    )
    feeds["customer_base"] += [
        make_snapshot(customer_id="0", phone_nm="new"),
        *(make_snapshot(customer_id=cid) for cid in "123"),
    ]
    feeds["customer_base"] += [make_snapshot(20241031, customer_id="3")]
    november_rows = [
        (NOV, None, False, 2, 0, 0.0, 0.0),
        (NOV, "R1", True, 2, 1, 0.5, 2.0),
    ]
    return feeds, [(OCT, None, False, 1, 0, 0.0, None), *november_rows]


@example
def customer_device_summary():
    feeds = make_household_feeds(
        "R1", None, boxes=["b1"], monthly_fee=to_decimal_fees("9.50", None)
    )
    mobile_fields = {
        "customer_id": "0",
        "service_type": "MOBILE",
        "billing_type": "PREPAID",
    }
    feeds["customer_base"] += [make_snapshot(**mobile_fields)] * 2 + [
        make_snapshot(20241130, service_id="11", **mobile_fields)
    ]
    feeds["tv_gmm"] += [make_gmm_box("B2", customer_id="0")]
    return feeds, [
        ("ALBORA", "0", 1, Decimal("9.50"), ["R1"], ["B2", "b1"], 1),
        ("ALBORA", "1", 1, 0, [], [], 0),
    ]


@example
def device_coverage_rollup():
    feeds = make_household_feeds("R1", None, boxes=["B1", "B1"])
    feeds["customer_base"] += [
        make_snapshot(brand_ds="J", customer_id="0", phone_nm=phone)
        for phone in ("1", "2", None)
    ]
    gmm_metrics = (2, 2, 2, 1, 2, 1, 0.5)
    krtv_metrics = (2, 1, 0, 0, 0, 0, 0.0)
    brand_rows = [
        (DEC, "brand", "gmm", "ALBORA", *gmm_metrics),
        (DEC, "brand", "krtv", "J", *krtv_metrics),
    ]
    group_rows = [
        (DEC, "group", "gmm", None, *gmm_metrics),
        (DEC, "group", "krtv", None, *krtv_metrics),
    ]
    return feeds, [
        *brand_rows,
        *group_rows,
        (DEC, "total", None, None, 4, 3, 2, 1, 2, 1, 0.25),
    ]


@example
def device_pair_mix():
    feeds = make_household_feeds(
        "R1", "R1", "R2", "R2", None, "R1", boxes=["B1", "B2", "B2", "B2", "B1"]
    )
    pairs = [
        ("R1", "B1", 1, 1, 0.5, 2.0),
        ("R1", "B2", 1, 1, 0.5, 2 / 3),
        ("R2", "B2", 2, 2, 1.0, 4 / 3),
    ]
    return feeds, [("gmm", *pair) for pair in pairs]


@example
def footprint_wifi_cube():
    feeds = make_household_feeds(
        "R1",
        "R1",
        territoryowner=["NORTH", None],
        monthly_fee=to_decimal_fees("-4", None),
    )
    territory_cells = [
        (grouping_id, *cell)
        for grouping_id in range(4)
        for cell in ((None, 1, 0), ("NORTH", 1, -4))
    ]
    cells = territory_cells + [
        (grouping_id, None, 2, -4) for grouping_id in range(4, 8)
    ]
    return feeds, [
        (DEC, grouping_id, territory, None, None, count, count, fee)
        for grouping_id, territory, count, fee in cells
    ]


@example
def outdated_router_services():
    feeds = make_household_feeds(
        "R1",
        "r1",
        "R1",
        "R2",
        None,
        router_model_wifi_type=["wifi4", None, "WIFI6", None, "WIFI4"],
    )
    outdated = [("0", "R1", "reading"), ("1", "r1", "catalog")]
    return feeds, [
        (f"ALBORA{cid}10001", "ALBORA", cid, "10", None, None, model, source, 30)
        for cid, model, source in outdated
    ]


@example
def router_model_share():
    feeds = make_household_feeds(
        "R1", "R1", "R2", "r2", None, fecha_datos=[20241031] * 5
    )
    feeds["customer_base"] += [
        make_snapshot(20240930, customer_id="0"),
        make_snapshot(customer_id="0"),
    ]
    october_rows = [
        (OCT, "R1", 2, 0.5, 1, 1),
        (OCT, "R2", 1, 0.25, 2, 1),
        (OCT, "r2", 1, 0.25, 2, 1),
    ]
    expected = [(SEP, "R1", 1, 1.0, 1, None), *october_rows, (DEC, "R1", 1, 1.0, 1, 1)]
    return feeds, [(month, "ALBORA", *row) for month, *row in expected]


@example
def upgrade_priority_buildings():
    building_a = "A" * 17
    building_b = "B" * 17
    building_c = "C" * 17
    feeds = make_household_feeds(
        *["R1"] * 5,
        territoryowner=["NORTH"] * 5,
        gescal37=[
            building_a,
            f"{building_b} 1",
            f"{building_b} 2",
            building_c,
            building_a[:16],
        ],
        router_model_wifi_type=["WIFI4", "WIFI4", "WIFI6", "WIFI6", "WIFI4"],
        monthly_fee=to_decimal_fees(None, "5", "7", "9", "9"),
    )
    return feeds, [("NORTH", 1, building_b, 2, 1, 5), ("NORTH", 2, building_a, 1, 1, 0)]


@example
def new_customer_gap():
    feeds = make_household_feeds(
        *("R5", "R6", None, "r4", None, "R5"),
        router_model_wifi_type=["WIFI5", "WIFI6", None, "WIFI4", None, "WIFI5"],
        activation_dt=[SEP] * 3 + [day("08-31")] * 3,
        monthly_fee=to_decimal_fees("20", "40", "-1", None, "20.01", "20"),
    )
    gaps = [
        ("3", None, 20, "r4", 4, 5, False, True),
        ("4", Decimal("20.01"), 20, None, None, 5, True, False),
    ]
    return feeds, [
        (f"ALBORA{cid}10001", "ALBORA", cid, 1, day("08-31"), *gap)
        for cid, *gap in gaps
    ]


@example
def unbilled_services():
    period_codes = [
        ("09-30", "PV1"),
        ("10-31", "PV1"),
        ("10-31", "pv2"),
        ("11-30", "PV1"),
    ]
    feeds = {
        "customer_base": [
            make_snapshot(20240915, service_id="010", brand_ds="OTHER", daily=False),
            make_snapshot(20241032),
        ],
        "service_kpis": [
            make_indicator(
                service_id="0010", period=day(month_end), fix_access=access(code)
            )
            for month_end, code in period_codes
        ],
        "routers_gmm": [
            gmm_router(data_day_dt=day(month_day))
            for month_day in ("09-10", "10-01", "10-31", "10-31")
        ],
        "routers_krtv": [
            make_krtv_router(provcode_id="PV2", data_day_dt=day(month_day))
            for month_day in ("10-01", "10-02")
        ],
    }
    return feeds, [("ALBORA", "10", OCT, 3, SEP)]


@example
def fee_outliers():
    feeds = make_household_feeds(
        *["R1"] * 5, monthly_fee=to_decimal_fees("30", "30", "299.99", "300", "-0.01")
    )
    outliers = [("3", 300, "inflated"), ("4", Decimal("-0.01"), "negative")]
    return feeds, [
        (f"ALBORA{cid}10001", DEC, "ALBORA", 1, fee, 30, reason)
        for cid, fee, reason in outliers
    ]


@example
def ignored_snapshot_corrections():
    rows = [
        make_snapshot(plan_id=2),
        make_snapshot(**LATE_ARRIVAL),
        make_snapshot(20241130),
        make_snapshot(20241130, plan_id=2, **LATE_ARRIVAL),
    ]
    return {"customer_base": rows}, [
        (PK, DEC, 20241201, 2, 30, 1, 30, at("12-08").astimezone().replace(tzinfo=None))
    ]


@example
def brand_spelling_suggestions():
    rows = [
        make_snapshot(brand_ds=brand)
        for brand in ("ALBORA", "DUNAVELL", "DUNAVELL", "K", "j ")
    ]
    expected = [
        ("DUNAVELL", 2, 1, "DUNAVEL", 1),
        ("K", 1, 1, None, None),
        ("j ", 1, 1, "J", 0),
    ]
    return {
        "customer_base": [*rows, make_snapshot(brand_ds="ALBOR", daily=False)]
    }, expected


@example
def misrouted_routers():
    readings = [
        gmm_router(brand_ds="IBAIRA", provcode_id=code)
        for code in ("pv1", "PV2", "pv2")
    ]
    feeds = {
        "routers_gmm": [*readings, gmm_router(brand_ds="OTHER")],
        "routers_krtv": [make_krtv_router()],
    }
    return feeds, [("PV2", "IBAIRA", "krtv", 2, day("09-10"), day("09-10"))]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since each spends most of its time in single-threaded query planning."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_feeds(tmp_path_factory.mktemp(name), **EXAMPLES[name]()[0])
        for name in query_names
    }
    queries = available_queries()
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query_name: values(
                    queries[query_name](spark, input_dirs[query_name])
                ),
                name,
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name]()[1]
