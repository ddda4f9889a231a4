"""Report tests on small inputs with hand-calculated expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fibreledger.models.queries import router_fleet_projection, router_survival
from fibreledger.reports import queries
from tests.feed_rows import (
    access,
    at,
    day,
    make_gmm_box,
    gmm_router,
    make_indicator,
    make_snapshot,
    values,
)


def readings(provcode_id, **models_by_day):
    """Build GMM router readings, e.g. ``readings("PV1", d0901="A")`` for one reading of model A on 1 September."""
    models_by_date = {
        day(f"{name[1:3]}-{name[3:]}"): model for name, model in models_by_day.items()
    }
    return [
        gmm_router(model, provcode_id=provcode_id, data_day_dt=reading_date)
        for reading_date, model in models_by_date.items()
    ]


def test_portfolio_movements_distinguish_new_returning_and_repriced_services(
    spark, feeds_dir
):
    fees_by_service = {
        "steady": {20240930: 10, 20241031: 12, 20241130: 12},
        "paused": {20240930: 20, 20241130: 25},
        "new": {20241031: 30},
    }
    rows = [
        make_snapshot(date_key, service_id=service_id, monthly_fee=Decimal(fee))
        for service_id, fees_by_date in fees_by_service.items()
        for date_key, fee in fees_by_date.items()
    ]
    assert [
        row[1:]
        for row in values(
            queries.portfolio_movements(spark, feeds_dir(customer_base=rows))
        )
    ] == [
        (day("10-01"), 2, 1, 0, 1, 2, 30, 30, 20, 2, 42),
        (day("11-01"), 2, 0, 1, 1, 2, 42, 25, 30, 0, 37),
        (day("12-01"), 2, 0, 0, 2, 0, 37, 0, 37, 0, 0),
    ]


def test_returning_service_is_present_but_not_continuously_retained(spark, feeds_dir):
    cohort_df = queries.cohort_retention(
        spark,
        feeds_dir(customer_base=[make_snapshot(20241001), make_snapshot(20241201)]),
    )
    assert [row[1:] for row in values(cohort_df, "mes", "present", "unbroken")] == [
        (1, 1),
        (0, 0),
        (1, 0),
    ]


def test_validity_range_ends_on_missing_service_but_spans_days_without_snapshots(
    spark, feeds_dir
):
    rows = [
        make_snapshot(20241201),
        make_snapshot(20241205),
        make_snapshot(20241206, service_id="other"),
        make_snapshot(20241207),
    ]
    ranges_df = queries.service_validity_ranges(
        spark, feeds_dir(customer_base=rows)
    ).filter("pk = 'ALBORAC110001'")
    assert values(
        ranges_df, "valid_from", "valid_to", "snapshot_days", "is_current"
    ) == [
        (day("12-01"), day("12-05"), 2, False),
        (day("12-07"), day("12-07"), 1, True),
    ]


def test_change_feed_uses_latest_loaded_snapshot_per_day(spark, feeds_dir):
    same_day_rows = [
        make_snapshot(20241202, plan_id=9),
        make_snapshot(20241202, plan_id=2, loaded_at=at("12-09")),
    ]
    rows = [
        make_snapshot(20241201),
        *same_day_rows,
        make_snapshot(20241205, service_id="other"),
    ]
    changes_df = queries.snapshot_change_feed(spark, feeds_dir(customer_base=rows))
    assert values(
        changes_df, "service_id", "snapshot_day", "change_type", "plan_id"
    ) == [
        ("10", day("12-02"), "update", 2),
        ("10", day("12-05"), "delete", None),
        ("other", day("12-05"), "insert", 1),
    ]


def test_brand_migrations_exclude_adds_with_same_service_id(spark, feeds_dir):
    def make_event(kpi, service_id, brand, month_day):
        return make_indicator(
            kpi=kpi,
            service_id=service_id,
            brand_ds=brand,
            period=day(month_day),
            fix_access=access(gescal37="x"),
        )

    rows = [
        make_event("churn", "1", "A", "09-01"),
        make_event("churn", "3", "A", "08-03"),
    ]
    rows += [
        make_event("adds", "1", "A", "09-03"),
        make_event("adds", "1", "B", "09-03"),
        make_event("adds", "2", "C", "09-03"),
    ]
    assert values(queries.brand_migrations(spark, feeds_dir(service_kpis=rows))) == [
        (day("08-01"), "A", None, 1, None),
        (day("09-01"), "A", "C", 1, 2.0),
    ]


def test_reverting_to_previous_model_counts_as_swap(spark, feeds_dir):
    input_dir = feeds_dir(
        routers_gmm=readings(
            "PV1", d0901="A", d0905="A", d0906=None, d0911="B", d0914="A"
        )
    )
    assert [row[2:] for row in values(queries.router_swaps(spark, input_dir))] == [
        (day("09-11"), "A", "B", day("09-05"), 10),
        (day("09-14"), "B", "A", day("09-11"), 3),
    ]


def test_rolling_windows_count_distinct_lines(spark, feeds_dir):
    input_dir = feeds_dir(routers_gmm=readings("PV1", d0901="A", d0903="A"))
    counts = {
        row[2]: row[3:]
        for row in values(queries.active_lines_rolling(spark, input_dir))
    }
    expected = {
        "09-03": (1, 1, 1),
        "09-09": (0, 1, 1),
        "09-10": (0, 0, 1),
        "09-30": (0, 0, 1),
        "10-01": (0, 0, 0),
    }
    assert (
        len(counts) == 106
        and {month_day: counts[day(month_day)] for month_day in expected} == expected
    )


def test_silent_days_are_measured_as_of_snapshot_date(spark, feeds_dir):
    input_dir = feeds_dir(
        customer_base=[
            make_snapshot(20241201, service_id="20 days"),
            make_snapshot(20241202, service_id="21 days"),
        ],
        service_kpis=[make_indicator()],
        routers_gmm=readings("PV1", d0901="A", d1111="A", d1203="A"),
    )
    assert values(
        queries.silent_routers(spark, input_dir), "last_reading_day", "silent_days"
    ) == [(day("11-11"), 21)]


def test_unreturned_routers_exclude_lines_with_subsequent_service(spark, feeds_dir):
    churn_events = [
        make_indicator(kpi="churn", period=day("10-01"), fix_access=access(code))
        for code in ("PV1", "PV2")
    ]
    input_dir = feeds_dir(
        service_kpis=[
            *churn_events,
            make_indicator(kpi="adds", period=day("10-02"), fix_access=access("PV2")),
        ],
        routers_gmm=readings("PV1", d1015="A", d1016="A") + readings("PV2", d1016="A"),
    )
    assert values(queries.unreturned_routers(spark, input_dir)) == [
        ("gmm", "PV1", day("10-01"), 1, day("10-16"))
    ]


def test_set_top_box_fleet_tracks_model_replacement(spark, feeds_dir):
    box_readings = [("old", "10-05"), ("old", "11-02"), ("new", "11-20")]
    input_dir = feeds_dir(
        tv_gmm=[
            make_gmm_box(model, data_day_dt=day(month_day))
            for model, month_day in box_readings
        ]
    )
    assert [row[2:] for row in values(queries.set_top_box_fleet(spark, input_dir))] == [
        ("new", day("11-01"), 1, 1, 0, 1),
        ("new", day("12-01"), 0, 0, 1, 0),
        ("old", day("10-01"), 1, 1, 0, 0),
        ("old", day("11-01"), 1, 0, 0, 1),
        ("old", day("12-01"), 0, 0, 1, 0),
    ]


def test_survival_censors_lines_without_swap_at_last_reading(spark, feeds_dir):
    rows = readings("1", d0901="A", d0903="B") + readings("2", d0901="A", d0904="A")
    rows += readings("3", d0901="A", d0906="B") + readings("4", d0901="A", d0910="A")
    curve = values(
        router_survival(spark, feeds_dir(routers_gmm=rows)),
        "duration_days",
        "at_risk",
        "survival",
    )
    assert curve == [(2, 4, 0.75), (5, 2, 0.375)]


def test_fleet_projection_applies_monthly_transition_probabilities(spark, feeds_dir):
    rows = (
        readings("1", d1110="A", d1210="A")
        + readings("2", d1110="A", d1210="B")
        + readings("3", d0910="C")
    )
    projected = values(router_fleet_projection(spark, feeds_dir(routers_gmm=rows)))
    model_a_counts = [0.5**months for months in range(13)]
    assert [row[3] for row in projected] == pytest.approx(
        [*model_a_counts, *(2 - count for count in model_a_counts), *[0] * 13]
    )
