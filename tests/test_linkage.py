from __future__ import annotations

import random
from datetime import timedelta

import pytest

from fibreledger.linkage import queries
from fibreledger.linkage.stray_routers import MATCH_FIELD_WEIGHTS
from tests.feed_rows import (
    access,
    day,
    gmm_router,
    make_indicator,
    make_krtv_router,
    values,
)


def test_households_link_transitively_across_attributes(spark, feeds_dir):
    input_dir = feeds_dir(
        service_kpis=[
            make_indicator(brand_ds="J", customer_id="A", phone_nm="1"),
            make_indicator(
                customer_id="B", phone_nm="1", fix_access=access(gescal37="home")
            ),
            make_indicator(
                customer_id="C", phone_nm="", fix_access=access(gescal37="home")
            ),
            make_indicator(
                customer_id="E", phone_nm="", fix_access=access(gescal37="1")
            ),
            make_indicator(customer_id=None, phone_nm="1"),
        ],
        routers_gmm=[
            gmm_router(customer_id=customer, identity_ds="ID") for customer in "CD"
        ],
    )
    household_members = [("ALBORA", "B"), ("ALBORA", "C"), ("ALBORA", "D"), ("J", "A")]
    expected = [
        *((*member, "ALBORA", "B", 4, 2) for member in household_members),
        ("ALBORA", "E", "ALBORA", "E", 1, 1),
    ]
    assert values(queries.household_groups(spark, input_dir)) == sorted(expected)


def test_lineage_requires_older_service_churned_within_thirty_days(spark, feeds_dir):
    day_offsets = {
        "churn": {"a": 0, "b": 40, "c": 40},
        "adds": {"b": 30, "c": 40, "d": 71},
    }
    events = [
        make_indicator(
            service_id=service, kpi=kpi, period=day("09-01") + timedelta(days=days)
        )
        for kpi, services in day_offsets.items()
        for service, days in services.items()
    ]
    lineage_df = queries.service_lineage(spark, feeds_dir(service_kpis=events))
    assert values(lineage_df) == [
        ("a", None, "a", 0),
        ("b", "a", "a", 1),
        ("c", "b", "a", 2),
        ("d", None, "d", 0),
    ]


def test_fuzzy_matches_codes_only_within_same_feed(spark, feeds_dir):
    cases = {
        "padded": ("PV5510", "pv5510 ", "medium"),
        "misread": ("PV0123", "PVO123", "medium"),
        "punctuated": ("PV0440", "PV-0-44O", "medium"),
        "wrong digit": ("PV666666", "PV666766", "low"),
        "missing digit": ("PV789789", "PV78989", "low"),
        "swapped digits": ("PV224422", "PV242422", "low"),
        "other prefix": ("PV3838", "AB3838", "none"),
        "placeholder": ("PENDING", "PENDING ", "none"),
    }
    codes = {service: case[0] for service, case in cases.items()} | {
        "other feed": "PV9191",
        "matched": "PV7070",
    }
    input_dir = feeds_dir(
        service_kpis=[
            *(
                make_indicator(service_id=service, fix_access=access(code, iua=None))
                for service, code in codes.items()
            ),
            make_indicator(service_id="matched", fix_access=None),
        ],
        routers_gmm=[
            gmm_router(provcode_id=case[1], customer_id=None)
            for case in [*cases.values(), (None, "PV7070")]
        ],
        routers_krtv=[make_krtv_router(provcode_id="PV9191 ")],
    )
    expected = [
        (service, None if confidence == "none" else code.upper(), confidence)
        for service, (_, code, confidence) in cases.items()
    ]
    actual = values(
        queries.router_probable_matches(spark, input_dir),
        "service_id",
        "router_line_code",
        "confidence",
    )
    assert actual == sorted([*expected, ("other feed", None, "none")])


@pytest.mark.parametrize(("services", "routers"), [(1, 2), (2, 1), (3, 3)])
def test_wholesale_customer_id_alone_yields_no_match(
    spark, feeds_dir, services, routers
):
    input_dir = feeds_dir(
        service_kpis=[
            make_indicator(service_id=str(number), fix_access=access(f"S{number}"))
            for number in range(services)
        ],
        routers_gmm=[gmm_router(provcode_id=" " * number) for number in range(routers)],
    )
    matches = values(
        queries.router_probable_matches(spark, input_dir),
        "router_line_code",
        "score",
        "confidence",
    )
    assert matches == [(None, 0, "none")] * services


def test_confidence_is_low_when_router_matches_another_service_better(spark, feeds_dir):
    services = [
        make_indicator(service_id=code, fix_access=access(code))
        for code in ("PV1", "PV2")
    ]
    input_dir = feeds_dir(
        service_kpis=services, routers_gmm=[gmm_router(provcode_id="PV1 ")]
    )
    matches = values(
        queries.router_probable_matches(spark, input_dir),
        "service_id",
        "agrees_on",
        "confidence",
    )
    assert matches == [
        ("PV1", ["code", "customer"], "high"),
        ("PV2", ["customer"], "low"),
    ]


def test_probable_matches_agree_with_brute_force_comparison(spark, feeds_dir):
    rng = random.Random(5)
    field_names = ["code", "work_order", "port", "customer"]

    def generate_records(count):
        return [
            [rng.choice([None, *"2345678"]) for _ in field_names] for _ in range(count)
        ]

    def get_matching_fields(service, router):
        return [
            name
            for name, left, right in zip(field_names, service, router)
            if left and left == right
        ]

    def score_pair(service, router):
        return sum(map(MATCH_FIELD_WEIGHTS.get, get_matching_fields(service, router)))

    services = {
        str(number): record for number, record in enumerate(generate_records(60))
    }
    routers = {
        "-" * number + (record[0] or ""): record
        for number, record in enumerate(generate_records(25), 1)
    }
    indicators = [
        make_indicator(
            service_id=service,
            customer_id=customer,
            fix_access=access(code, workorderid=work_order, remote_id=port),
        )
        for service, (code, work_order, port, customer) in services.items()
    ]
    readings = [
        gmm_router(
            provcode_id=code,
            customer_id=customer,
            workorder_id=work_order,
            remote_id=port,
        )
        for code, (_, work_order, port, customer) in routers.items()
    ]
    input_dir = feeds_dir(service_kpis=indicators, routers_gmm=readings * 2)
    matches = queries.router_probable_matches(spark, input_dir).collect()
    assert sorted(match.service_id for match in matches) == sorted(services)
    for match in matches:
        service = services[match.service_id]
        best_router = max(
            routers.values(),
            key=lambda router: (
                score_pair(service, router),
                len(get_matching_fields(service, router)),
            ),
        )
        if match.router_line_code:
            assert (
                match.score
                == score_pair(service, best_router)
                == score_pair(service, routers[match.router_line_code])
            )
        else:
            assert (
                match.score == 0 and len(get_matching_fields(service, best_router)) <= 1
            )
    assert sum(match.score > 0 for match in matches) > 30
