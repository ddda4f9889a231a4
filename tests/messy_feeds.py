"""Random synthetic test feeds with low-cardinality values, so that key collisions and ties are frequent."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from typing import Any

from tests.feed_rows import Row, day

BRANDS = ["ALBORA"] * 4 + ["J"] * 3 + ["JARALTA", "DUNAVEL", "DUNAVELL", "albora", "J "]
CUSTOMERS = ["C1"] * 4 + ["C12", "C12", "ARALTAC1", "C2", "c1", "C2 ", ""]
SERVICES = ["23", "23", "3", "3", "023", "4", "L-5", "1" * 19, "7\n", ""]
PHONES = ["001", "001", "002", ""]
CODES = [
    "PV1",
    "pv1",
    "PV1 ",
    "PVñ",
    "PVÑ",
    " PV2",
    "",
    *(f"PV{number}" for number in range(2, 30)),
]
MODELS = ["R1", "r1", "R2", "R3", "", "￮", "\U0001f4f6"]
SNAPSHOT_DAYS = "08-31 09-01 09-15 09-30 10-06 10-31 11-10 11-29 11-30 12-01 12-07 12-08 12-15 12-16".split()
EDGE_CASE_COMPACT_DATES = [
    20240931,
    20241100,
    241105,
    0,
    -20240901,
    202409011,
    15821010,
    99991231,
]
SENTINEL_DATES = [date.min, date.max]


def generate_messy_rows(seed: int) -> dict[str, list[Row]]:
    rng = random.Random(seed)

    def pick_or_null(*choices: Any) -> Any:
        return None if rng.random() < 0.04 else rng.choice(choices)

    def make_dated_row(date_column: str, **columns: Any) -> Row:
        if date_column == "fecha_datos":
            event_date = day(rng.choice(SNAPSHOT_DAYS))
            date_value = pick_or_null(
                *[int(f"{event_date:%Y%m%d}")] * 80, *EDGE_CASE_COMPACT_DATES
            )
        else:
            event_date = day("08-25") + timedelta(
                days=rng.choice([rng.randrange(135), rng.randrange(60, 70)])
            )
            date_value = pick_or_null(*[event_date] * 100, *SENTINEL_DATES)
        delay = timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 3, 4, 25, -1]),
            seconds=rng.choice([0, 43_230, 86_399]),
        )
        loaded_at = datetime.combine(event_date, time.min, timezone.utc) + delay
        customer_key = {
            "brand_ds": pick_or_null(*BRANDS),
            "customer_id": pick_or_null(*CUSTOMERS),
        }
        return {
            date_column: date_value,
            "loaded_at": loaded_at,
            **customer_key,
            **columns,
        }

    def make_snapshot_row() -> Row:
        return make_dated_row(
            "fecha_datos",
            service_id=pick_or_null(*SERVICES),
            phone_nm=pick_or_null(*PHONES),
            daily=pick_or_null(*[True] * 15, False),
            billing_type=pick_or_null(*["POSTPAID"] * 15, "PREPAID", "postpaid"),
            service_type=pick_or_null(*["BROADBAND"] * 10, "MOBILE"),
            plan_id=pick_or_null(1, 1, 1, 2),
            monthly_fee=pick_or_null(
                *[Decimal("30.50")] * 5, Decimal("-4.25"), Decimal("9999999.99")
            ),
            activation_dt=pick_or_null(day("01-01"), day("09-01")),
            remarks=pick_or_null(None, "", 'two\nlines, "quoted"'),
        )

    def make_indicator_row() -> Row:
        access = {
            "workorderid": pick_or_null("WO1", "WO2"),
            "provisioning_code": pick_or_null(*CODES[:-4], "PENDING", "PV3 "),
            "remote_id": pick_or_null("PORT1", "PORT2"),
            "territoryowner": pick_or_null("NORTH", "SOUTH"),
            "gescal17": pick_or_null("A", "B"),
            "gescal37": pick_or_null(
                "",
                "short",
                *(
                    f"{building:017d} P{floor}"
                    for building in range(6)
                    for floor in (1, 2)
                ),
            ),
            "footprint_owner": pick_or_null("OWN", "LEASED"),
            "footprint_rank": pick_or_null(2, 10),
            "iua": pick_or_null("IUA1", "iua1", "IUA2", "IUA3"),
        }
        return make_dated_row(
            "period",
            service_id=pick_or_null(*SERVICES * 4, *map(str, range(100, 140))),
            phone_nm=pick_or_null(*PHONES),
            account_id=pick_or_null("50", "9", "x", " 5"),
            service_type=pick_or_null(*["FIX"] * 10, "Fix", "MOBILE"),
            kpi=pick_or_null(*["eop"] * 4, "adds", "adds", "churn", "churn", "EOP"),
            fix_access=pick_or_null(*[access] * 30, {}),
        )

    def make_gmm_router_row() -> Row:
        return make_dated_row(
            "data_day_dt",
            identity_ds=pick_or_null("", "ID1", "001"),
            router_model_id=pick_or_null(*MODELS),
            router_model_alias=pick_or_null("Alias", "alias"),
            router_model_wifi_type=pick_or_null("WIFI4", "wifi4", "WIFI6", None),
            provcode_id=pick_or_null(*CODES),
            workorder_id=pick_or_null("WO1", "WO3"),
            remote_id=pick_or_null("PORT1:0", "PORT3:0"),
            active_router_lg=pick_or_null(True, True, True, False),
        )

    def make_krtv_router_row() -> Row:
        return make_dated_row(
            "data_day_dt",
            service_id=pick_or_null(*SERVICES),
            iua=pick_or_null("IUA1", "iua1", "IUA2"),
            conexion_data=pick_or_null({"model": pick_or_null(*MODELS)}),
            provcode_id=pick_or_null(*CODES),
            remoteid=pick_or_null("PORT1:0", "PORT3:0"),
        )

    def make_set_top_box_row() -> Row:
        model = pick_or_null("B1", "B1", "B2", "b1", "B2 ", "")
        return make_dated_row(
            "data_day_dt",
            deco_model=model,
            device_data=pick_or_null({"modelname": model}),
        )

    row_factories = {
        "customer_base": (make_snapshot_row, 1500),
        "service_kpis": (make_indicator_row, 700),
        "routers_gmm": (make_gmm_router_row, 500),
        "routers_krtv": (make_krtv_router_row, 300),
        "tv_gmm": (make_set_top_box_row, 150),
        "tv_krtv": (make_set_top_box_row, 150),
    }
    feeds = {
        feed: [make_row() for _ in range(count)]
        for feed, (make_row, count) in row_factories.items()
    }
    return {
        feed: rows + rng.sample(rows, len(rows) // 10) for feed, rows in feeds.items()
    }
