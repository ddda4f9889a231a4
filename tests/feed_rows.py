"""Factories for test feed rows. All values, including phone numbers and identity documents, are synthetic.

The defaults describe one qualifying service that joins to a router and a set-top box.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fibreledger.sources.schemas import FEED_SCHEMAS

Row = dict[str, Any]


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2024-{month_and_day}")


def at(month_day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2024-{month_day_and_time}").replace(
        tzinfo=timezone.utc
    )


_CUSTOMER_DEFAULTS = {
    "brand_ds": "ALBORA",
    "customer_id": "C1",
    "loaded_at": at("09-01"),
}
_SERVICE_DEFAULTS = {**_CUSTOMER_DEFAULTS, "service_id": "10", "phone_nm": "001"}


def make_snapshot(fecha_datos: int | None = 20241201, **changes: Any) -> Row:
    filter_fields = {
        "daily": True,
        "billing_type": "POSTPAID",
        "service_type": "BROADBAND",
    }
    contract_fields = {
        "plan_id": 1,
        "monthly_fee": Decimal("30.00"),
        "activation_dt": day("01-01"),
    }
    return {
        **_SERVICE_DEFAULTS,
        **filter_fields,
        **contract_fields,
        "fecha_datos": fecha_datos,
        **changes,
    }


def access(provisioning_code: str | None = "PV1", **changes: Any) -> Row:
    return {
        "provisioning_code": provisioning_code,
        "iua": "IUA1",
        "footprint_rank": 1,
        **changes,
    }


def make_indicator(**changes: Any) -> Row:
    status = {"service_type": "FIX", "kpi": "eop", "period": day("09-30")}
    return {
        **_SERVICE_DEFAULTS,
        **status,
        "account_id": "50",
        "fix_access": access(),
        **changes,
    }


def gmm_router(router_model_id: str | None = "R1", **changes: Any) -> Row:
    reading = {
        "data_day_dt": day("09-10"),
        "provcode_id": "PV1",
        "active_router_lg": True,
    }
    return {
        **_CUSTOMER_DEFAULTS,
        **reading,
        "router_model_id": router_model_id,
        **changes,
    }


def make_krtv_router(model: str | None = "R1", **changes: Any) -> Row:
    reading = {"data_day_dt": day("09-10"), "provcode_id": "PV1", "iua": "IUA1"}
    return {
        **_SERVICE_DEFAULTS,
        **reading,
        "brand_ds": "IBAIRA",
        "conexion_data": {"model": model},
        **changes,
    }


def make_gmm_box(model: str | None = "B1", **changes: Any) -> Row:
    return {
        **_CUSTOMER_DEFAULTS,
        "data_day_dt": day("09-10"),
        "device_data": {"modelname": model},
        **changes,
    }


def write_feed(path: Path, feed: str, rows: list[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[feed])), path
    )


def write_feeds(folder: Path, **rows_by_feed: list[Row]) -> str:
    for feed in FEED_SCHEMAS:
        write_feed(folder / f"{feed}.parquet", feed, rows_by_feed.get(feed, []))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as scalars if there is only one column. Nulls sort first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]
