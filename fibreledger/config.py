"""Job configuration: the date range and brand groups to process."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

# Start date of the history tables.
HISTORY_START = date(2024, 9, 1)


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Period:
    """An inclusive date range. The end defaults to today and stays fixed if a run crosses midnight."""

    start: date = HISTORY_START
    end: date = field(default_factory=utc_today)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def current_month(self) -> date:
        return self.end.replace(day=1)

    @property
    def month_to_date(self) -> Period:
        return Period(max(self.start, self.current_month), self.end)

    @property
    def months(self) -> list[date]:
        """The months whose first day falls within the period, so a mid-month start excludes that month."""
        months = []
        month = self.current_month
        while month >= self.start:
            months.append(month)
            month = (month - timedelta(days=1)).replace(day=1)
        return months[::-1]


@dataclass(frozen=True)
class BrandGroup:
    """Brands that share device feeds and a history table, with the join rules for their services.

    Attributes:
        router_columns: Mapping from each router staging column to its source column or nested field in the feed.
        box_model: Column or nested field of the TV feed that holds the set-top-box model.
        active_flag: Optional router feed column that must be true for a reading to be included.
        match_access_line: Whether routers join on the access line (``iua``) as well as the provisioning code.
        match_service_id: Whether snapshots join on the service id as well as brand, customer and phone.
        stage_other_brands: Whether the services staging table also includes brands outside the group.
    """

    name: str
    brands: tuple[str, ...]
    router_feed: str
    router_columns: Mapping[str, str]
    tv_feed: str
    box_model: str
    active_flag: str | None = None
    match_access_line: bool = False
    match_service_id: bool = False
    stage_other_brands: bool = False

    def with_brands(self, brands: Iterable[str]) -> BrandGroup:
        return replace(self, brands=tuple(brands))


# The operator's two brand groups and their feed column mappings. Brand names must match the snapshot values exactly.
GMM = BrandGroup(
    name="gmm",
    brands=("ALBORA", "BRUMAR", "CIERZA", "DUNAVEL", "ENLAZOR", "FAROLIA"),
    router_feed="routers_gmm",
    router_columns={
        "brand_ds": "brand_ds",
        "customer_id": "customer_id",
        "identity_ds": "identity_ds",
        "router_model_id": "router_model_id",
        "router_model_alias": "router_model_alias",
        "router_model_wifi_type": "router_model_wifi_type",
        "provcode_id": "provcode_id",
        "workorder_id": "workorder_id",
        "remote_id": "remote_id",
        "active_router_lg": "active_router_lg",
    },
    tv_feed="tv_gmm",
    box_model="device_data.modelname",
    active_flag="active_router_lg",
    stage_other_brands=True,
)

KRTV = BrandGroup(
    name="krtv",
    brands=("GAVIONA", "IBAIRA", "J", "JARALTA", "KOBALTA"),
    router_feed="routers_krtv",
    router_columns={
        "brand_ds": "brand_ds",
        "customer_id": "customer_id",
        "service_id": "service_id",
        "iua": "iua",
        "router_model_id": "conexion_data.model",
        "provcode_id": "provcode_id",
        "remote_id": "remoteid",
    },
    tv_feed="tv_krtv",
    box_model="deco_model",
    match_access_line=True,
    match_service_id=True,
)

BRAND_GROUPS = (GMM, KRTV)


@dataclass(frozen=True)
class Scope:
    """The period and brand groups of a load or report. A brand belongs to at most one group."""

    period: Period = field(default_factory=Period)
    groups: tuple[BrandGroup, ...] = BRAND_GROUPS

    def __post_init__(self) -> None:
        if not self.groups:
            raise ValueError("a scope needs at least one brand group")
        for names in (self.brands, [group.name for group in self.groups]):
            duplicates = sorted({name for name in names if names.count(name) > 1})
            if duplicates:
                raise ValueError(f"listed more than once: {', '.join(duplicates)}")

    @property
    def brands(self) -> list[str]:
        return [brand for group in self.groups for brand in group.brands]

    def group(self, name: str) -> BrandGroup:
        return {group.name: group for group in self.groups}[name]

    def only(self, name: str) -> Scope:
        return replace(self, groups=(self.group(name),))

    def during(self, period: Period) -> Scope:
        return replace(self, period=period)

    def until(self, end_date: date) -> Scope:
        return self.during(Period(self.period.start, end_date))


# Reports default to a fixed reporting date so that their results are reproducible. Loads default to today.
DEFAULT_SCOPE = Scope(Period(HISTORY_START, date(2024, 12, 15)))
