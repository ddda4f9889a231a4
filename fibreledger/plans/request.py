"""Load parameters, serializable to JSON so that they can be stored with the tables and read back."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from enum import Enum
from typing import Any

from fibreledger.config import BrandGroup, Period, Scope
from fibreledger.stages.tables import PORTFOLIO_STAGE


class Mode(str, Enum):
    """How the computed portfolio is written to the history tables.

    Attributes:
        DAILY: Upsert the run date's month and leave closed months unchanged.
        FIRST_LOAD: Load all months into history tables that are missing or empty.
        BACKFILL: Upsert a range of months to insert missing services and refresh enrichment columns.
        REPLACE: Overwrite a range of months, which also refreshes snapshot columns and removes obsolete rows.
        REBUILD: Drop and reload the history tables. This is the only way to change their schema.
    """

    DAILY = "daily"
    FIRST_LOAD = "first-load"
    BACKFILL = "backfill"
    REPLACE = "replace"
    REBUILD = "rebuild"


class Staging(str, Enum):
    """How much feed data is read to build the staging tables. All options produce the same histories.

    Attributes:
        FULL: Read everything since the start date.
        INCREMENTAL: Read only the snapshots and readings added since the previous run date and merge them into
            that run's staging tables. Requires append-only feeds with an accurate ``loaded_at``.
            Falls back to a full read if the previous run's tables are incompatible.
        NONE: Leave the staging tables unchanged and build the requested months directly from the feeds.
            Useful for repairs.
    """

    FULL = "full"
    INCREMENTAL = "incremental"
    NONE = "none"


@dataclass(frozen=True)
class LoadRequest:
    scope: Scope
    mode: Mode
    months: list[date]
    staging: Staging
    strict: bool

    @classmethod
    def create(
        cls,
        scope: Scope,
        mode: Mode,
        months: Period | None,
        staging: Staging,
        strict: bool,
    ) -> LoadRequest:
        """Validate the month range against the mode and run period, and resolve the months to load."""
        period = scope.period
        if months and mode not in (Mode.BACKFILL, Mode.REPLACE):
            raise ValueError(f"a {mode.value} run takes no range of months")
        if months and not set(months.months) <= set(period.months):
            raise ValueError(
                f"the range has months outside the run's dates, {period.start} to {period.end}"
            )
        months_to_load = (
            [period.current_month] if mode is Mode.DAILY else (months or period).months
        )
        return cls(scope, mode, months_to_load, staging, strict)

    @property
    def snapshot_scope(self) -> Scope:
        """The scope of the portfolio rows that the run builds."""
        period = self.scope.period
        if self.staging is Staging.NONE and self.months:
            return self.scope.during(
                Period(max(period.start, self.months[0]), period.end)
            )
        return self.scope

    @property
    def source_kind(self) -> str:
        """The kind of per-group table that holds the portfolio rows before they are written to the history."""
        return "repair_rows" if self.staging is Staging.NONE else PORTFOLIO_STAGE

    def extends(self, previous_request: LoadRequest) -> bool:
        """Return whether this request has the same scope as the previous one, allowing for a later run date."""
        previous_scope = previous_request.scope
        return (
            previous_scope.period.end <= self.scope.period.end
            and previous_scope.until(self.scope.period.end) == self.scope
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "start": self.scope.period.start.isoformat(),
            "run_date": self.scope.period.end.isoformat(),
            "groups": [asdict(group) for group in self.scope.groups],
            "mode": self.mode.value,
            "months": [month.isoformat() for month in self.months],
            "staging": self.staging.value,
            "strict": self.strict,
        }

    @classmethod
    def from_json(cls, payload: dict[str, Any]) -> LoadRequest:
        groups = tuple(
            BrandGroup(**group).with_brands(group["brands"])
            for group in payload["groups"]
        )
        return cls(
            Scope(Period.parse(payload["start"], payload["run_date"]), groups),
            Mode(payload["mode"]),
            [date.fromisoformat(month) for month in payload["months"]],
            Staging(payload["staging"]),
            payload["strict"],
        )
