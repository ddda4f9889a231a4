"""Streaming jobs for the service indicators feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.dates import month_start
from fibreledger.sources.feeds import INDICATORS_FEED, Feeds
from fibreledger.sources.warehouse import CommitMarker, Warehouse
from fibreledger.stages.devices import get_line_readings
from fibreledger.stages.services import filter_fixed_indicators, line_code
from fibreledger.streaming.job import StreamJob
from fibreledger.streaming.keyed_table import UpsertTable, MergeOnReadTable

# In ascending precedence: for indicators on the same day, a later status overrides an earlier one.
LIFECYCLE_STATUSES = ["adds", "eop", "churn"]


class ServiceAccess(StreamJob):
    """Tracks each fixed service's latest status and fibre access. The state holds the top-ranked row per service."""

    name = "service_access"
    output_mode = "update"
    key = ("brand_ds", "service_id")

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        super().__init__(warehouse, scope)
        self.services = UpsertTable(warehouse.table(self.name), self.key)

    def feed_names(self) -> list[str]:
        return [INDICATORS_FEED]

    def transform(self, streams: Feeds) -> DataFrame:
        access_columns = [
            "fix_access.provisioning_code",
            "fix_access.workorderid",
            "fix_access.footprint_owner",
        ]
        status_rank = F.array_position(F.lit(LIFECYCLE_STATUSES), F.col("kpi")).alias(
            "stage"
        )
        sort_key = F.struct(
            "period",
            status_rank,
            "kpi",
            "loaded_at",
            F.struct("customer_id", *access_columns).alias("details"),
        )
        indicators = (
            filter_fixed_indicators(streams[INDICATORS_FEED])
            .filter(F.col("kpi").isin(LIFECYCLE_STATUSES))
            .dropna(subset=self.key)
        )
        return indicators.groupBy("service_id", "brand_ds").agg(
            F.max(sort_key).alias("latest")
        )

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        updates = batch_df.selectExpr(
            *self.key,
            "latest.period",
            "latest.kpi != 'churn' as in_service",
            "latest.details.*",
        )
        self.services.upsert(updates, marker)

    def result(self) -> DataFrame:
        return self.services.read()


class InstallConfirmations(StreamJob):
    """Finds the first router reading of each new service within ``within_days`` of its start.

    Installations and readings may arrive in either order, with any delay. For each line code and quarter, the state
    holds the installation dates and the reading dates that could confirm one. Its size per key is therefore bounded
    by the number of days, even for a placeholder code.

    A confirmation applies to all installations with the same line code and date. If none is in the same micro-batch,
    it is stored with a null service ID and propagated to them when the batches are merged.
    """

    name = "install_confirmations"
    output_mode = "update"
    key = ("brand_ds", "service_id", "added_on", "line_code")

    def __init__(
        self, warehouse: Warehouse, scope: Scope, within_days: int = 14
    ) -> None:
        super().__init__(warehouse, scope)
        self.within_days = within_days
        self.installations = MergeOnReadTable(
            warehouse.table(self.name), self._earliest_readings
        )

    def feed_names(self) -> list[str]:
        return [INDICATORS_FEED, *(group.router_feed for group in self.scope.groups)]

    def transform(self, streams: Feeds) -> DataFrame:
        is_new_service = (F.col("kpi") == "adds") & (
            F.col("period") >= self.scope.period.start
        )
        new_services = filter_fixed_indicators(streams[INDICATORS_FEED]).filter(
            is_new_service
        )
        installations = new_services.select(
            "brand_ds", "service_id", F.col("period").alias("added_on"), line_code()
        ).dropna()
        confirmations = self._confirmations(
            installations, get_line_readings(streams, self.scope)
        )
        events = installations.unionByName(confirmations, allowMissingColumns=True)
        return events.select(
            *self.key, month_start("added_on").alias("mes"), "first_reading_day"
        )

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        self.installations.upsert(self._earliest_readings(batch_df), marker)

    def result(self) -> DataFrame:
        installations = (
            self.installations.read().filter("service_id is not null").drop("mes")
        )
        return installations.withColumn(
            "days_to_online", F.datediff("first_reading_day", "added_on")
        )

    def _confirmations(
        self, installations: DataFrame, readings: DataFrame
    ) -> DataFrame:
        """Return the first in-window reading per line code and ``added_on``, for the codes and quarters a batch updates."""
        candidate_quarters = F.sequence(
            _quarter_index(F.date_sub("day", self.within_days)), _quarter_index("day")
        )
        install_dates = installations.select(
            "line_code", "added_on", _quarter_index("added_on").alias("quarter")
        )
        reading_dates = readings.select(
            "line_code", "day", F.explode(candidate_quarters).alias("quarter")
        )
        dates_by_quarter = (
            install_dates.unionByName(reading_dates, allowMissingColumns=True)
            .groupBy("line_code", "quarter")
            .agg(
                F.collect_set("added_on").alias("starts"),
                F.collect_set("day").alias("days"),
            )
        )
        days_in_window = F.filter(
            "days", lambda day: F.datediff(day, "added_on").between(0, self.within_days)
        )
        return (
            dates_by_quarter.withColumn("added_on", F.explode("starts"))
            .select(
                "line_code",
                "added_on",
                F.array_min(days_in_window).alias("first_reading_day"),
            )
            .filter("first_reading_day is not null")
        )

    @staticmethod
    def _earliest_readings(df: DataFrame) -> DataFrame:
        """Deduplicate installations and attach the earliest reading for their line code and date.

        If a line code and date has no installation, one confirmation row is kept.
        """
        window = Window.partitionBy("line_code", "added_on").orderBy(
            F.asc_nulls_last("service_id"), "brand_ds"
        )
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(window)
        is_first_occurrence = F.isnotnull("service_id") & (
            row_number == F.rank().over(window)
        )
        merge_columns = {
            "first_reading_day": F.min("first_reading_day").over(unbounded_window),
            "kept": is_first_occurrence | (row_number == 1),
        }
        return df.withColumns(merge_columns).filter("kept").drop("kept")


def _quarter_index(day: Column | str) -> Column:
    """Return a quarter index that is consecutive across year boundaries."""
    return F.year(day) * 4 + F.quarter(day)
