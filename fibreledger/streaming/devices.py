"""Streaming jobs for the router and TV feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.dates import month_start
from fibreledger.operators.calendars import collect_distinct_days
from fibreledger.operators.joins import find_missing_rows
from fibreledger.operators.layout import union_with_label
from fibreledger.operators.ranking import top_n_per_key
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.warehouse import CommitMarker, Warehouse
from fibreledger.stages.devices import (
    LINE_KEY,
    get_line_readings,
    get_router_readings,
    tv_readings,
)
from fibreledger.stages.tables import get_group_table
from fibreledger.streaming.job import StreamJob
from fibreledger.streaming.keyed_table import (
    UpsertTable,
    MergeOnReadTable,
    append_batch,
)


class RouterMonths(StreamJob):
    """Appends missing rows to the router stage table of the scope's first brand group.

    Rows the stream has appended are deduplicated through its state and never read back. Only rows from another
    writer, such as a batch load, need a table lookup.
    """

    name = "router_months"

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        super().__init__(warehouse, scope)
        self.group = scope.groups[0]
        self.name = f"{self.group.name}_{self.name}"
        self.table = get_group_table(warehouse, self.group, "routers")
        self.inherited = get_group_table(warehouse, self.group, "inherited_routers")

    def feed_names(self) -> list[str]:
        return [self.group.router_feed]

    def transform(self, streams: Feeds) -> DataFrame:
        readings = get_router_readings(
            streams[self.group.router_feed], self.group, self.scope.period
        )
        return readings.select(
            month_start("data_day_dt").alias("mes"), *self.group.router_columns
        ).dropDuplicates()

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        if self.table.ensure(batch_df.schema).last_writer() != self.name:
            self.inherited.replace_with_union([self.table])
        if self.inherited.months():
            batch_df = find_missing_rows(
                batch_df, self.inherited.read(collect_distinct_days(batch_df, "mes"))
            )
        append_batch(self.table, batch_df, marker)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentRouters(StreamJob):
    """Tracks the current and previous router model of each line.

    A model that drops to third can only re-enter the top two with a newer reading, so one row per line is enough
    for any number of models. Each micro-batch writes that row for its own lines without reading the table.
    """

    name = "current_routers"

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        super().__init__(warehouse, scope)
        self.lines = MergeOnReadTable(warehouse.table(self.name), self._merge)

    def feed_names(self) -> list[str]:
        return [group.router_feed for group in self.scope.groups]

    def transform(self, streams: Feeds) -> DataFrame:
        readings = get_line_readings(streams, self.scope).filter("model is not null")
        return readings.selectExpr(
            *LINE_KEY, "model", "day as last_day", "day as first_day"
        )

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        self.lines.upsert(self._two_latest_models(batch_df), marker)

    def result(self) -> DataFrame:
        return self.lines.read()

    def _merge(self, df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, current_model, last_day, previous_model, previous_last_day) as (model, last_day)"
        return self._two_latest_models(
            df.selectExpr(*LINE_KEY, unpivot_expr, "first_day").filter(
                "model is not null"
            )
        )

    @staticmethod
    def _two_latest_models(readings: DataFrame) -> DataFrame:
        # The null-model row is the line-level rollup. It ranks first, ahead of the two latest models.
        date_ranges = readings.groupingSets(
            [[*LINE_KEY, "model"], LINE_KEY], *LINE_KEY, "model"
        ).agg(
            F.max("last_day").alias("last_day"), F.min("first_day").alias("first_day")
        )
        ranked_df = top_n_per_key(
            date_ranges,
            LINE_KEY,
            [F.isnotnull("model"), F.desc("last_day"), F.desc("model")],
            3,
            "place",
        )

        def value_at_rank(rank: int, column: str) -> Column:
            return F.max(F.when(F.col("place") == rank, F.col(column)))

        return ranked_df.groupBy(LINE_KEY).agg(
            value_at_rank(2, "model").alias("current_model"),
            value_at_rank(2, "last_day").alias("last_day"),
            value_at_rank(3, "model").alias("previous_model"),
            value_at_rank(3, "last_day").alias("previous_last_day"),
            value_at_rank(1, "first_day").alias("first_day"),
        )


class RouterSpells(StreamJob):
    """Sessionizes each line's reading days into activity spells, split at gaps of more than ``longest_gap`` days.

    The state holds the set of reading days per line. A late reading can extend or merge spells, so all spells of
    a line are recomputed and replaced together.
    """

    name = "router_spells"
    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, scope: Scope, longest_gap: int = 14
    ) -> None:
        super().__init__(warehouse, scope)
        self.longest_gap = longest_gap
        self.spells = UpsertTable(warehouse.table(self.name), LINE_KEY)

    def feed_names(self) -> list[str]:
        return [group.router_feed for group in self.scope.groups]

    def transform(self, streams: Feeds) -> DataFrame:
        readings_by_line = get_line_readings(streams, self.scope).groupBy(
            "line_code", "feed"
        )
        return readings_by_line.agg(F.sort_array(F.collect_set("day")).alias("days"))

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        def is_spell_start(index: Column) -> Column:
            gap_days = F.datediff(F.get("days", index), F.get("days", index - 1))
            return (index == 0) | (gap_days > self.longest_gap)

        spells = (
            batch_df.withColumn(
                "starts",
                F.filter(F.sequence(F.lit(0), F.size("days") - 1), is_spell_start),
            )
            .select("*", F.posexplode("starts").alias("spell", "start"))
            .withColumn("stop", F.expr("coalesce(get(starts, spell + 1), size(days))"))
        )
        spell_exprs = [
            "days[start] as first_day",
            "days[stop - 1] as last_day",
            "bigint(stop - start) as days_seen",
        ]
        self.spells.upsert(spells.selectExpr(*LINE_KEY, *spell_exprs), marker)

    def result(self) -> DataFrame:
        return self.spells.read()


class BoxActivity(StreamJob):
    """Counts readings and exact distinct customers per feed, day, brand and set-top-box model.

    The state holds the running counts and the customers already counted for each key.
    """

    name = "box_activity"
    output_mode = "update"
    key = ("feed", "data_day_dt", "brand_ds", "deco_model")

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        super().__init__(warehouse, scope)
        self.counts = UpsertTable(warehouse.table(self.name), self.key)

    def feed_names(self) -> list[str]:
        return [group.tv_feed for group in self.scope.groups]

    def transform(self, streams: Feeds) -> DataFrame:
        readings = tv_readings(streams, self.scope)
        is_first_seen = F.col("kind") == "newcomer"
        events = union_with_label(
            {"reading": readings, "newcomer": readings.dropDuplicates()}, "kind"
        )
        return events.groupBy(*self.key).agg(
            F.count_if(~is_first_seen).alias("readings"),
            F.count_if(is_first_seen).alias("customers"),
        )

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        self.counts.upsert(
            batch_df.withColumn("mes", month_start("data_day_dt")), marker
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("mes")
