"""Streaming jobs for the customer snapshots feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.measures import total
from fibreledger.session import run_concurrently
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds
from fibreledger.sources.warehouse import CommitMarker, Warehouse
from fibreledger.stages.portfolio import Enrichment, get_snapshot_columns
from fibreledger.stages.snapshots import (
    HISTORY_KEY,
    PORTFOLIO_FILTER_VALUES,
    arrived_after_month_end,
    get_qualifying_snapshots,
    get_snapshot_sort_columns,
)
from fibreledger.streaming.job import StreamJob
from fibreledger.streaming.keyed_table import UpsertTable


class _SnapshotJob(StreamJob):
    def feed_names(self) -> list[str]:
        return [SNAPSHOTS_FEED]

    def transform(self, streams: Feeds) -> DataFrame:
        return get_qualifying_snapshots(streams[SNAPSHOTS_FEED], self.scope)


class LivePortfolio(_SnapshotJob):
    """Maintains a monthly history of all brand groups as snapshots arrive.

    Unlike the daily upsert, a higher-ranked snapshot replaces the entire stored row, and closed months still accept
    late data. Snapshots with a null key go to a side table. Call ``fix_enrichment`` once before the first start.

    The state holds the top-ranked snapshot per key and month. Each micro-batch enriches and writes only changed rows.
    Null-key snapshots are counted in the same aggregation, because a second branch would scan every file again.
    """

    name = "live_portfolio"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        super().__init__(warehouse, scope)
        self.history = UpsertTable(warehouse.table(self.name), HISTORY_KEY)
        self.keyless = warehouse.table("live_portfolio_keyless")
        self.services = warehouse.table("live_portfolio_services")
        self.boxes = warehouse.table("live_portfolio_boxes")

    def fix_enrichment(self, feeds: Feeds) -> None:
        """Persist the service and set-top-box lookup tables used to enrich later snapshots, including after a restart."""
        enrichment = Enrichment.from_feeds(feeds, self.scope)
        writes = [
            partial(self.services.replace, enrichment.services),
            partial(self.boxes.replace, enrichment.boxes),
        ]
        run_concurrently(feeds.spark, writes)

    def transform(self, streams: Feeds) -> DataFrame:
        if not (self.services.exists() and self.boxes.exists()):
            raise LookupError(
                f"{self.name} has no services and boxes to enrich with yet; fix them first"
            )
        snapshots = super().transform(streams)
        # In a stream, current_timestamp() is the batch timestamp, even on replay. Ties keep the earlier snapshot.
        timestamped_df = snapshots.withColumn(
            "recency", F.unix_micros(F.current_timestamp())
        )
        sort_columns = [
            name
            for name in get_snapshot_sort_columns(snapshots.columns)
            if name not in PORTFOLIO_FILTER_VALUES
        ]
        sort_key = F.struct(*sort_columns, (-F.col("recency")).alias("seniority"))
        # A null-key snapshot is grouped only with its exact duplicates in the same micro-batch.
        aggregated_df = timestamped_df.groupBy(
            *HISTORY_KEY, F.when(F.isnull("pk"), sort_key).alias("keyless")
        ).agg(
            F.max(F.when(F.isnotnull("pk"), sort_key)).alias("winner"),
            F.max("recency").alias("recency"),
            F.count_if(F.isnull("pk")).alias("copies"),
        )
        changed_df = aggregated_df.withColumn(
            "winner", F.coalesce("winner", "keyless")
        ).filter("winner.seniority = -recency")
        constant_columns = [
            F.lit(value).alias(name) for name, value in PORTFOLIO_FILTER_VALUES.items()
        ]
        return changed_df.select(
            "winner.*", *constant_columns, *HISTORY_KEY, "copies"
        ).select(*snapshots.columns, "copies")

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        enrichment = Enrichment(
            self.services.read(), self.boxes.read(), self.scope.groups
        )
        batch_df.persist()
        try:
            self.history.upsert(
                enrichment.apply(batch_df.filter("pk is not null").drop("copies")),
                marker,
            )
            null_key_df = batch_df.filter("pk is null").withColumn(
                "copies", F.explode(F.sequence(F.lit(1), "copies"))
            )
            self.keyless.append(
                null_key_df.select(get_snapshot_columns(batch_df))
                .drop("copies")
                .hint("rebalance"),
                marker,
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.history.read()


class ClosedMonthQueue(_SnapshotJob):
    """Queues snapshots that arrived after their month closed for backfill, and counts the on-time ones."""

    name = "closed_month_queue"

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        super().__init__(warehouse, scope)
        self.queue = warehouse.table(self.name)
        self.timely = warehouse.table("timely_snapshot_counts")

    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        late_df = batch_df.filter(arrived_after_month_end())
        on_time_df = batch_df.filter(~arrived_after_month_end())
        counts = on_time_df.selectExpr("brand_ds", "mes as month", "1L as timely_rows")
        totals = (
            counts.unionByName(self.timely.ensure(counts.schema).read())
            .groupBy("brand_ds", "month")
            .agg(F.sum("timely_rows").alias("timely_rows"))
        )
        writes = [
            partial(self.queue.append, late_df, marker),
            partial(self.timely.replace, totals, marker),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def result(self) -> DataFrame:
        """Summarize on-time snapshots and late snapshots that need a backfill, per brand and month."""
        late_df = self.queue.read().select("brand_ds", "mes", "pk", "loaded_at")
        return (
            late_df.unionByName(
                self.timely.read().withColumnRenamed("month", "mes"),
                allowMissingColumns=True,
            )
            .groupBy("brand_ds", "mes")
            .agg(
                total("timely_rows").alias("timely_rows"),
                F.count("loaded_at").alias("late_rows"),
                F.count_distinct("pk").alias("late_keys"),
                F.max("loaded_at").alias("last_late_load"),
            )
        )
