"""Lazy loading and schema validation for the six raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Period
from fibreledger.functions.dates import (
    parse_compact_date,
    is_compact_date_in_period,
    to_compact_date,
    is_date_in_period,
    end_of_utc_day,
)
from fibreledger.functions.text import quoted
from fibreledger.session import run_concurrently
from fibreledger.sources.files import Folder, glob_literal
from fibreledger.sources.schemas import FEED_SCHEMAS, check_feed_schema
from fibreledger.sources.shards import read_shards, read_table_shards

SNAPSHOTS_FEED = "customer_base"
INDICATORS_FEED = "service_kpis"


class Feeds:
    """Access to feeds by name, as in ``feeds["routers_gmm"]``. ``reader`` returns the DataFrame for a feed name.

    A feed's file listing is cached on first access, so each run needs a new instance to pick up new files.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._read = reader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Feeds:
        """Read feeds from ``<folder>/<feed>.parquet``. Snapshots may instead be sharded as ``customer_base_*``."""

        def read_feed(name: str) -> DataFrame:
            if _is_sharded(spark, folder, name):
                return reorder_feed_columns(
                    read_shards(spark, folder, f"{name}_"), name
                )
            return spark.read.parquet(glob_literal(f"{folder}/{name}.parquet"))

        return cls(spark, read_feed)

    @classmethod
    def in_catalog(cls, spark: SparkSession, tables: Mapping[str, str]) -> Feeds:
        """Read feeds from catalog tables, given as ``{feed: table}``. Use ``database.prefix*`` for sharded tables."""

        def read_feed(name: str) -> DataFrame:
            if not tables[name].endswith("*"):
                return spark.table(tables[name])
            database, _, prefix = tables[name].removesuffix("*").rpartition(".")
            shards_df = read_table_shards(
                spark, database or spark.catalog.currentDatabase(), prefix
            )
            return reorder_feed_columns(shards_df, name)

        return cls(spark, read_feed)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._read(name)
            if name in FEED_SCHEMAS:
                check_feed_schema(name, df.schema)
            self._opened[name] = df
        return self._opened[name]

    def open(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Open and validate several feeds concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ],
        )
        return {name: self[name] for name in names}

    def replacing(self, **overrides: DataFrame) -> Feeds:
        return Feeds(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def arrived_by(self, day: date) -> Feeds:
        """Filter the feeds to rows ingested by the end of ``day`` (UTC)."""
        return Feeds(
            self.spark,
            lambda name: self[name].filter(F.col("loaded_at") < end_of_utc_day(day)),
        )

    def new_since(self, day: date) -> Feeds:
        """Filter to rows that a load on ``day`` may have missed: those ingested on or after it, or dated after it."""
        is_newly_ingested = F.col("loaded_at") >= end_of_utc_day(
            day - timedelta(days=1)
        )

        def read_feed(name: str) -> DataFrame:
            raw_date = F.col(get_date_column(name))
            is_dated_after = (
                raw_date.try_cast("long") > to_compact_date(day)
                if name == SNAPSHOTS_FEED
                else raw_date > day
            )
            return self[name].filter(is_newly_ingested | is_dated_after)

        return Feeds(self.spark, read_feed)


def get_feed_glob(spark: SparkSession, folder: str, feed: str) -> str:
    """Return the glob for a feed's file, folder or shards. Streaming reads accept a single file only through a glob."""
    return glob_literal(f"{folder}/{feed}") + (
        "_*" if _is_sharded(spark, folder, feed) else "[.]parquet"
    )


def get_device_feed_names(groups: Sequence[BrandGroup]) -> list[str]:
    return [
        *(group.router_feed for group in groups),
        *(group.tv_feed for group in groups),
    ]


def feed_names(groups: Sequence[BrandGroup]) -> list[str]:
    """Return the names of all feeds needed to load the given brand groups."""
    return [SNAPSHOTS_FEED, INDICATORS_FEED, *get_device_feed_names(groups)]


def get_date_column(feed: str) -> str:
    return {SNAPSHOTS_FEED: "fecha_datos", INDICATORS_FEED: "period"}.get(
        feed, "data_day_dt"
    )


def data_day(feed: str) -> Column:
    """Return the business date of a feed row, or null if it is missing or cannot be parsed."""
    return (
        parse_compact_date(get_date_column(feed))
        if feed == SNAPSHOTS_FEED
        else F.col(get_date_column(feed))
    )


def is_in_period(feed: str, period: Period) -> Column:
    """Return a predicate for rows with a business date in ``period``, in a form that supports predicate pushdown."""
    return (
        is_compact_date_in_period(get_date_column(feed), period)
        if feed == SNAPSHOTS_FEED
        else is_date_in_period(get_date_column(feed), period)
    )


def reorder_feed_columns(df: DataFrame, feed: str) -> DataFrame:
    """Put declared columns first and any extras last, so that column order does not depend on shard order."""
    column_positions = {
        name: index for index, name in enumerate(FEED_SCHEMAS[feed].names)
    }
    ordered_columns = sorted(
        df.columns,
        key=lambda name: column_positions.get(name.lower(), len(column_positions)),
    )
    return df.select(*map(quoted, ordered_columns))


def _is_sharded(spark: SparkSession, folder: str, feed: str) -> bool:
    return feed == SNAPSHOTS_FEED and not Folder(spark, folder).has(f"{feed}.parquet")
