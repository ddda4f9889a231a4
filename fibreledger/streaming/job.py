"""Shared streaming infrastructure: landing directory readers, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fibreledger.config import Scope
from fibreledger.sources.erased import filter_erased_from_feeds
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.files import glob_literal
from fibreledger.sources.schemas import FEED_SCHEMAS
from fibreledger.sources.warehouse import CommitMarker, Warehouse

# State is never evicted, so keep it on disk rather than on the heap and checkpoint only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# PySpark initializes its callback server on the first foreachBatch call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


def read_feed_stream(
    spark: SparkSession, feed: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files or directories matching a glob pattern, using the feed's declared schema."""
    # By default Spark ignores a new file whose modification time is a week older than the newest it has seen.
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


def read_landing_feeds(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> Feeds:
    """Read each feed as a stream of the files arriving in ``<landing_dir>/<feed>``."""
    return Feeds(
        spark,
        lambda feed: read_feed_stream(
            spark, feed, glob_literal(f"{landing_dir}/{feed}"), files_per_batch
        ),
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write each micro-batch to warehouse tables.

    After a failure Spark replays the unfinished batch. Writes are idempotent: each carries the batch's commit marker
    and is skipped if already committed, so no rows are lost or duplicated.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse, scope: Scope) -> None:
        self.warehouse = warehouse
        self.scope = scope

    @abstractmethod
    def feed_names(self) -> list[str]:
        """Return the names of the feeds that the job reads as streams."""

    @abstractmethod
    def transform(self, streams: Feeds) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, marker: CommitMarker) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(self, streams: Feeds, **trigger: Any) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Applies any ``STATE_SETTINGS`` that are not already set on the session.
        """
        for setting, value in STATE_SETTINGS.items():
            if streams.spark.conf.get(setting, None) is None:
                streams.spark.conf.set(setting, value)
        writer = self.transform(
            filter_erased_from_feeds(streams, self.warehouse)
        ).writeStream.outputMode(self.output_mode)
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.path}/checkpoints/{self.name}"
        )
        with _CALLBACK_SETUP_LOCK:
            writer = writer.foreachBatch(
                lambda batch_df, batch_id: self.store(
                    batch_df, CommitMarker(self.name, batch_id)
                )
            )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, streams: Feeds) -> None:
        """Process all available data, then stop."""
        self.start(streams, availableNow=True).awaitTermination()
