"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fibreledger.sources.files import Folder

T = TypeVar("T")

BYTES_PER_PARTITION = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Above 2,000 partitions Spark records only average shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load runs many short jobs, so cache generated code across them and reduce per-plan overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning is optional and does not affect results."""
    builder = SparkSession.builder.appName("fibreledger").config(
        map={**SESSION_SETTINGS, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Raise the initial shuffle partition count to fit the size of ``data_dir``, unless it is already configured.

    Adaptive query execution coalesces small partitions, but cannot split an aggregation's oversized ones.
    """
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = min(
        Folder(spark, data_dir).size() // BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if spark.conf.get(config_key, None) is None and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(config_key, num_partitions)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fibreledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).make_temporary(label)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder, by default in shared scratch storage, and read them back.

    The copy survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoint storage for an iterative algorithm, holding at most two iterations at a time."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, create_scratch_folder(spark, "passes"))
        self._finished = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize an iteration, then delete the previous checkpoint, making its DataFrame unreadable."""
        checkpoint_df = materialize(rows, f"{self._folder.path}/{self._finished + 1}")
        if self._finished:
            self._folder.remove(str(self._finished))
        self._finished += 1
        return checkpoint_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool, wait for all of them and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
