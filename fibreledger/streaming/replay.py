"""Replay stored feeds through a streaming job, for backfills or testing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fibreledger.sources.feeds import Feeds, get_feed_glob
from fibreledger.streaming.job import StreamJob, read_feed_stream


def replay(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Stream the job's feeds directly from ``data_dir``, splitting the files across micro-batches, and return its result.

    Each batch reads at least one file. A later call resumes from the job's checkpoint and processes only new files.
    """
    spark = job.warehouse.spark
    sources = Feeds.in_folder(spark, data_dir).open(job.feed_names())

    def open_stream(feed: str) -> DataFrame:
        files_per_batch = math.ceil(len(sources[feed].inputFiles()) / num_batches)
        return read_feed_stream(
            spark, feed, get_feed_glob(spark, data_dir, feed), files_per_batch
        )

    job.drain(Feeds(spark, open_stream))
    return job.result()
