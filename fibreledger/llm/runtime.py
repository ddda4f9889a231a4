"""Spark session setup and checkpointing helpers for the corpus operators."""

from __future__ import annotations

import io
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from fibreledger.session import materialize, create_scratch_folder
from fibreledger.sources.files import Folder

BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE_NAME = "fibreledger-workers.zip"
# Spark rejects a second file with the same name, so only one thread may upload the archive.
_UPLOAD_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    with _UPLOAD_LOCK:
        if not any(file_uri.endswith(f"/{_ARCHIVE_NAME}") for file_uri in sc.listFiles):
            folder = Folder(spark, create_scratch_folder(spark, "code"))
            folder.create_file(_ARCHIVE_NAME, _build_package_archive())
            sc.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to ``path`` or the shared checkpoint folder, with eager cleanup of its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def load_or_compute(
    folder: Folder, name: str, fingerprint: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result ``name`` from ``folder``, or compute and store it if no earlier call completed it.

    Each attempt writes to its own subfolder, and the manifest ``<name>.json`` then points to the completed one.
    ``fingerprint`` identifies the inputs; a stored result with a different fingerprint raises ``FileExistsError``.
    """
    manifest_name = f"{name}.json"
    if folder.has(manifest_name):
        manifest = folder.read_json(manifest_name)
        if manifest["origin"] != fingerprint:
            raise FileExistsError(
                f"{folder.path} holds {name} of {manifest['origin']}, not of {fingerprint}"
            )
        return folder.spark.read.parquet(f"{folder.path}/{manifest['folder']}")
    attempt_dir = f"{name}-{uuid4().hex}"
    df = stored(compute(), f"{folder.path}/{attempt_dir}")
    folder.create_json(manifest_name, {"origin": fingerprint, "folder": attempt_dir})
    return df


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).resolve().parent.parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
