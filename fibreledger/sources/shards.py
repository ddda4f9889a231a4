"""Read sharded tables that share a name prefix as a single DataFrame."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.sources.files import glob_literal


def read_shards(
    spark: SparkSession, folder: str, prefix: str, suffix_column: str | None = None
) -> DataFrame:
    """Read every Parquet file or folder in ``folder`` whose name starts with ``prefix`` in a single scan.

    Schemas are merged, so a column missing from a shard is null for that shard's rows. If ``suffix_column`` is
    given, it is added with the part of each row's shard name that follows the prefix.
    """
    shards_df = spark.read.option("mergeSchema", True).parquet(
        glob_literal(f"{folder}/{prefix}") + "*"
    )
    return (
        shards_df
        if suffix_column is None
        else shards_df.select("*", _extract_shard_suffix(prefix).alias(suffix_column))
    )


def read_table_shards(spark: SparkSession, database: str, prefix: str) -> DataFrame:
    """Union all catalog tables in ``database`` whose names start with ``prefix``."""
    tables = spark.catalog.listTables(database, f"{prefix}*")
    shard_dfs = [
        spark.table(f"{database}.{table.name}")
        for table in sorted(tables)
        if not table.isTemporary
    ]
    if not shard_dfs:
        raise LookupError(f"{database} has no table that starts with {prefix}")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), shard_dfs
    )


def _extract_shard_suffix(prefix: str) -> Column:
    """Extract the shard suffix from each row's file path.

    Spark URL-encodes the path, so the prefix is encoded before matching and the suffix is decoded afterwards.
    """
    encoded_prefix = re.sub(
        r'[ "#%<>?\[\\\]^`{|}]', lambda match: quote(match[0]), prefix
    )
    raw_suffix = F.substring_index(
        F.substring_index("_metadata.file_path", f"/{encoded_prefix}", -1), "/", 1
    )
    suffix = F.substring_index(raw_suffix, ".parquet", 1)
    return F.when(
        suffix.contains("%"), F.url_decode(F.replace(suffix, F.lit("+"), F.lit("%2B")))
    ).otherwise(suffix)
