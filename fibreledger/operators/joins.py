"""Skew-tolerant equi-joins. Null keys never match, and no broadcast hints are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.functions.measures import all_not_null

SALT_BITS = 10


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks only if both inputs come directly from
    a shuffle and no downstream step relies on the join's partitioning. Grouping the lookup by the join keys just
    before the join breaks the first condition, and grouping by them afterwards breaks the second. Adding a hash of
    the keys to the join keys restores both, and lets the join sort on a number instead of on strings with long
    common prefixes.
    """
    key_hash = F.expr(
        f"xxhash64({', '.join(f'string({key})' for key in keys)}) as _route"
    )
    return (
        rows.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def fan_out_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a salted left or inner join that tolerates key skew on either side.

    ``partners`` is salted, and each left row is replicated once per salt value that actually occurs for its key.
    This spreads a hot key across many tasks without replicating ordinary keys over the whole salt range.
    """
    salt = F.shiftright(F.xxhash64(*partners.columns), 64 - SALT_BITS)
    salted_df = partners.filter(all_not_null(keys)).withColumn("_slice", salt)
    # Spark would merge a distinct() here with one in partners, then scan partners twice instead of reusing that shuffle.
    key_salts_df = (
        salted_df.groupBy(*keys, "_slice").count().filter("count > 0").drop("count")
    )
    return lookup_join(
        lookup_join(rows, key_salts_df, keys, how), salted_df, [*keys, "_slice"], how
    ).drop("_slice")


def timeline_join(
    rows: DataFrame, events_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add a ``timeline`` column with the distinct events for each row's key, as an array of structs.

    This is the basis for as-of and range joins: the caller filters the array, which avoids a many-to-many join.
    ``events_df`` must have only a few distinct events per key and day, so that the date range bounds the array size.
    """
    event_struct = F.struct(*(name for name in events_df.columns if name not in keys))
    timelines_df = events_df.groupBy(F.hash(*keys), *keys).agg(
        F.collect_set(event_struct).alias("timeline")
    )
    return lookup_join(rows, timelines_df.select(*keys, "timeline"), keys, how)


def as_of_join(
    rows: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_day_col: str,
    event_day_col: str,
) -> DataFrame:
    """Join each row to the latest event for its key on or before ``row_day_col``, with nulls if there is none.

    Ties on the same day are broken by the greatest remaining column values. ``events_df`` must meet the
    cardinality requirement of ``timeline_join``.
    """
    value_cols = [
        name for name in events_df.columns if name not in (*keys, event_day_col)
    ]
    joined_df = timeline_join(
        rows, events_df.select(*keys, event_day_col, *value_cols), keys
    )
    latest_event = F.array_max(
        F.filter("timeline", lambda event: event[event_day_col] <= F.col(row_day_col))
    )
    return joined_df.select(*rows.columns, F.inline(F.array(latest_event)))


def find_missing_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``existing_df``, using a null-safe anti join."""
    row_struct = F.struct(*rows.columns).alias("_row")
    return lookup_join(
        rows.distinct().select(row_struct),
        existing_df.select(row_struct),
        ["_row"],
        "left_anti",
    ).select("_row.*")
