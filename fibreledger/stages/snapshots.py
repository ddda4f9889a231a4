"""Filter customer snapshots for the portfolio and select the latest one per service and month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fibreledger.config import BrandGroup, Scope
from fibreledger.functions.dates import (
    parse_compact_date,
    is_compact_date_in_period,
    to_compact_date,
    end_of_utc_day,
    month_start,
    to_utc_date,
)
from fibreledger.functions.measures import all_not_null
from fibreledger.functions.text import concat_key, quoted
from fibreledger.operators.layout import append_columns
from fibreledger.operators.ranking import max_row_per_key
from fibreledger.stages.brands import brand_group, is_in_brand_groups

CUSTOMER_KEY = ["brand_ds", "customer_id"]
PK_COLUMNS = ["brand_ds", "customer_id", "service_id", "phone_nm"]
HISTORY_KEY = ["pk", "mes"]
BAD_DATE_COUNT_COLUMN = "_bad_dates"

# Columns that ``build_portfolio_filters`` restricts to a single value.
PORTFOLIO_FILTER_VALUES = {
    "daily": True,
    "billing_type": "POSTPAID",
    "service_type": "BROADBAND",
}


def build_portfolio_filters(scope: Scope) -> dict[str, Column]:
    """Return the predicates a snapshot must satisfy, keyed by rejection reason."""
    return {
        "outside_period": is_compact_date_in_period("fecha_datos", scope.period),
        "not_daily": F.col("daily"),
        "not_postpaid": F.col("billing_type") == "POSTPAID",
        "not_broadband": F.col("service_type") == "BROADBAND",
        "unlisted_brand": is_in_brand_groups(scope.groups),
    }


def snapshot_day() -> Column:
    return parse_compact_date("fecha_datos")


def arrived_after_month_end() -> Column:
    """Flag snapshots that arrived too late for the daily load, which only updates the current month."""
    return to_utc_date("loaded_at") > F.last_day("mes")


def get_qualifying_snapshots(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Return in-scope daily snapshots of postpaid broadband services, adding the month ``mes`` and key ``pk``.

    The key is concatenated without separators, so different services can collide. It is null if any part is null.
    """
    return _with_history_key(
        snapshots.filter(reduce(and_, build_portfolio_filters(scope).values()))
    )


def get_keyed_snapshots(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Return the qualifying snapshots with a non-null key, which can be tracked over time."""
    return get_qualifying_snapshots(snapshots.filter(all_not_null(PK_COLUMNS)), scope)


def get_snapshot_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return the sort columns: the snapshot date, then the other columns in order as deterministic tiebreakers."""
    return [
        "fecha_datos",
        *(
            name
            for name in columns
            if name.lower() not in ("fecha_datos", *HISTORY_KEY)
        ),
    ]


def get_latest_snapshots(
    qualifying: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Return the latest snapshot per brand group, key and month. Null keys within a group count as one key."""
    candidates = _deduplicate_unchanged_snapshots(qualifying)
    return max_row_per_key(
        candidates,
        [*HISTORY_KEY, brand_group(groups)],
        get_snapshot_sort_columns(qualifying.columns),
    )


def preaggregate_snapshots(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Select the latest snapshot per key and month and count unparseable dates in a single scan.

    Rows with an unparseable date are nulled out, so they aggregate to one row with only ``BAD_DATE_COUNT_COLUMN`` set.
    The schema must satisfy ``can_preaggregate``.
    """
    in_range = F.col("fecha_datos").between(
        to_compact_date(scope.period.start), to_compact_date(scope.period.end)
    )
    may_qualify = reduce(
        and_, (build_portfolio_filters(scope) | {"outside_period": in_range}).values()
    )
    candidates = _with_history_key(
        snapshots.filter(
            F.isnotnull("fecha_datos") & (may_qualify | snapshot_day().isNull())
        )
    )
    has_valid_date = F.isnotnull("mes")
    masked_columns = [
        F.when(has_valid_date, F.col(quoted(field.name))).alias(
            field.name, metadata=field.metadata
        )
        for field in candidates.schema
    ]
    flagged_df = append_columns(
        candidates.select(masked_columns),
        {BAD_DATE_COUNT_COLUMN: (~has_valid_date).cast("long")},
    )
    return get_latest_snapshots(flagged_df, scope.groups).drop(*HISTORY_KEY)


def can_preaggregate(snapshots: DataFrame) -> bool:
    """Return whether the snapshot date is an integer and grouping preserves the values of every column."""
    types = {field.name.lower(): field.dataType for field in snapshots.schema}
    return isinstance(types["fecha_datos"], IntegralType) and all(
        map(_is_grouping_safe, types.values())
    )


def split_at_period_start(
    snapshots: DataFrame, scope: Scope
) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into those both dated and loaded before the period, and the rest.

    Files are written in arrival order, so each side can skip the other's files even if they contain a few outlier dates.
    """
    start = scope.period.start
    cutoffs = {"fecha_datos": to_compact_date(start)}
    if ("loaded_at", "timestamp") in snapshots.dtypes:
        cutoffs["loaded_at"] = end_of_utc_day(start - timedelta(days=1))
    is_before_period = reduce(
        and_,
        (
            F.col(name).isNotNull() & (F.col(name) < cutoff)
            for name, cutoff in cutoffs.items()
        ),
    )
    return snapshots.filter(is_before_period), snapshots.filter(~is_before_period)


def get_service_months(
    snapshots: DataFrame, scope: Scope, columns: Sequence[str]
) -> DataFrame:
    """Return ``pk``, ``mes`` and the requested columns for keyed portfolio rows, without the cost of enrichment.

    Sort columns after the last requested column cannot affect the result, so they are pruned.
    """
    sort_columns = get_snapshot_sort_columns(snapshots.columns)
    required_columns = sort_columns[
        : 1
        + max(
            index for index, name in enumerate(sort_columns) if name.lower() in columns
        )
    ]
    pruned_df = get_keyed_snapshots(snapshots, scope).select(
        *map(quoted, required_columns), *HISTORY_KEY
    )
    return get_latest_snapshots(pruned_df, scope.groups).select(*HISTORY_KEY, *columns)


def _with_history_key(snapshots: DataFrame) -> DataFrame:
    return append_columns(
        snapshots, {"mes": month_start(snapshot_day()), "pk": concat_key(*PK_COLUMNS)}
    )


def _deduplicate_unchanged_snapshots(qualifying: DataFrame) -> DataFrame:
    """Keep the latest of a month's snapshots that differ only in date and load time. The others cannot rank first.

    Ranking sorts every row a task reads, and daily snapshots decompress to many times their file size.
    A hash aggregate instead holds one narrow entry per distinct state. If aggregation could alter values of this
    schema, the input is returned unchanged and the ranking deduplicates it.
    """
    if not can_preaggregate(qualifying):
        return qualifying
    types = {field.name.lower(): field.dataType for field in qualifying.schema}
    aggregations = {"fecha_datos": F.max("fecha_datos")}
    if types.get("loaded_at") == TimestampType():
        # Encode date and load time as one number, null load times lowest. A struct would force a sort-based aggregate.
        sort_key = F.expr(
            "fecha_datos * 1e20BD + coalesce(unix_micros(loaded_at), -1e19BD)"
        )
        aggregations["loaded_at"] = F.max_by("loaded_at", sort_key)
    if types.keys() >= set(PK_COLUMNS):
        aggregations["pk"] = concat_key(*PK_COLUMNS)
    if BAD_DATE_COUNT_COLUMN in types:
        aggregations[BAD_DATE_COUNT_COLUMN] = F.sum(BAD_DATE_COUNT_COLUMN)
    group_columns = [
        quoted(name) for name in qualifying.columns if name.lower() not in aggregations
    ]
    agg_exprs = [
        aggregations[name.lower()].alias(name)
        for name in qualifying.columns
        if name.lower() in aggregations
    ]
    return (
        qualifying.groupBy(*group_columns)
        .agg(*agg_exprs)
        .select(*map(quoted, qualifying.columns))
    )


def _is_grouping_safe(kind: DataType) -> bool:
    """Return whether values of this type group together only if identical, unlike 0.0 and -0.0 or collated strings."""
    if isinstance(kind, StructType):
        return all(_is_grouping_safe(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_grouping_safe(kind.elementType)
    datetime_types = (DateType, TimestampType, TimestampNTZType)
    return kind in (StringType(), BooleanType()) or isinstance(
        kind, (IntegralType, DecimalType, *datetime_types)
    )
