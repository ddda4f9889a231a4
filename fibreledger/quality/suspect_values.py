"""Checks for values that pass validation but are likely to distort the portfolio."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Scope
from fibreledger.functions.measures import first_matching_label
from fibreledger.functions.text import normalise_text
from fibreledger.operators.joins import lookup_join
from fibreledger.stages.brands import brand_group, is_in_brand_groups
from fibreledger.stages.snapshots import (
    HISTORY_KEY,
    PK_COLUMNS,
    get_keyed_snapshots,
    build_portfolio_filters,
)


def find_fee_outliers(service_months: DataFrame, factor: int = 10) -> DataFrame:
    """Return portfolio rows whose fee is negative or at least ``factor`` times the modal fee.

    The modal fee is the most frequent positive fee per brand, plan and month, with ties broken by the lowest fee.
    ``service_months`` is read twice.
    """
    group_keys = ["brand_ds", "plan_id", "mes"]
    fee_counts = (
        service_months.filter("monthly_fee > 0")
        .groupBy(*group_keys, "monthly_fee")
        .count()
    )
    modal_fees = fee_counts.groupBy(group_keys).agg(
        F.min(F.struct(-F.col("count"), "monthly_fee"))["monthly_fee"].alias(
            "usual_fee"
        )
    )
    fee = F.col("monthly_fee")
    outlier_type = first_matching_label(
        {"negative": fee < 0, "inflated": fee >= F.col("usual_fee") * factor}
    )
    return (
        lookup_join(service_months, modal_fees, group_keys)
        .select(
            *HISTORY_KEY,
            "brand_ds",
            "plan_id",
            "monthly_fee",
            "usual_fee",
            outlier_type.alias("fault"),
        )
        .filter("fault is not null")
    )


def find_ignored_corrections(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Return portfolio rows whose snapshot was redelivered with a different plan or fee that deduplication dropped.

    The portfolio breaks ties between same-day snapshots by keeping the one with the greatest values, which is not
    necessarily the latest delivery.
    """
    snapshot_key = ["fecha_datos", *PK_COLUMNS]
    plan_cols = ["plan_id", "monthly_fee"]
    return (
        get_keyed_snapshots(snapshots, scope)
        .groupBy(F.hash(*HISTORY_KEY), *HISTORY_KEY)
        .agg(
            F.max(F.struct(*snapshot_key, F.struct(*plan_cols).alias("terms"))).alias(
                "kept"
            ),
            F.max(
                F.struct(
                    *snapshot_key, "loaded_at", F.struct(*plan_cols).alias("terms")
                )
            ).alias("resent"),
        )
        .filter("kept.terms != resent.terms")
        .selectExpr(
            *HISTORY_KEY,
            "kept.fecha_datos",
            "kept.terms.*",
            *(f"resent.terms.{name} as resent_{name}" for name in plan_cols),
            "resent.loaded_at as resent_at",
        )
    )


def find_unlisted_brands(
    snapshots: DataFrame, scope: Scope, max_edit_distance: int = 2
) -> DataFrame:
    """Return the brand spellings of rows that fail only the brand filter, with the closest listed brand, if any.

    Matching ignores case and padding. The Levenshtein distance must be at most ``max_edit_distance`` and less than
    half the length of the listed brand.
    """
    filters = build_portfolio_filters(scope)
    is_listed = filters.pop("unlisted_brand")
    unlisted_brands = (
        snapshots.filter(reduce(and_, filters.values()) & ~is_listed)
        .groupBy("brand_ds")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("service_id").alias("services"),
        )
    )
    distances = F.transform(
        F.lit(scope.brands),
        lambda brand: F.struct(
            F.levenshtein(normalise_text("brand_ds"), normalise_text(brand)).alias(
                "edits"
            ),
            brand.alias("brand"),
        ),
    )
    candidates = F.filter(
        distances,
        lambda x: (x.edits <= max_edit_distance) & (2 * x.edits < F.length(x.brand)),
    )
    return unlisted_brands.withColumns(
        {
            "likely_brand": F.array_min(candidates).brand,
            "edits": F.array_min(candidates).edits,
        }
    )


def find_misrouted_lines(
    readings: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Return lines of a listed brand that appear only in another group's feed, so router matching misses them."""
    return (
        readings.filter(is_in_brand_groups(groups))
        .withColumn("expected_feed", brand_group(groups))
        .groupBy("line_code", "brand_ds", "expected_feed")
        .agg(
            F.count("*").alias("readings"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.expr("bool_or(feed = expected_feed)").alias("is_found"),
        )
        .filter("not is_found")
        .drop("is_found")
    )
