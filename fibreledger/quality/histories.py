"""Load audits: staged row counts, upsert previews and drift in the history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Scope
from fibreledger.functions.measures import first_matching_label
from fibreledger.functions.text import quoted
from fibreledger.operators.layout import add_missing_columns, union_with_label
from fibreledger.stages.brands import brand_group
from fibreledger.stages.portfolio import ENRICHMENT_COLUMNS, get_snapshot_columns
from fibreledger.stages.snapshots import HISTORY_KEY

HISTORY_JOIN_KEYS = ["brand_group", *HISTORY_KEY]


def count_staged_rows(portfolio_df: DataFrame, scope: Scope) -> DataFrame:
    """Build a load's audit log: the portfolio row count per group, including empty groups, and the run's dates."""
    group_names = F.explode(F.lit([group.name for group in scope.groups])).alias(
        "brand_group"
    )
    all_groups_df = portfolio_df.sparkSession.range(1, numPartitions=1).select(
        group_names
    )
    return (
        portfolio_df.select(brand_group(scope.groups).alias("brand_group"), "mes")
        .unionByName(all_groups_df, allowMissingColumns=True)
        .groupBy("brand_group")
        .agg(
            F.count("mes").alias("registros_insertados"),
            F.lit(scope.period.start).alias("periodo_inicio"),
            F.lit(scope.period.end).alias("periodo_fin"),
        )
    )


def count_catalog_table_rows(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Count total rows and rows with a device model per catalog table and month, as read through Spark SQL.

    A table that is empty or has no month column produces a single row with a null month.
    """
    dfs_by_table = {}
    for table_name in table_names:
        df = add_missing_columns(
            spark.sql(f"SELECT * FROM {database}.{table_name}"), {"mes": "date"}
        )
        model_column = (
            "router_model_id" if "router_model_id" in df.columns else "deco_model"
        )
        dfs_by_table[table_name] = df.select("mes", F.col(model_column).alias("model"))
    monthly_counts_df = (
        union_with_label(dfs_by_table, "table_name")
        .groupBy("table_name", "mes")
        .agg(F.count("*").alias("row_count"), F.count("model").alias("model_rows"))
    )
    all_tables_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(table_names))).alias("table_name")
    )
    return all_tables_df.join(monthly_counts_df, "table_name", "left").fillna(0)


def preview_upsert(
    target_df: DataFrame, source_df: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Return each source row's upsert action, changed columns and number of values that would be set to null."""
    joined_df = _pack_for_comparison(source_df, "new", groups).join(
        _pack_for_comparison(target_df, "old", groups), HISTORY_JOIN_KEYS, "left"
    )
    column_names = sorted(ENRICHMENT_COLUMNS)
    changed_exprs = [
        f"if(old is not null and old.{name} is distinct from new.{name}, '{name}', null)"
        for name in column_names
    ]
    nulled_exprs = [
        f"int(old.{name} is not null and new.{name} is null)" for name in column_names
    ]
    action = first_matching_label(
        {"insert": F.isnull("old"), "update": F.size("changed_columns") > 0},
        "unchanged",
    )
    return joined_df.withColumn(
        "changed_columns", F.array_compact(F.array(*map(F.expr, changed_exprs)))
    ).select(
        "brand_group",
        "pk",
        action.alias("action"),
        "changed_columns",
        F.expr(" + ".join(nulled_exprs)).alias("erased_values"),
    )


def compute_drift(
    stored_df: DataFrame, recomputed_df: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Count the stored history's missing, stale and surplus rows per group and month, relative to recomputed rows."""
    joined_df = _pack_for_comparison(stored_df, "old", groups).join(
        _pack_for_comparison(recomputed_df, "new", groups), HISTORY_JOIN_KEYS, "full"
    )
    metrics = {
        "stored_rows": "count(old)",
        "fresh_rows": "count(new)",
        "missing_rows": "count_if(pk is not null and old is null)",
        "stale_snapshots": "count_if(old_snapshot != new_snapshot)",
        "stale_enrichment": "count_if(old != new)",
        "surplus_null_keys": "count_if(pk is null and new is null) - count_if(pk is null and old is null)",
    }
    return joined_df.groupBy("brand_group", "mes").agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def _pack_for_comparison(
    df: DataFrame, alias: str, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Pack the snapshot and enrichment columns into two structs for null-safe, field-by-field comparison."""
    return df.select(
        brand_group(groups).alias("brand_group"),
        *HISTORY_KEY,
        F.struct(*map(quoted, get_snapshot_columns(df))).alias(f"{alias}_snapshot"),
        F.struct(*ENRICHMENT_COLUMNS).alias(alias),
    )
