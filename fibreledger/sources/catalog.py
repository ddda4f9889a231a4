"""Register warehouse tables as SQL views, with partition pruning for filters on ``mes``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from fibreledger.functions.text import quoted, sql_text
from fibreledger.operators.layout import union_by_name
from fibreledger.session import run_concurrently
from fibreledger.sources.files import Journal
from fibreledger.sources.warehouse import MONTH_COLUMN, Table, Warehouse


def register_temporary_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each table as a session-scoped temporary view."""
    for table in warehouse.tables():
        monthly_dfs = [
            table.read([month]).withColumn(MONTH_COLUMN, F.lit(month))
            for month in table.months()
        ]
        union_by_name(monthly_dfs or [table.read()]).createOrReplaceTempView(table.name)


def expose(warehouse: Warehouse, database: str) -> None:
    """Register each table as a view in ``database``, and persist that name so that later writes refresh the views."""
    if _get_database_journal(warehouse).latest()[1] != database:
        _get_database_journal(warehouse).append(database)
    refresh_catalog(warehouse)


def refresh_catalog(warehouse: Warehouse) -> None:
    """Refresh the catalog views if the warehouse has been registered with ``expose``."""
    _, database = _get_database_journal(warehouse).latest()
    if database:
        qualified_warehouse = Warehouse(warehouse.spark, warehouse.root.full_path())
        qualified_warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(f'{qualified_warehouse.path}/database')}"
        )
        run_concurrently(
            qualified_warehouse.spark,
            [
                partial(_repoint_view, table, database)
                for table in qualified_warehouse.tables()
            ],
        )


def _get_database_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.root, "exposed")


def _repoint_view(table: Table, database: str) -> None:
    """Register the table's folders as partitions of a new external table, then repoint the view to it.

    The swap is atomic for readers. Older external tables are then dropped, which does not delete their data files.
    """
    spark = table.warehouse.spark
    prefix = f"files_of_{table.name}_"
    external_table_name = f"{prefix}{table.changes()}"
    _create_external_table(table, f"{database}.{external_table_name}")
    columns = ", ".join(map(quoted, table.schema().names))
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{table.name} AS SELECT {columns} FROM {database}.{external_table_name}"
    )
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE '{prefix}*'").collect():
        if (
            row.tableName != external_table_name
            and row.tableName.removeprefix(prefix).isdigit()
        ):
            spark.sql(f"DROP TABLE {database}.{row.tableName}")


def _create_external_table(table: Table, name: str) -> None:
    spark = table.warehouse.spark
    schema = table.schema()
    if MONTH_COLUMN in schema.names:
        partition_columns = f"{MONTH_COLUMN}, _folder"
        paths_by_spec_prefix = {
            f"{MONTH_COLUMN} = '{month}', _folder": table.folders([month])
            for month in table.months()
        }
    else:
        partition_columns, paths_by_spec_prefix = "_folder", {
            "_folder": table.folders()
        }
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}, _folder INT) USING parquet PARTITIONED BY ({partition_columns}) "
        f"LOCATION {sql_text(f'{table.warehouse.path}/{table.name}/partitions')}"
    )
    partition_clauses = [
        f"PARTITION ({spec_prefix} = {index}) LOCATION {sql_text(path)}"
        for spec_prefix, paths in paths_by_spec_prefix.items()
        for index, path in enumerate(paths)
    ]
    if partition_clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}")
