"""Small working tables built from the feeds in ``data_dir``, stored in the ``output`` warehouse or in scratch space."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE, Period, Scope
from fibreledger.operators.joins import find_missing_rows
from fibreledger.operators.upsert import upsert
from fibreledger.session import materialize
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.devices import LINE_KEY, get_line_readings
from fibreledger.stages.portfolio import customer_boxes
from fibreledger.stages.snapshots import get_latest_snapshots, get_qualifying_snapshots


def refresh_customer_boxes(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Overwrite ``customer_boxes`` with the box models of all listed brands' customers and return the table."""
    boxes = customer_boxes(Feeds.in_folder(spark, data_dir), scope)
    return (
        Warehouse.at_or_scratch(spark, output)
        .table("customer_boxes")
        .replace(boxes)
        .read()
    )


def register_lines(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Append new reporting lines to ``known_lines``, creating it if needed, and return the table."""
    lines = get_line_readings(Feeds.in_folder(spark, data_dir), scope).select(LINE_KEY)
    table = (
        Warehouse.at_or_scratch(spark, output).table("known_lines").ensure(lines.schema)
    )
    return table.append(find_missing_rows(lines, table.read())).read()


def roll_terms_forward(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Upsert this month's plan and fee into last month's services, inserting services that are new this month."""
    term_cols = ["plan_id", "monthly_fee"]
    month = F.lit(scope.period.current_month)
    last_month = (scope.period.current_month - timedelta(days=1)).replace(day=1)
    two_month_scope = scope.during(
        Period(max(scope.period.start, last_month), scope.period.end)
    )
    qualifying = get_qualifying_snapshots(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], two_month_scope
    )
    latest = get_latest_snapshots(qualifying, scope.groups)
    df = materialize(latest.select("pk", "mes", "fecha_datos", *term_cols))
    return upsert(
        df.filter(F.col("mes") < month),
        df.filter(F.col("mes") == month),
        ["pk"],
        term_cols,
    )
