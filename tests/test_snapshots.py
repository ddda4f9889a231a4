"""Tests for selecting the latest snapshot per service and month."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fibreledger.config import BRAND_GROUPS, DEFAULT_SCOPE
from fibreledger.operators.ranking import max_row_per_key
from fibreledger.stages.brands import brand_group
from fibreledger.stages.snapshots import (
    HISTORY_KEY,
    get_latest_snapshots,
    get_qualifying_snapshots,
    get_snapshot_sort_columns,
)
from tests.feed_rows import at, make_snapshot


def test_latest_snapshots_scan_stage_has_no_sort(make_feeds, capsys):
    qualifying_df = get_qualifying_snapshots(
        make_feeds(customer_base=[make_snapshot()])["customer_base"], DEFAULT_SCOPE
    )
    get_latest_snapshots(qualifying_df, BRAND_GROUPS).explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        "FileScan" in scan_stage
        and "HashAggregate" in scan_stage
        and "Sort" not in scan_stage
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("odd.name", "string(unix_seconds(loaded_at) % 7)"),
        ("score", "double('-0.0')"),
        ("tags", "map(1, plan_id)"),
        ("fecha_datos", "string(fecha_datos)"),
        ("LOADED_AT", "loaded_at"),
    ],
)
def test_latest_snapshots_match_full_ranking(make_feeds, column, value):
    choice = random.Random(5).choice
    rows = [
        make_snapshot(
            choice([20241129, 20241130, 20241201, 20241202]),
            customer_id=f"C{i % 40:02d}",
            plan_id=choice([None, 1, 2]),
            loaded_at=choice(
                [
                    None,
                    at("11-30"),
                    at("12-02"),
                    at("12-02T00:00:00.000001"),
                    at("12-20"),
                ]
            ),
            **choice(
                [{}, {}, {"phone_nm": None}, {"service_id": "1", "phone_nm": "0001"}]
            ),
        )
        for i in range(800)
    ]
    snapshots_df = make_feeds(customer_base=rows)["customer_base"].withColumn(
        column, F.expr(value)
    )
    qualifying_df = get_qualifying_snapshots(snapshots_df, DEFAULT_SCOPE)
    expected_df = max_row_per_key(
        qualifying_df,
        [*HISTORY_KEY, brand_group(BRAND_GROUPS)],
        get_snapshot_sort_columns(qualifying_df.columns),
    )
    actual_df = get_latest_snapshots(qualifying_df, BRAND_GROUPS)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
