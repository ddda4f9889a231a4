"""Tests for invariants that must hold for any input."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fibreledger import Feeds
from fibreledger.config import DEFAULT_SCOPE
from fibreledger.operators.upsert import upsert
from fibreledger.stages.portfolio import Enrichment, monthly_portfolio
from tests.feed_rows import values

small_values = st.none() | st.integers(0, 3)
tables = st.lists(
    st.tuples(small_values, small_values, small_values),
    max_size=5,
    unique_by=lambda row: row[0],
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(target=tables, source=tables)
def test_upsert_is_idempotent_except_for_null_keys(spark, target, source):
    def to_df(rows):
        arrays_df = spark.range(1).select(
            F.explode(F.lit([list(row) for row in rows]).cast("array<array<int>>"))
        )
        return arrays_df.selectExpr(
            "col[0] as key", "col[1] as kept", "col[2] as updated"
        )

    first_result = values(upsert(to_df(target), to_df(source), ["key"], ["updated"]))
    keys = [key for key, _, _ in first_result if key is not None]
    assert sorted(keys) == sorted({key for key, _, _ in target + source} - {None})

    second_result = values(
        upsert(to_df(first_result), to_df(source), ["key"], ["updated"])
    )
    assert Counter(second_result) == Counter(first_result) + Counter(
        row for row in source if row[0] is None
    )


def test_portfolio_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, messy_dir
):
    def collect_portfolio(feeds):
        enrichment = Enrichment.from_feeds(feeds, DEFAULT_SCOPE)
        return values(
            monthly_portfolio(feeds["customer_base"], enrichment, DEFAULT_SCOPE)
        )

    original = Feeds.in_folder(spark, messy_dir)
    shuffled = Feeds(
        spark,
        lambda name: original[name]
        .union(original[name])
        .repartition(5)
        .sortWithinPartitions(F.rand(1)),
    )
    assert collect_portfolio(shuffled) == collect_portfolio(original)
