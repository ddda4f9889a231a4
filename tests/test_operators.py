from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fibreledger.operators.graphs import find_chain_roots, connected_components
from fibreledger.operators.joins import (
    as_of_join,
    fan_out_join,
    lookup_join,
    find_missing_rows,
)
from fibreledger.operators.layout import (
    append_columns,
    add_missing_columns,
    union_by_name,
)
from fibreledger.operators.ranking import max_row_per_key, add_row_numbers
from fibreledger.operators.sampling import stratified_sample
from fibreledger.operators.upsert import DuplicateKeyError, require_unique_keys, upsert
from tests.feed_rows import values


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


def test_append_columns_rejects_existing_column_name(table):
    with pytest.raises(ValueError, match="pk"):
        append_columns(table("PK int", (1,)), {"pk": F.lit(2)})


def test_add_missing_columns_skips_existing_columns(table):
    result_df = add_missing_columns(table("a int", (1,)), {"A": "string", "b": "date"})
    assert result_df.dtypes == [("a", "int"), ("b", "date")]
    assert values(result_df) == [(1, None)]


def test_union_by_name_keeps_duplicates(table):
    assert values(
        union_by_name([table("a int, b int", (1, 2)), table("b int, a int", (2, 1))])
    ) == [(1, 2), (1, 2)]


@pytest.mark.parametrize("join", [lookup_join, fan_out_join])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_joins_match_plain_join(table, join, how):
    left_df = table(
        "key string, a int",
        *[("hot", n) for n in range(20)],
        ("alone", 0),
        (None, 1),
        ("hot", 0),
    )
    right_df = table(
        "key string, b int",
        *[("hot", n) for n in range(30)],
        (None, 2),
        ("other", 3),
        ("hot", 0),
    )
    assert values(join(left_df, right_df, ["key"], how)) == values(
        left_df.join(right_df, "key", how)
    )


def test_as_of_join_matches_latest_event_at_or_before_row_time(table):
    df = table(
        "key string, asked int",
        ("a", 1),
        ("a", 2),
        ("a", 4),
        ("a", 9),
        ("b", 9),
        (None, 9),
    )
    events_df = table(
        "key string, label string, seen int",
        ("a", "x", 2),
        ("a", "z", 2),
        ("a", "b", 5),
        (None, "n", 1),
    )
    assert values(as_of_join(df, events_df, ["key"], "asked", "seen")) == [
        (None, 9, None, None),
        ("a", 1, None, None),
        ("a", 2, 2, "z"),
        ("a", 4, 2, "z"),
        ("a", 9, 5, "b"),
        ("b", 9, None, None),
    ]


def test_find_missing_rows_is_null_safe(table):
    df = table("a string, b int", (None, 1), (None, 2), (None, 2), ("null", 1))
    assert values(find_missing_rows(df, table("a string, b int", (None, 1)))) == [
        (None, 2),
        ("null", 1),
    ]


def test_max_row_per_key_orders_nulls_last_and_ignores_map_columns(table):
    schema = "key int, tags map<int,int>, `a.b` int"
    df = table(schema, (1, {1: 1}, None), (1, {2: 2}, -5), (None, {}, 1), (None, {}, 2))
    result_df = max_row_per_key(df, ["key"], ["tags", "a.b"])
    assert {row.key: (row.tags, row["a.b"]) for row in result_df.collect()} == {
        1: ({2: 2}, -5),
        None: ({}, 2),
    }


def test_bucketed_row_numbers_match_window_row_number(spark):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, null, id % 5) as key", "id * 37 % 500 as value"
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() over (partition by key order by value)",
        "count(*) over (partition by key)",
    )
    assert values(
        add_row_numbers(df, ["key"], [F.expr("value div 40")], ["value"])
    ) == values(expected_df)


def test_upsert_updates_listed_columns_and_never_matches_null_keys(table):
    schema = "key int, kept string, updated string"
    target_df = table(
        schema,
        (1, "old", "old"),
        (2, None, "old"),
        (3, "old", "old"),
        (None, "old", "old"),
    )
    source_df = table(
        schema,
        (1, "new", "new"),
        (2, "new", None),
        (4, "new", "new"),
        (None, "new", "new"),
    )
    assert values(upsert(target_df, source_df, ["key"], ["updated"])) == [
        (None, "new", "new"),
        (None, "old", "old"),
        (1, "old", "new"),
        (2, None, None),
        (3, "old", "old"),
        (4, "new", "new"),
    ]


def test_only_non_null_keys_must_be_unique(table):
    require_unique_keys(table("key int", (1,), (None,), (None,)), ["key"])
    with pytest.raises(DuplicateKeyError, match="2 rows for key=1"):
        require_unique_keys(table("key int", (1,), (1,)), ["key"])


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    stratum_sizes = {0: 1, 1: 100, 2: 101, None: 798}
    df = spark.range(1000).selectExpr(
        "id", "case when id < 1 then 0 when id < 101 then 1 when id < 202 then 2 end s"
    )
    sample = values(stratified_sample(df, ["s"], ["id"], 0.07, seed=1))
    assert Counter(stratum for _, stratum, _ in sample) == {0: 1, 1: 7, 2: 8, None: 56}
    assert all(size == stratum_sizes[stratum] for _, stratum, size in sample)
    reordered_df = df.repartition(3).sortWithinPartitions(-df.id)
    assert (
        values(stratified_sample(reordered_df, ["s"], ["id"], 0.07, seed=1)) == sample
    )
    assert values(stratified_sample(df, ["s"], ["id"], 0.07, seed=2)) != sample


def test_connected_components_match_min_label_propagation(table):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((399, spoke) for spoke in range(300, 399)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(table("a int, b int", *edges, *edges[:50]))
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_find_chain_roots_resolves_chains_of_any_length(table):
    parents_df = table(
        "node int, parent int",
        *[(node, node - 1) for node in range(1, 200)],
        (500, 3),
        (600, 599),
    )
    expected = [
        *((node, node - 1, 0, node) for node in range(1, 200)),
        (500, 3, 0, 4),
        (600, 599, 599, 1),
    ]
    assert values(find_chain_roots(parents_df)) == expected


def test_graph_operators_handle_empty_input(table):
    assert connected_components(table("a int, b int")).isEmpty()
    assert find_chain_roots(table("node int, parent int")).isEmpty()
