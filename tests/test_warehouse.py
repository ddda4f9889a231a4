from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fibreledger import Warehouse
from fibreledger.sources.catalog import expose, register_temporary_views
from fibreledger.sources.files import ConcurrentWriteError, Journal
from fibreledger.sources.schemas import SchemaError
from fibreledger.sources.warehouse import CommitMarker
from tests.feed_rows import day, values

SEPTEMBER = day("09-01")
OCTOBER = day("10-01")
NOVEMBER = day("11-01")


@pytest.fixture
def monthly(spark):
    def make_monthly_df(label, *months):
        return spark.range(1).select(
            F.explode(F.lit(list(months))).alias("mes"), F.lit(label).alias("label")
        )

    return make_monthly_df


@pytest.fixture
def table(warehouse, monthly):
    return warehouse.table("facts").replace(
        monthly("old", SEPTEMBER, OCTOBER, NOVEMBER)
    )


def test_ensure_creates_empty_table_only_if_missing(spark, warehouse, table):
    schema = spark.sql("select map('a', array(1.5)) as `odd.name`, 1 as id").schema
    created_df = warehouse.table("new").ensure(schema).read()
    assert (
        created_df.isEmpty()
        and created_df.schema.simpleString() == schema.simpleString()
    )
    assert (
        table.ensure(schema).read().columns == ["mes", "label"]
        and table.read().count() == 3
    )


def test_replace_overwrites_data_and_schema(spark, table):
    assert values(table.replace(spark.range(2)).read()) == [0, 1]
    assert table.replace(spark.range(0)).read().isEmpty()


def test_replace_months_overwrites_only_listed_partitions_even_with_no_rows(
    table, monthly
):
    september_dirs = table.folders([SEPTEMBER])
    table.replace_months(monthly("new", SEPTEMBER, NOVEMBER), [OCTOBER, NOVEMBER])
    assert values(table.read()) == [(SEPTEMBER, "old"), (NOVEMBER, "new")]
    assert table.folders([SEPTEMBER]) == september_dirs


def test_take_months_retains_partitions_after_source_table_is_dropped(
    warehouse, table, monthly
):
    staging_table = warehouse.table("staged").replace(
        monthly("new", SEPTEMBER, NOVEMBER)
    )
    table.take_months(staging_table, [OCTOBER, NOVEMBER])
    staging_table.drop()
    assert values(table.read()) == [(SEPTEMBER, "old"), (NOVEMBER, "new")]
    assert not any(
        active_dir.startswith(unused_dir)
        for active_dir in table.folders()
        for unused_dir in warehouse.unused_folders()
    )


def test_output_file_count_depends_on_data_not_task_count(spark, warehouse):
    df = spark.range(900, numPartitions=30).select(
        "id", F.add_months(F.lit(SEPTEMBER), F.col("id") % 3).alias("mes")
    )
    assert len(warehouse.table("wide").replace(df).read().inputFiles()) == 3


def test_failed_write_leaves_table_unchanged(table):
    original_rows = values(table.read())
    failing_expr = F.when(
        F.col("mes") == NOVEMBER, F.raise_error("disk full")
    ).otherwise("new")
    with pytest.raises(Exception, match="disk full"):
        table.replace_months(
            table.read().withColumn("label", failing_expr), [OCTOBER, NOVEMBER]
        )
    assert values(table.read()) == original_rows


def test_append_rejects_schema_mismatch(table, monthly):
    for df in (monthly(5, OCTOBER), monthly("new", OCTOBER).select("label", "mes")):
        with pytest.raises(SchemaError):
            table.append(df)


def test_append_compacts_partition_when_folder_limit_is_exceeded(
    table, monthly, monkeypatch
):
    monkeypatch.setattr("fibreledger.sources.warehouse.MOST_FOLDERS", 2)
    september_dirs = table.folders([SEPTEMBER])
    for label in "abc":
        assert len(table.append(monthly(label, OCTOBER)).folders([OCTOBER])) <= 2
    assert values(table.read([OCTOBER]), "label") == ["a", "b", "c", "old"]
    assert table.folders([SEPTEMBER]) == september_dirs


def test_append_with_commit_marker_is_idempotent(table, monthly):
    for _ in range(2):
        table.append(monthly("new", OCTOBER), CommitMarker("stream", 0))
    assert values(table.read([OCTOBER]), "label") == ["new", "old"]
    assert not table.has(CommitMarker("stream", 1)) and not table.has(
        CommitMarker("other", 0)
    )
    assert not table.replace(monthly("anew", OCTOBER)).has(CommitMarker("stream", 0))


def test_stale_commit_marker_raises_instead_of_skipping_write(table, monthly):
    table.append(monthly("new", OCTOBER), CommitMarker("stream", 5))
    with pytest.raises(ConcurrentWriteError, match="checkpoint"):
        table.append(monthly("newer", OCTOBER), CommitMarker("stream", 0))


def test_union_keeps_duplicates_and_is_unaffected_by_source_changes(
    warehouse, table, monthly
):
    other_table = warehouse.table("other").replace(monthly("old", OCTOBER))
    union_table = warehouse.table("union").replace_with_union([table, other_table])
    table.delete_months([OCTOBER])
    other_table.drop()
    assert values(union_table.read(), "mes") == [SEPTEMBER, OCTOBER, OCTOBER, NOVEMBER]
    assert [listed_table.name for listed_table in warehouse.tables()] == [
        "facts",
        "union",
    ]


def test_replace_tables_routes_rows_to_multiple_tables(warehouse, monthly):
    df = monthly("a", SEPTEMBER, OCTOBER).union(monthly("b", OCTOBER))
    warehouse.replace_tables(df, F.col("label"), ["a", "b", "c"])
    assert [warehouse.table(name).read().count() for name in "abc"] == [2, 1, 0]


def test_superseded_folders_are_listed_as_unused_but_stay_readable(
    warehouse, table, monthly
):
    assert warehouse.unused_folders() == []
    previous_df = table.read()
    october_dirs = table.folders([OCTOBER])
    table.replace_months(monthly("new", OCTOBER), [OCTOBER])
    assert warehouse.unused_folders() == october_dirs
    assert values(previous_df, "label") == ["old"] * 3


def test_journal_rejects_duplicate_version(warehouse):
    journal = Journal(warehouse.root, "entries")
    journal.add(1, "first")
    with pytest.raises(ConcurrentWriteError):
        journal.add(1, "second")
    assert journal.latest() == (1, "first")


def test_warehouse_path_is_not_treated_as_glob(spark, tmp_path, monthly):
    table = (
        Warehouse(spark, f"{tmp_path}/odd [1] {{a}}")
        .table("facts")
        .replace(monthly("kept", OCTOBER))
    )
    assert values(table.read(), "label") == ["kept"]


def test_cleanup_deletes_only_unused_folders_written_by_same_instance(
    spark, warehouse, table, monthly
):
    second_warehouse = Warehouse(spark, warehouse.path)
    original_october_dirs = table.folders([OCTOBER])
    for label in ("draft", "final"):
        second_warehouse.table("facts").replace_months(
            monthly(label, OCTOBER), [OCTOBER]
        )
    second_warehouse.discard_own_unused()
    assert warehouse.unused_folders() == original_october_dirs
    assert values(table.read(), "label") == ["final", "old", "old"]


def test_journal_skips_directory_listing_once_a_version_is_cached(
    warehouse, monkeypatch
):
    reader = Journal(warehouse.root, "entries")
    writer = Journal(warehouse.root, "entries")
    writer.add(1, "first")
    reader.latest()
    writer.add(2, "second")
    monkeypatch.delattr("fibreledger.sources.files.Folder.find_last")
    assert reader.latest() == (2, "second")


def test_catalog_views_are_visible_to_other_sessions(spark, warehouse, table):
    warehouse.table("nothing").ensure(table.read().schema)
    expose(warehouse, "exposed")
    other_session = spark.newSession()
    assert values(other_session.table("exposed.facts")) == values(table.read())
    assert other_session.table("exposed.nothing").dtypes == table.read().dtypes


def test_month_filter_on_view_prunes_partitions(spark, warehouse, table):
    expose(warehouse, "pruned")
    register_temporary_views(warehouse)
    for file in Path(table.folders([SEPTEMBER])[0]).glob("*.parquet"):
        # Corrupt the file so that any read of the September partition fails.
        file.write_bytes(b"not Parquet")
    for view_name in ("pruned.facts", "facts"):
        assert values(
            spark.sql(f"select * from {view_name} where mes = '2024-10-01'")
        ) == [(OCTOBER, "old")]
