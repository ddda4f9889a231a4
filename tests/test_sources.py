from __future__ import annotations

from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fibreledger import Feeds, session
from fibreledger.sources.schemas import FEED_SCHEMAS, SchemaError
from fibreledger.sources.shards import read_shards
from tests.feed_rows import at, day, make_snapshot, values


def test_read_shards_matches_prefix_and_merges_schemas(spark, tmp_path):
    prefix = "base [1] _"
    input_dir = f"{tmp_path}/{prefix}root"
    spark.sql("select 1 as id").write.parquet(f"{input_dir}/{prefix}202410")
    spark.sql("select 2 as id, 'new' as note").write.parquet(
        f"{input_dir}/{prefix}a+b c%.parquet"
    )
    spark.sql("select 3 as id").write.parquet(f"{input_dir}/other_202410")
    assert values(read_shards(spark, input_dir, prefix, "suffix")) == [
        (1, None, "202410"),
        (2, "new", "a+b c%"),
    ]


def test_sharded_snapshots_follow_schema_column_order(spark, make_feeds, tmp_path):
    df = make_feeds(customer_base=[make_snapshot()])["customer_base"]
    df.drop("activation_dt").write.parquet(f"{tmp_path}/customer_base_1")
    df.select(F.lit(5).alias("extra"), "*").write.parquet(f"{tmp_path}/customer_base_2")
    merged_df = Feeds.in_folder(spark, str(tmp_path))["customer_base"]
    assert merged_df.columns == [*FEED_SCHEMAS["customer_base"].names, "extra"]
    assert values(merged_df, "activation_dt", "extra") == [
        (None, None),
        (day("01-01"), 5),
    ]


def test_feeds_can_be_read_from_catalog_tables(spark, make_feeds):
    file_feeds = make_feeds(customer_base=[make_snapshot(remarks="kept")])
    file_feeds["customer_base"].drop("remarks").write.saveAsTable("snapshots_1")
    file_feeds["customer_base"].write.saveAsTable("snapshots_2")
    file_feeds["tv_gmm"].write.saveAsTable("boxes")
    catalog_feeds = Feeds.in_catalog(
        spark, {"customer_base": "default.snapshots_*", "tv_gmm": "boxes"}
    )
    assert values(catalog_feeds["customer_base"], "remarks") == [None, "kept"]
    assert catalog_feeds["tv_gmm"].isEmpty()


def test_schema_validation_reports_all_mismatches(make_feeds):
    feeds = make_feeds()
    invalid_columns = {
        "period": F.lit("soon"),
        "fix_access": F.col("fix_access").dropFields("iua"),
    }
    with pytest.raises(
        SchemaError, match="period is string, not date; fix_access.iua is missing"
    ):
        feeds.replacing(
            service_kpis=feeds["service_kpis"].withColumns(invalid_columns)
        )["service_kpis"]


def test_arrival_cutoff_is_end_of_utc_day(make_feeds):
    rows = [
        make_snapshot(plan_id=1, loaded_at=at("12-07T23:59:59")),
        make_snapshot(plan_id=2, loaded_at=at("12-08T00:00:00")),
    ]
    assert values(
        make_feeds(customer_base=rows).arrived_by(day("12-07"))["customer_base"],
        "plan_id",
    ) == [1]


def test_shuffle_partitions_scale_with_input_size_but_never_decrease(
    spark, tmp_path, monkeypatch
):
    isolated_spark = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    (tmp_path / "rows").write_bytes(bytes(5000))
    session.configure_shuffle_partitions(isolated_spark, str(tmp_path))
    assert isolated_spark.conf.get(conf_key, None) is None
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 100)
    session.configure_shuffle_partitions(isolated_spark, str(tmp_path))
    assert isolated_spark.conf.get(conf_key) == "50"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )
