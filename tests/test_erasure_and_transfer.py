"""Tests for customer erasure and for history export and import."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fibreledger import (
    Feeds,
    Mode,
    Staging,
    erase_customers,
    export_history,
    import_history,
    run_load,
)
from fibreledger.config import DEFAULT_SCOPE
from fibreledger.plans.transfer import IMPORT_QUARANTINE_TABLE
from fibreledger.quality.validation import validate_feeds
from fibreledger.session import materialize
from fibreledger.stages.portfolio import Enrichment, monthly_portfolio
from tests.feed_rows import (
    at,
    day,
    make_gmm_box,
    gmm_router,
    make_indicator,
    make_snapshot,
    values,
    write_feeds,
)

# Synthetic remarks covering values that a CSV round trip tends to corrupt.
REMARKS = [
    None,
    "",
    " padded ",
    "%N",
    "%0A%25",
    'a,"b"\\',
    '"',
    "x\r\ny\rz\n",
    "\0\t\x85",
    "#",
    "😀",
    "null",
]


def test_erasure_applies_to_all_files_and_subsequent_runs(spark, warehouse, make_feeds):
    erased_customer = {"customer_id": "c2 "}
    null_key_rows = [
        make_snapshot(20241130, phone_nm=None),
        make_snapshot(20241130, phone_nm=None, **erased_customer),
    ]
    feeds = make_feeds(
        customer_base=[
            make_snapshot(20241031),
            make_snapshot(),
            make_snapshot(**erased_customer),
            make_snapshot(0, **erased_customer),
            *null_key_rows,
        ],
        service_kpis=[make_indicator(), make_indicator(**erased_customer)],
        routers_gmm=[
            gmm_router("R1"),
            gmm_router("R9", **erased_customer),
            gmm_router("R0", customer_id=None),
        ],
        tv_gmm=[make_gmm_box(**erased_customer)],
    )
    loaded_warehouse = run_load(
        feeds, warehouse.path, run_date=day("12-07"), mode=Mode.FIRST_LOAD
    )
    validate_feeds(feeds, loaded_warehouse, DEFAULT_SCOPE.groups)
    history = loaded_warehouse.table("unified_history")
    october_dirs = history.folders([day("10-01")])
    requests_df = spark.createDataFrame(
        [(" albora", "C2"), ("ALBORA", None)], "brand_ds string, customer_id string"
    )

    deleted_counts = dict(
        values(
            erase_customers(loaded_warehouse, requests_df).filter("rows_lost > 0"),
            "table_name",
            "rows_lost",
        )
    )
    one_row_deleted = dict.fromkeys(
        ["gmm_routers", "gmm_set_top_boxes", "quarantined_customer_base"], 1
    )
    two_rows_deleted = dict.fromkeys(
        ["gmm_monthly_portfolio", "gmm_history", "unified_history"], 2
    )
    assert deleted_counts == one_row_deleted | two_rows_deleted | {"gmm_services": 3}
    assert history.folders([day("10-01")]) == october_dirs
    for file in Path(loaded_warehouse.path).rglob("*.parquet"):
        assert "c2 " not in pq.ParquetFile(file).read().to_pydict().get(
            "customer_id", []
        )

    changes_before = [table.changes() for table in loaded_warehouse.tables()]
    erase_customers(loaded_warehouse, requests_df)
    assert [table.changes() for table in loaded_warehouse.tables()] == changes_before

    run_load(
        feeds, loaded_warehouse.path, run_date=day("12-15"), staging=Staging.INCREMENTAL
    )
    assert values(history.read(), "fecha_datos", "router_model_id") == [
        (20241031, "R9"),
        (20241201, "R1"),
    ]
    assert (
        values(loaded_warehouse.table("gmm_monthly_portfolio").read(), "customer_id")
        == ["C1"] * 3
    )


@pytest.fixture(scope="module")
def exported_rows(spark, tmp_path_factory):
    format_sensitive_fields = {
        "loaded_at": at("04-06T14:30:00.000123"),
        "phone_nm": "007",
    }
    rows = [
        make_snapshot(service_id=str(number), remarks=text, **format_sensitive_fields)
        for number, text in enumerate(REMARKS)
    ]
    input_dir = write_feeds(
        tmp_path_factory.mktemp("other"),
        customer_base=[*rows, make_snapshot(brand_ds="J", phone_nm=None)],
    )
    feeds = Feeds.in_folder(spark, input_dir)
    enrichment = Enrichment.from_feeds(feeds, DEFAULT_SCOPE)
    rows = materialize(
        monthly_portfolio(feeds["customer_base"], enrichment, DEFAULT_SCOPE)
    )
    null_key_df = rows.filter("pk is null")
    return rows.union(null_key_df).union(null_key_df.withColumn("brand_ds", F.lit("j")))


def test_import_preserves_all_values_and_supports_daily_runs(
    exported_rows, warehouse, make_feeds, tmp_path
):
    export_history(
        exported_rows.select(exported_rows.columns[::-1]), f"{tmp_path}/export"
    )
    import_history(f"{tmp_path}/export", warehouse)
    history = warehouse.table("unified_history")
    assert values(
        history.read().union(warehouse.table(IMPORT_QUARANTINE_TABLE).read())
    ) == values(exported_rows)
    assert values(warehouse.table("krtv_history").read(), "brand_ds") == ["J", "J"]
    assert values(warehouse.table(IMPORT_QUARANTINE_TABLE).read(), "brand_ds") == ["j"]
    with pytest.raises(ValueError, match="already exists"):
        import_history(f"{tmp_path}/export", warehouse)

    run_load(
        make_feeds(customer_base=[make_snapshot()]),
        warehouse.path,
        run_date=day("12-15"),
        staging=Staging.NONE,
    )
    assert history.read().count() == len(REMARKS) + 3


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (
            lambda df: df.withColumnRenamed("remarks", "notes"),
            "other columns than expected: notes, remarks",
        ),
        (lambda df: df.withColumn("plan_id", F.lit("one")), "unreadable"),
        (lambda df: df.withColumn("monthly_fee", F.lit("1.005")), "unreadable"),
        (lambda df: df.withColumn("mes", F.lit("2024-12-02")), "unreadable"),
        (lambda df: df.union(df), "2 rows for pk"),
    ],
)
def test_import_rejects_invalid_export_before_writing(
    exported_rows, warehouse, tmp_path, spoil, message
):
    export_history(spoil(exported_rows), f"{tmp_path}/export")
    with pytest.raises(ValueError, match=message):
        import_history(f"{tmp_path}/export", warehouse)
    assert not any(Path(warehouse.path).iterdir())


def test_import_rejects_truncated_line(exported_rows, warehouse, tmp_path):
    truncated_line = ",".join(["%N"] * 13 + ["2024-12-01"])
    (tmp_path / "history.csv").write_text(
        f"{','.join(exported_rows.columns)}\n{truncated_line}\n"
    )
    with pytest.raises(ValueError, match="1 rows of .* are unreadable"):
        import_history(str(tmp_path), warehouse)
