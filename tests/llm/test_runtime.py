from __future__ import annotations

import runpy

import pytest
from pyspark.errors import PySparkException

from fibreledger.llm import runtime
from fibreledger.llm.runtime import prepare_workers, load_or_compute
from fibreledger.sources.files import Folder
from tests.feed_rows import values


def test_package_is_shipped_to_workers_once_even_after_module_reload(spark):
    prepare_workers(spark)
    runpy.run_path(runtime.__file__)["prepare_workers"](spark)
    assert (
        sum(
            path.endswith("fibreledger-workers.zip")
            for path in spark.sparkContext.listFiles
        )
        == 1
    )


def test_recomputes_failed_result_and_reuses_completed_result(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="broken"):
        load_or_compute(
            folder,
            "numbers",
            "a",
            lambda: spark.range(9).filter("id < 8 or raise_error('broken') is null"),
        )
    assert values(load_or_compute(folder, "numbers", "a", lambda: spark.range(2))) == [
        0,
        1,
    ]
    assert values(
        load_or_compute(folder, "numbers", "a", lambda: pytest.fail("computed twice"))
    ) == [0, 1]
    with pytest.raises(FileExistsError, match="of a, not of b"):
        load_or_compute(folder, "numbers", "b", lambda: spark.range(3))
