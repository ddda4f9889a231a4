from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fibreledger.session import IterationCheckpointer
from tests.feed_rows import values


def test_only_latest_checkpoint_is_retained(spark):
    checkpointer = IterationCheckpointer(spark)
    df = spark.range(2)
    for _ in range(3):
        df = checkpointer.store(df.selectExpr("id + 10 as id"))
    latest_dir = Path(urlparse(df.inputFiles()[0]).path).parent
    assert values(df) == [30, 31] and list(latest_dir.parent.iterdir()) == [latest_dir]


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    df = checkpointer.store(spark.range(2))
    with pytest.raises(PySparkException, match="broken"):
        checkpointer.store(df.filter("raise_error('broken') is null"))
    assert values(df) == [0, 1]
