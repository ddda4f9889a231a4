"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.operators.ranking import add_row_numbers

BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, and add the stratum size as ``stratum_rows``.

    Selects the rows with the smallest seeded hashes of ``id_cols``, which must form a unique key, so the sample is
    independent of row order and partitioning. The leading bits of the hash spread each stratum across many tasks.
    The input is scanned twice.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {fraction}")
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    numbered_df = add_row_numbers(
        df,
        strata_cols,
        [F.shiftright(row_hash, 64 - BUCKET_BITS)],
        [row_hash, *id_cols],
    )
    is_sampled = (F.col("row_number") - 1) * ratio.denominator < F.col(
        "group_rows"
    ) * ratio.numerator
    return (
        numbered_df.filter(is_sampled)
        .drop("row_number")
        .withColumnRenamed("group_rows", "stratum_rows")
    )
