"""Resample sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is first filled with full copies of all its documents. For the remainder, documents
are ranked by random odds divided by inclusion odds and selected in that order until the word count is closest to the
target. The cutoff comes from a histogram of the ranks, so no source is ever sorted in a single task. Sampling operates
on document sizes rather than the text itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.llm.columns import WORD_PATTERN, temp_column_name, with_lookup_fields
from fibreledger.llm.runtime import stored
from fibreledger.operators.joins import lookup_join

# Ranks follow a logistic distribution, so a bin holds at most about 1 / (4 * BINS_PER_UNIT) of a source's documents.
BINS_PER_UNIT = 256
MAX_PROBABILITY = 1 - 1e-12


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights to sources by cycling through ``pattern``, with sources sorted by code point, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in pattern])[position % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    length_exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A total of ``budget`` times the corpus word count is allocated in proportion to each ``source``'s ``weight`` in
    ``weights``. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to the
    other sources by weight. A document's probability of being sampled once more on top of the full copies scales with
    its size to the power ``length_exponent``. Each source's sampled word count is within half a document of its
    target, and the result is deterministic for given rows and seed.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null text has size 0,
    and documents of size 0 are never sampled. Rows with the same ``doc_id`` and text are sampled as one document.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and max_copies must be at least 1"
        )
    source_key = F.struct(F.col("source").alias("source"))
    size = F.col("size")
    docs = docs.withColumn(
        "size",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    length_weight = F.when(size > 0, F.pow(size, length_exponent))
    doc_stats = stored(
        docs.select(
            source_key.alias("key"),
            "size",
            uniform.alias("draw"),
            length_weight.alias("appeal"),
        )
    )
    quotas = stored(
        _compute_source_quotas(
            doc_stats,
            weights.select(source_key.alias("key"), "weight"),
            budget,
            max_copies,
        )
    )
    sampling_plans = stored(
        quotas.join(_compute_rank_cutoffs(doc_stats, quotas), "key", "left")
    )

    def build_output_fields(plan: Column) -> Column:
        is_sampled = F.coalesce(
            _rank(uniform, length_weight * plan["chance_per_appeal"]) <= plan["cut"],
            F.lit(False),
        )
        copies = F.when(
            size > 0, plan["whole_copies"] + is_sampled.cast("int")
        ).otherwise(0)
        return F.struct(
            *(plan[name].alias(name) for name in ("source_size", "target")),
            copies.alias("copies"),
        )

    return with_lookup_fields(docs, source_key, sampling_plans, build_output_fields)


def repeat_rows(docs: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    temp_col = temp_column_name()
    return docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(temp_col)


def _rank(uniform: Column, probability: Column) -> Column:
    """Return the Pareto sampling rank: the log of the random odds divided by the inclusion odds."""
    probability = F.when(probability > MAX_PROBABILITY, MAX_PROBABILITY).otherwise(
        probability
    )
    return F.ln(uniform / (1 - uniform)) - F.ln(probability / (1 - probability))


def _compute_source_quotas(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, its number of full copies and the ``remainder`` left to sample.

    Targets are allocated by water-filling: each is a common level times the source's weight, up to a cap. Sources
    reach their caps in order of cap / weight. Each source yields a candidate level by assuming that all earlier
    sources are capped, and the maximum candidate is the actual level.
    """
    sources = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.expr("sum(size * appeal) as mass")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("key")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight.isNotNull(), size * max_copies).otherwise(0)
    cap_window = Window.orderBy(cap / weight, "key")
    global_window = Window.partitionBy()
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(F.desc(cap / weight), F.desc("key"))
    )
    level = (
        F.sum(size).over(global_window) * float(budget) - capped_words
    ) / uncapped_weight
    with_levels = sources.join(weights, "key", "left").withColumn("level", level)
    targets = with_levels.withColumn(
        "target",
        F.least(cap.cast("double"), F.max("level").over(global_window) * weight),
    )

    whole_copies = (
        F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("int")
    )
    remainder = F.col("target") - whole_copies * size
    return targets.select(
        *("key", "source_size", "target"),
        whole_copies.alias("whole_copies"),
        remainder.alias("remainder"),
        F.try_divide(remainder, "mass").alias("chance_per_appeal"),
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each source's inclusive rank cutoff as ``cut``. Only the bin that exhausts the remainder is sorted."""
    ranked = (
        lookup_join(
            doc_stats.filter("size > 0"),
            quotas.filter("remainder > 0"),
            ["key"],
            "inner",
        )
        .withColumn("rank", _rank(F.col("draw"), F.expr("appeal * chance_per_appeal")))
        .withColumn("bin", F.floor(F.col("rank") * BINS_PER_UNIT))
    )

    def compute_running_remainder(df: DataFrame, order_col: str) -> DataFrame:
        """Sum ``words`` per source and ``order_col`` value, and subtract all preceding words from ``remainder``."""
        totals = df.groupBy("key", "remainder", order_col).agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - F.col("words")
        return totals.withColumn("remainder", F.col("remainder") - preceding_words)

    cutoff_bins = compute_running_remainder(ranked, "bin").filter(
        "remainder > 0 and remainder <= words"
    )
    cutoff_bin_docs = lookup_join(
        ranked.drop("remainder"), cutoff_bins, ["key", "bin"], "inner"
    )
    bin_start = F.floor(F.col("rank") * BINS_PER_UNIT) / BINS_PER_UNIT
    candidate_cutoff = F.when(
        F.expr("words <= 2 * remainder"), F.col("rank")
    ).otherwise(bin_start)
    return (
        compute_running_remainder(cutoff_bin_docs, "rank")
        .groupBy("key")
        .agg(F.max(candidate_cutoff).alias("cut"))
    )
