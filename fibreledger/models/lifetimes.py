"""Survival analysis of router models and Markov chain projection of the router fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.config import Period
from fibreledger.functions.dates import month_start
from fibreledger.operators.ranking import window_by_keys, max_row_per_key
from fibreledger.session import materialize
from fibreledger.stages.devices import LINE_KEY, get_daily_models

MODEL_KEYS = ["feed", "model"]


def estimate_survival_curves(readings: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates of the share of lines that keep their first model beyond each duration.

    A line that never swaps its router is right-censored at its last reading.
    """
    first_model = F.first("model").over(window_by_keys(*LINE_KEY).orderBy("day"))
    swap_day = F.min(F.when(F.col("model") != F.col("first_model"), F.col("day")))
    line_durations = (
        get_daily_models(readings)
        .withColumn("first_model", first_model)
        .groupBy(*LINE_KEY, "first_model")
        .agg(
            F.datediff(F.coalesce(swap_day, F.max("day")), F.min("day")).alias(
                "duration_days"
            ),
            swap_day.alias("swap_day"),
        )
    )
    event_counts = line_durations.groupBy(
        "feed", F.col("first_model").alias("model"), "duration_days"
    ).agg(F.count("*").alias("lines"), F.count("swap_day").alias("swapped"))
    model_window = Window.partitionBy(MODEL_KEYS)
    survival = F.product(F.expr("1 - swapped / at_risk")).over(
        model_window.orderBy("duration_days")
    )
    return (
        event_counts.withColumn(
            "at_risk",
            F.sum("lines").over(model_window.orderBy(F.desc("duration_days"))),
        )
        .filter("swapped > 0")
        .select(
            *MODEL_KEYS,
            "duration_days",
            "at_risk",
            "swapped",
            survival.alias("survival"),
        )
    )


def project_fleet(
    readings: DataFrame, period: Period, months_ahead: int = 12
) -> DataFrame:
    """Project expected lines per model from the current month onwards, using the observed monthly transition rates.

    The readings are aggregated once into transition counts, so each projected month needs only one join on those.
    """
    transitions = materialize(_count_monthly_transitions(readings, period))
    probabilities = materialize(_compute_transition_probabilities(transitions))
    history = F.max(F.when(F.col("model") == F.col("next_model"), F.col("expected")))
    extended_history = F.array_append(
        history, F.sum(F.element_at("expected", -1) * F.col("chance"))
    )

    fleet = transitions.groupBy(MODEL_KEYS).agg(
        F.array(F.sum("current_lines").cast("double")).alias("expected")
    )
    for _ in range(months_ahead):
        fleet = (
            fleet.join(probabilities, MODEL_KEYS)
            .groupBy("feed", "next_model")
            .agg(extended_history)
            .toDF(*MODEL_KEYS, "expected")
        )
    return fleet.select(
        *MODEL_KEYS, F.posexplode("expected").alias("months_ahead", "expected_lines")
    )


def _count_monthly_transitions(readings: DataFrame, period: Period) -> DataFrame:
    """Count line-months by model and ``next_model``, which is null if the line reports no model the next month."""
    model_readings = readings.filter("model is not null").select(
        *LINE_KEY, month_start("day").alias("mes"), "day", "model"
    )
    states = max_row_per_key(
        model_readings.filter(F.col("mes") <= period.current_month),
        [*LINE_KEY, "mes"],
        ["day", "model"],
    )
    line_window = window_by_keys(*LINE_KEY).orderBy("mes")
    next_model = F.when(
        F.lead("mes").over(line_window) == F.add_months("mes", 1),
        F.lead("model").over(line_window),
    )
    return (
        states.withColumn("next_model", next_model)
        .groupBy(*MODEL_KEYS, "next_model")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("mes") == period.current_month).alias("current_lines"),
        )
    )


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the probability of each observed transition.

    Every model also gets a self-transition row, with probability 1 if it has no observed transitions and 0 otherwise.
    """
    observed = transitions.filter("next_model is not null").select(
        *MODEL_KEYS,
        "next_model",
        (F.col("lines") / F.sum("lines").over(Window.partitionBy(MODEL_KEYS))).alias(
            "chance"
        ),
    )
    self_transitions = transitions.groupBy(MODEL_KEYS).agg(
        F.col("model").alias("next_model"),
        (F.count("next_model") == 0).cast("double").alias("chance"),
    )
    return observed.unionByName(self_transitions)
