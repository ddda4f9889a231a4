"""Build lineage chains that link each fixed service to a predecessor that churned shortly before it was added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.functions.text import non_empty
from fibreledger.operators.graphs import find_chain_roots
from fibreledger.operators.joins import lookup_join, timeline_join
from fibreledger.operators.ranking import window_by_keys
from fibreledger.session import materialize
from fibreledger.stages.services import filter_fixed_indicators

LINK_KEYS = ["link", "link_kind"]


def build_service_lineage(indicators: DataFrame, within_days: int = 30) -> DataFrame:
    """Return each fixed service with its predecessor, the root of its chain and its depth in that chain."""
    df = filter_fixed_indicators(indicators).filter("service_id is not null")
    services = df.groupBy("service_id").agg(F.min("period").alias("first_day"))
    chains = find_chain_roots(
        _find_predecessors(df, services, within_days)
    ).withColumnRenamed("node", "service_id")
    return services.join(chains, "service_id", "left").selectExpr(
        "service_id",
        "parent as predecessor_id",
        "coalesce(root, service_id) as root_id",
        "coalesce(depth, 0) as depth",
    )


def _find_predecessors(
    df: DataFrame, services: DataFrame, within_days: int
) -> DataFrame:
    """Find each service's predecessor among older services with the same phone number or dwelling.

    Candidates must have churned at most ``within_days`` days before the add event. The latest churn is selected,
    with ties broken by the lowest service id.
    """
    links = F.posexplode(
        F.array(non_empty("phone_nm"), non_empty("fix_access.gescal37"))
    ).alias("link_kind", "link")
    events = (
        df.filter("kpi in ('adds', 'churn')")
        .select("service_id", "kpi", "period", links)
        .dropna()
        .distinct()
    )
    events = materialize(lookup_join(events, services, ["service_id"], "inner"))

    # Prune per link and churn date: a service can only be selected if no equally old or older one has a lower id.
    candidates = (
        events.filter("kpi = 'churn'")
        .groupBy(*LINK_KEYS, "period", "first_day")
        .agg(F.min("service_id").alias("service_id"))
        .withColumn(
            "smallest",
            F.min("service_id").over(
                window_by_keys(*LINK_KEYS, "period").orderBy("first_day")
            ),
        )
        .filter("service_id = smallest")
        .select(
            *LINK_KEYS,
            (-F.unix_date("period")).alias("recency"),
            "service_id",
            "period",
            "first_day",
        )
    )

    def is_eligible(churn_event: Column) -> Column:
        in_window = F.datediff("period", churn_event["period"]).between(0, within_days)
        return in_window & (churn_event["first_day"] < F.col("first_day"))

    return (
        timeline_join(events.filter("kpi = 'adds'"), candidates, LINK_KEYS, "inner")
        .groupBy(F.col("service_id").alias("node"))
        .agg(
            F.min(F.array_min(F.filter("timeline", is_eligible)))["service_id"].alias(
                "parent"
            )
        )
        .filter("parent is not null")
    )
