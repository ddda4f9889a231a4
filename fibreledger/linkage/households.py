"""Group customers of all brands into households by shared dwelling, phone number or identity document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.functions.text import non_empty
from fibreledger.operators.graphs import connected_components
from fibreledger.operators.joins import lookup_join
from fibreledger.session import materialize
from fibreledger.stages.snapshots import CUSTOMER_KEY


def extract_customer_attributes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot each customer's distinct ``columns`` values into ``trait`` and ``value``. Empty strings become null."""
    keyed = df.dropna(subset=CUSTOMER_KEY).select(
        *CUSTOMER_KEY, F.array(*map(non_empty, columns)).alias("values")
    )
    attributes = F.explode(F.map_from_arrays(F.lit(list(columns)), "values")).alias(
        "trait", "value"
    )
    return keyed.distinct().select(*CUSTOMER_KEY, attributes)


def resolve_households(attributes: DataFrame) -> DataFrame:
    """Return each customer with their household's minimum customer key, member count and brand count.

    A household is a connected component of customers who share attribute values. Each customer is linked only to
    the minimum customer key with the same value, so a common value adds one edge per customer, not one per pair.
    """
    attributes = materialize(
        attributes.select("trait", "value", F.struct(*CUSTOMER_KEY).alias("node"))
    )
    non_null = attributes.filter("value is not null")
    shared_values = (
        non_null.groupBy("value", "trait")
        .agg(F.min("node").alias("first_holder"), F.max("node").alias("last_holder"))
        .filter("first_holder != last_holder")
    )
    edges = lookup_join(non_null, shared_values, ["value", "trait"], "inner")
    roots = connected_components(edges.select("node", "first_holder"))

    # Root nodes have no row of their own, so add 1 to each count to include them.
    other_brand = F.when(
        F.col("node.brand_ds") != F.col("root.brand_ds"), F.col("node.brand_ds")
    )
    sizes = roots.groupBy("root").agg(
        (F.count("*") + 1).alias("members"),
        (F.count_distinct(other_brand) + 1).alias("brands"),
    )
    customers = attributes.select("node").distinct()
    members = lookup_join(customers, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    return lookup_join(members, sizes, ["root"]).selectExpr(
        "node.*",
        "root.brand_ds as household_brand",
        "root.customer_id as household_customer",
        "coalesce(members, 1) as members",
        "coalesce(brands, 1) as brands",
    )
