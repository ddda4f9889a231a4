"""Fuzzy matching of services that have no router to orphan routers that have no service."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.measures import first_matching_label
from fibreledger.functions.text import normalise_text
from fibreledger.operators.joins import lookup_join
from fibreledger.operators.layout import add_missing_columns, union_with_label
from fibreledger.operators.ranking import top_n_per_key
from fibreledger.session import materialize, run_concurrently
from fibreledger.sources.feeds import INDICATORS_FEED, Feeds
from fibreledger.stages.brands import brand_group, is_in_brand_groups
from fibreledger.stages.devices import LINE_KEY, get_router_readings
from fibreledger.stages.services import get_active_services

# Score for each matching field. Consecutive serial numbers look alike, ports are reassigned and a customer may
# have many lines, so those fields have the lowest weights. The two code fields must come first.
MATCH_FIELD_WEIGHTS = {
    "code": 5,
    "near_code": 3,
    "work_order": 4,
    "access_line": 4,
    "port": 3,
    "customer": 2,
}

# Code lengths eligible for fuzzy matching. Shorter codes give false positives; longer values are not valid codes.
FUZZY_CODE_LENGTH_RANGE = (5, 40)

SERVICE_KEYS = ["brand_ds", "service_id"]


def normalise_code(code: str) -> Column:
    """Upper-case a code, strip non-alphanumeric characters and map look-alike letters to digits.

    Returns null for values without digits, which are placeholders.
    """
    cleaned = F.regexp_replace(F.upper(code), r"[^\p{L}\p{N}]", "")
    return F.when(F.col(code).rlike("[0-9]"), F.translate(cleaned, "OIL", "011"))


def generate_deletion_variants(code: Column) -> Column:
    """Return the code and all of its single-character deletions.

    Two codes share a variant if they differ by one substitution, deletion or transposition.
    """
    positions = F.sequence(F.lit(0), F.length(code))
    variants = F.transform(
        positions, lambda pos: F.concat(F.left(code, pos), F.substr(code, pos + 2))
    )
    return F.when(
        F.length(code).between(*FUZZY_CODE_LENGTH_RANGE), F.array_distinct(variants)
    )


def match_orphan_routers(feeds: Feeds, scope: Scope) -> DataFrame:
    """Return one row per unmatched active service, with its most likely orphan router.

    A service is unmatched if no router in its brand group reports any of its codes.

    ``confidence`` is ``high`` if several fields match and ``medium`` if one does. It is ``low`` if other routers
    match on the same fields, another service scores higher for the router or only ``near_code`` matches. It is
    ``none``, with a null router, if nothing matches or the only matching field is shared by several routers or
    several services.
    """
    services, routers = run_concurrently(
        feeds.spark,
        [
            lambda: materialize(_prepare_services(feeds, scope)),
            lambda: materialize(_prepare_routers(feeds, scope)),
        ],
    )
    orphans = lookup_join(
        routers, services.select("line_code").distinct(), ["line_code"], "left_anti"
    )
    matched = lookup_join(
        services, routers.select(LINE_KEY).distinct(), LINE_KEY, "left_semi"
    )
    unmatched = lookup_join(
        services, matched.select(SERVICE_KEYS).distinct(), SERVICE_KEYS, "left_anti"
    )

    candidates = materialize(
        _discard_ambiguous_matches(materialize(_find_best_matches(unmatched, orphans)))
    )
    best_scores = candidates.groupBy("feed", "router").agg(
        F.max("score").alias("best_claim")
    )
    confidence_rules = {
        "none": F.isnull("router"),
        "low": F.expr("tied or score < best_claim or agrees_on = array('near_code')"),
        "medium": F.size("agrees_on") == 1,
    }
    return lookup_join(candidates, best_scores, ["feed", "router"]).select(
        *SERVICE_KEYS,
        *LINE_KEY,
        F.col("router.line_code").alias("router_line_code"),
        F.col("router.remote_id").alias("router_remote_id"),
        "score",
        "agrees_on",
        first_matching_label(confidence_rules, "high").alias("confidence"),
    )


def _find_best_matches(services: DataFrame, routers: DataFrame) -> DataFrame:
    """Find the highest-scoring router in the same feed for each service, if any matches.

    To avoid pairwise comparison, both sides are exploded into all subsets of their match fields and equi-joined on
    them. This finds the exact best match with bounded work per row, even if a field is heavily skewed.
    """
    router = F.struct("line_code", "remote_id")
    join_keys = ["feed", "subset", "values"]
    router_lookup = (
        _explode_field_subsets(routers)
        .filter("subset > 0")
        .groupBy(join_keys)
        .agg(
            F.min(router).alias("router"),
            (F.min(router) != F.max(router)).alias("tied"),
        )
    )
    matches = lookup_join(
        _explode_field_subsets(services), router_lookup, join_keys
    ).filter("subset = 0 or router is not null")
    score = F.aggregate(
        _filter_by_subset_mask(F.lit(list(MATCH_FIELD_WEIGHTS.values()))),
        F.lit(0),
        lambda acc, weight: acc + weight,
    )
    scored = matches.withColumns(
        {
            "score": score,
            "agrees_on": _filter_by_subset_mask(F.lit(list(MATCH_FIELD_WEIGHTS))),
        }
    )
    order_by = [
        F.desc("score"),
        F.desc(F.size("agrees_on")),
        "tied",
        "router",
        "subset",
        "line_code",
    ]
    return top_n_per_key(scored, SERVICE_KEYS, order_by, 1, "place")


def _discard_ambiguous_matches(matches: DataFrame) -> DataFrame:
    """Clear matches that rely on a single field shared with other routers or other services."""
    match_keys = ["feed", "router", "subset"]
    service_counts = (
        matches.filter("router is not null")
        .groupBy(match_keys)
        .agg(F.count("*").alias("claimants"))
    )
    is_ambiguous = F.expr("size(agrees_on) = 1 and (tied or claimants > 1)")
    defaults = {"router": F.lit(None), "score": F.lit(0), "agrees_on": F.array()}
    updates = {
        name: F.when(is_ambiguous, default).otherwise(F.col(name))
        for name, default in defaults.items()
    }
    return lookup_join(matches, service_counts, match_keys).withColumns(updates)


def _prepare_services(feeds: Feeds, scope: Scope) -> DataFrame:
    active = get_active_services(feeds[INDICATORS_FEED], scope.period).filter(
        is_in_brand_groups(scope.groups) & F.isnotnull("service_id")
    )
    flattened = active.selectExpr(
        *SERVICE_KEYS,
        "customer_id",
        "upper(fix_access.provisioning_code) as line_code",
        "fix_access.workorderid as workorder_id",
        "fix_access.iua",
        "fix_access.remote_id",
    )
    return flattened.distinct().select(
        *SERVICE_KEYS,
        brand_group(scope.groups).alias("feed"),
        "line_code",
        _build_match_fields(),
    )


def _prepare_routers(feeds: Feeds, scope: Scope) -> DataFrame:
    detail_cols = ["brand_ds", "customer_id", "workorder_id", "iua", "remote_id"]
    routers = {}
    for group in scope.groups:
        readings = get_router_readings(
            feeds[group.router_feed], group, scope.period
        ).filter("provcode_id is not null")
        aligned = add_missing_columns(readings, dict.fromkeys(detail_cols, "string"))
        routers[group.name] = aligned.selectExpr(
            "upper(provcode_id) as line_code", *detail_cols
        )
    return (
        union_with_label(routers, "feed")
        .distinct()
        .select(*LINE_KEY, "remote_id", _build_match_fields())
    )


def _build_match_fields() -> Column:
    """Build an array of match fields in ``MATCH_FIELD_WEIGHTS`` order, with null for missing values.

    The ``:n`` suffix that routers append to their port is stripped.
    """
    fields: Mapping[str, Column] = {
        "code": normalise_code("line_code"),
        "near_code": F.lit(None).cast("string"),
        "work_order": normalise_text("workorder_id"),
        "access_line": normalise_text("iua"),
        "port": normalise_text(F.substring_index("remote_id", ":", 1)),
        "customer": F.concat(
            normalise_text("brand_ds"),
            F.lit("/"),
            F.nullif(normalise_text("customer_id"), F.lit("")),
        ),
    }
    return F.array(
        *(F.nullif(fields[name], F.lit("")) for name in MATCH_FIELD_WEIGHTS)
    ).alias("clues")


def _explode_field_subsets(df: DataFrame) -> DataFrame:
    """Explode each row into all subsets of its non-null match fields, including the empty subset.

    Each subset is a bitmask and its values. Each deletion variant of the code adds further subsets, in which the
    variant is used as ``near_code`` instead of the exact code.
    """
    variants = F.coalesce(generate_deletion_variants(F.col("clues")[0]), F.array())
    variant_fields = F.concat(
        F.array(F.lit(None), "variant"), F.slice("clues", 3, len(MATCH_FIELD_WEIGHTS))
    )
    return (
        df.withColumn(
            "variant", F.explode(F.array_append(variants, F.lit(None).cast("string")))
        )
        .withColumn(
            "clues",
            F.when(F.isnull("variant"), F.col("clues")).otherwise(variant_fields),
        )
        .withColumn(
            "subset",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(MATCH_FIELD_WEIGHTS) - 1))),
        )
        .filter("variant is null or getbit(subset, 1) = 1")
        .withColumn("values", _filter_by_subset_mask(F.col("clues")))
        .filter(F.forall("values", F.isnotnull))
        .drop("clues", "variant")
    )


def _filter_by_subset_mask(field_values: Column) -> Column:
    return F.filter(field_values, lambda _, position: F.getbit("subset", position) == 1)
