"""Entry points that run the data quality checks on the feeds in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE, Scope
from fibreledger.operators.sampling import stratified_sample
from fibreledger.operators.upsert import upsert
from fibreledger.plans.history import UNIFIED_HISTORY_TABLE
from fibreledger.plans.load import build_control_log, run_load
from fibreledger.plans.rehearsal import PREVIOUS_LOAD_DATE, prepare_upsert_inputs
from fibreledger.plans.request import Mode, Staging
from fibreledger.quality import deliveries, histories, losses, matching, suspect_values
from fibreledger.quality.validation import validate_feeds
from fibreledger.session import materialize
from fibreledger.sources.feeds import (
    INDICATORS_FEED,
    SNAPSHOTS_FEED,
    Feeds,
    get_device_feed_names,
    feed_names,
)
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.devices import get_line_readings
from fibreledger.stages.portfolio import (
    ENRICHMENT_COLUMNS,
    Enrichment,
    customer_boxes,
    keyed_portfolio,
)
from fibreledger.stages.services import (
    get_scope_routers,
    get_scope_services,
    get_active_services,
)
from fibreledger.stages.snapshots import HISTORY_KEY, PK_COLUMNS, get_service_months


def source_validation(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count rows per feed and verdict, quarantining invalid rows in ``output`` (a scratch directory by default)."""
    warehouse = Warehouse.at_or_scratch(spark, output)
    return validate_feeds(
        Feeds.in_folder(spark, data_dir), warehouse, scope.groups, strict
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report daily completeness, redeliveries and late arrivals for each feed."""
    return deliveries.compute_daily_freshness(
        Feeds.in_folder(spark, data_dir).open(feed_names(scope.groups)), scope.period
    )


def feed_volume_anomalies(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find days when a device feed's volume for a brand was far below or above that of the previous week."""
    return deliveries.detect_volume_anomalies(
        Feeds.in_folder(spark, data_dir).open(get_device_feed_names(scope.groups)),
        scope,
    )


def source_text_profile(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Profile each text column for nulls, padding and case variants, which break exact matches."""
    return deliveries.profile_text_columns(
        Feeds.in_folder(spark, data_dir).open(feed_names(scope.groups))
    )


def portfolio_filter_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Break down all snapshot rows by the first filter that drops them, exposing misspelt and unlisted brands."""
    return losses.compute_filter_funnel(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def service_key_collisions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find distinct services that share a history key, and show which one the portfolio keeps."""
    return losses.find_key_collisions(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def null_key_losses(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count services dropped from the history because a missing key component makes their key null."""
    return losses.count_null_keys(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def late_snapshot_losses(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find service months whose snapshots all arrived after the month had closed."""
    return losses.find_late_only_months(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def base_kpi_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Reconcile services between the snapshots and the service indicators, by brand and month."""
    feeds = Feeds.in_folder(spark, data_dir)
    return losses.reconcile_services(
        feeds[SNAPSHOTS_FEED], feeds[INDICATORS_FEED], scope
    )


def unbilled_services(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find revenue leakage: months in which an active service has router readings but no billing snapshot."""
    feeds = Feeds.in_folder(spark, data_dir)
    return losses.find_unbilled_months(
        feeds[SNAPSHOTS_FEED],
        feeds[INDICATORS_FEED],
        get_line_readings(feeds, scope),
        scope,
    )


def fee_outliers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find portfolio rows with a negative or abnormally high fee, which distort all fee totals."""
    service_months = get_service_months(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED],
        scope,
        ["brand_ds", "plan_id", "monthly_fee"],
    )
    return suspect_values.find_fee_outliers(materialize(service_months))


def ignored_snapshot_corrections(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find portfolio rows that retain a plan or fee corrected by a later delivery of the same snapshot."""
    return suspect_values.find_ignored_corrections(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def brand_spelling_suggestions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find unlisted brand spellings that exclude services from the portfolio, and suggest the closest listed brand."""
    return suspect_values.find_unlisted_brands(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def misrouted_routers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find routers that appear only in another brand group's feed."""
    return suspect_values.find_misrouted_lines(
        get_line_readings(Feeds.in_folder(spark, data_dir), scope), scope.groups
    )


def enrichment_ambiguity(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find portfolio rows with multiple candidates for their service details, router or set-top box."""
    feeds = Feeds.in_folder(spark, data_dir)
    service_months = get_service_months(feeds[SNAPSHOTS_FEED], scope, PK_COLUMNS)
    routers = materialize(get_scope_routers(feeds, scope))
    candidate_counts = matching.count_service_candidates(
        get_scope_services(feeds, scope), routers, scope.groups
    )
    return matching.find_ambiguous_rows(
        service_months, candidate_counts, customer_boxes(feeds, scope), scope.groups
    )


def router_match_diagnosis(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report whether each fixed service matches a router model and, if not, why."""
    return matching.diagnose_router_matches(Feeds.in_folder(spark, data_dir), scope)


def orphan_routers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find routers with readings whose provisioning code matches no active service."""
    feeds = Feeds.in_folder(spark, data_dir)
    return matching.find_orphan_lines(
        get_line_readings(feeds, scope),
        get_active_services(feeds[INDICATORS_FEED], scope.period),
    )


def router_owner_mismatches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find provisioning codes whose router and service have different customers, which suggests code reuse."""
    feeds = Feeds.in_folder(spark, data_dir)
    return matching.find_owner_mismatches(
        get_line_readings(feeds, scope),
        get_active_services(feeds[INDICATORS_FEED], scope.period),
    )


def portfolio_router_as_of(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each portfolio row's router model as of its snapshot day, flagging rows that hold a different model."""
    feeds = Feeds.in_folder(spark, data_dir)
    portfolio = keyed_portfolio(feeds, scope, with_boxes=False)
    return matching.get_router_as_of(
        portfolio, get_line_readings(feeds, scope), scope.groups
    )


def stratified_audit_sample(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic portfolio sample, stratified by brand and month, for manual review of device assignments.

    Sampling runs before enrichment, so only the sampled rows are enriched.
    """
    feeds = Feeds.in_folder(spark, data_dir)
    service_months = materialize(
        get_service_months(feeds[SNAPSHOTS_FEED], scope, PK_COLUMNS)
    )
    sample_df = stratified_sample(
        service_months, ["brand_ds", "mes"], HISTORY_KEY, fraction, seed
    )
    enriched_df = Enrichment.from_feeds(feeds, scope).apply(sample_df)
    return enriched_df.select(
        *HISTORY_KEY, "brand_ds", "router_model_id", "deco_model", "stratum_rows"
    )


def load_audit(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run a load and return its control log: the portfolio rows written per brand group and the period covered."""
    feeds = Feeds.in_folder(spark, data_dir)
    period = scope.period
    options = {
        "mode": Mode.FIRST_LOAD,
        "staging": Staging.NONE,
        "stop_after": "portfolios",
    }
    output = Warehouse.at_or_scratch(spark).path
    return build_control_log(
        run_load(
            feeds,
            output,
            start=period.start,
            run_date=period.end,
            groups=scope.groups,
            **options,
        )
    )


def merge_change_log(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Preview what the daily upsert would insert, update and erase in the history tables of a previous load."""
    month_to_date = scope.period.month_to_date
    warehouse, source_df = prepare_upsert_inputs(
        Feeds.in_folder(spark, data_dir), scope, previous_load_date, month_to_date
    )
    return histories.preview_upsert(
        warehouse.table(UNIFIED_HISTORY_TABLE).read([month_to_date.current_month]),
        source_df,
        scope.groups,
    )


def history_drift(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Compare a previous load plus one daily upsert with a full rebuild, to decide which months to overwrite."""
    warehouse, rebuilt_df = prepare_upsert_inputs(
        Feeds.in_folder(spark, data_dir), scope, previous_load_date, scope.period
    )
    history_df = warehouse.table(UNIFIED_HISTORY_TABLE).read()
    is_current_month = F.col("mes") == scope.period.current_month
    upserted_df = upsert(
        history_df.filter(is_current_month),
        rebuilt_df.filter(is_current_month),
        HISTORY_KEY,
        ENRICHMENT_COLUMNS,
    )
    return histories.compute_drift(
        history_df.filter(~is_current_month).unionByName(upserted_df),
        rebuilt_df,
        scope.groups,
    )
