"""Record linkage jobs that run on the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import DEFAULT_SCOPE, GMM, Scope
from fibreledger.linkage.households import (
    extract_customer_attributes,
    resolve_households,
)
from fibreledger.linkage.lineage import build_service_lineage
from fibreledger.linkage.stray_routers import match_orphan_routers
from fibreledger.sources.feeds import INDICATORS_FEED, Feeds


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers across brands into households by dwelling, phone number or identity document."""
    feeds = Feeds.in_folder(spark, data_dir)
    contacts = extract_customer_attributes(
        feeds[INDICATORS_FEED], ["phone_nm", "fix_access.gescal37"]
    )
    return resolve_households(
        contacts.unionByName(
            extract_customer_attributes(feeds[GMM.router_feed], ["identity_ds"])
        )
    )


def service_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fixed service back through brand switches, moves and takeovers to the root of its chain."""
    return build_service_lineage(Feeds.in_folder(spark, data_dir)[INDICATORS_FEED])


def router_probable_matches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find the most likely orphan router for each unmatched service by code, work order, line, port and customer."""
    return match_orphan_routers(Feeds.in_folder(spark, data_dir), scope)
