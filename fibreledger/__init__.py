"""A monthly history of broadband services, their routers and their set-top boxes, built with PySpark."""

from fibreledger.config import BRAND_GROUPS, GMM, KRTV, BrandGroup, Period, Scope
from fibreledger.plans.erasure import erase_customers
from fibreledger.plans.load import delete_months, resume_load, run_load
from fibreledger.plans.request import Mode, Staging
from fibreledger.plans.transfer import export_history, import_history
from fibreledger.session import build_session
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.warehouse import Warehouse

__all__ = [
    "BRAND_GROUPS",
    "GMM",
    "KRTV",
    "BrandGroup",
    "Feeds",
    "Mode",
    "Period",
    "Scope",
    "Staging",
    "Warehouse",
    "build_session",
    "delete_months",
    "erase_customers",
    "export_history",
    "import_history",
    "resume_load",
    "run_load",
]
