"""Bank deposit reporting and analytics on Spark."""

from depositlens.functions.dates import Cutoff
from depositlens.functions.money import REPORT_RATES, Rates
from depositlens.plans.report.jobs import build_report, deposit_report
from depositlens.session import build_session
from depositlens.sources.catalog_tables import catalog_tables
from depositlens.sources.core_banking import core_banking_tables
from depositlens.sources.tables import BankTables, open_tables

__all__ = [
    "REPORT_RATES",
    "BankTables",
    "Cutoff",
    "Rates",
    "build_report",
    "build_session",
    "catalog_tables",
    "core_banking_tables",
    "deposit_report",
    "open_tables",
]
