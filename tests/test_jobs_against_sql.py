"""Tests that every job with reference SQL returns exactly the same result as that SQL."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from depositlens import REPORT_RATES, Rates
from depositlens.catalog import discover_jobs, load_reference_sql
from tests.support.comparing import assert_matches_sql, assert_same_table, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}

ALTERNATE_RATES = Rates({"USD": 24100, "EUR": 26700}, fallback=170)
ALTERNATE_CONSTANTS = {
    "2023-12-31": "2023-07-04",
    "2024-06-30": "2024-01-31",
    "25000": "24100",
    "33000": "26700",
    "20000": "170",
}


def at_defaults(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), job, data_dir)


def at_other_dates_and_rates(spark, job, data_dir):
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is REPORT_RATES:
            options[name] = ALTERNATE_RATES
        elif str(parameter.default) in ALTERNATE_CONSTANTS:
            options[name] = ALTERNATE_CONSTANTS[str(parameter.default)]
    sql = re.sub(
        r"\d[\d-]*",
        lambda match: ALTERNATE_CONSTANTS.get(match[0], match[0]),
        load_reference_sql(job),
    )
    assert_same_table(job(spark, data_dir, **options), run_sql(sql, data_dir))


CASES = {
    "sample": ("sample_book", at_defaults),
    "odd": ("odd_book", at_defaults),
    "empty": ("empty_book", at_defaults),
    "other_parameters": ("odd_book", at_other_dates_and_rates),
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Futures for the selected comparisons, run concurrently as small jobs leave most cores idle."""
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if request.fixturename in item.fixturenames:
            name = item.callspec.params["name"]
            case = item.callspec.params["case"]
            dataset_fixture, compare = CASES[case]
            data_dir = request.getfixturevalue(dataset_fixture)
            futures[name, case] = pool.submit(
                compare, spark, JOBS_WITH_SQL[name], data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()


def test_only_jobs_not_expressible_in_single_dataset_sql_lack_reference_sql():
    assert discover_jobs().keys() - JOBS_WITH_SQL.keys() == {
        "approx_active_accounts",
        "approx_balance_quantiles",
        "approx_busiest_accounts",
        "approx_depositor_churn",
        "customer_kind_model",
        "depositor_clusters",
        "export_ledger_extracts",
        "import_ledger_extracts",
        "internal_transfer_matching",
        "reconcile_ledger_copy",
        "renewal_model",
        "report_defect_attribution",
        "unusual_balance_scores",
    }
