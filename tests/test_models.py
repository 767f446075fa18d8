"""Evaluate the models on held-out data and check for target leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from depositlens import open_tables
from depositlens.defaults import CLOSING_DATE
from depositlens.models.balance_patterns import unusual_balance_scores
from depositlens.models.classifier import with_predicted_probability
from depositlens.models.clusters import depositor_clusters
from depositlens.models.customer_kind import customer_kind_model
from depositlens.models.renewal import renewal_model
from depositlens.models.trends import balance_trend_forecast
from depositlens.plans.book import BALANCE_KEY
from depositlens.plans.customers.depositors import customer_positions
from depositlens.plans.ledger.balances import latest_per_account_currency
from tests.support.books import WORKED_EXAMPLE, build_ledger_rows, write_dataset
from tests.support.comparing import to_multiset, collect_rows, run_sql

MATURING_CONTRACTS_SQL = """
    WITH eligible AS (
        SELECT * FROM savings_deposits
        WHERE customer_id IS NOT NULL AND currency IS NOT NULL AND start_date < maturity_date
    )
    SELECT contract_id, maturity_date - start_date AS term,
        maturity_date <= DATE '2024-06-30' AS is_past,
        EXISTS (
            SELECT 1 FROM eligible n
            WHERE n.customer_id = e.customer_id AND n.currency = e.currency
                AND n.start_date = e.maturity_date
        ) AS renewed
    FROM eligible e WHERE start_date <= DATE '2024-06-30' AND maturity_date <= DATE '2024-12-31'
"""

CUSTOMERS_WITH_ROWS_SQL = """
    WITH kinds AS (
        SELECT customer_id,
            CASE count(*) WHEN count(*) FILTER (customer_kind = 'CN') THEN 'CN'
                WHEN count(*) FILTER (customer_kind = 'DN') THEN 'DN' END AS known_kind
        FROM customers GROUP BY customer_id
    )
    SELECT customer_id, known_kind,
        CASE WHEN known_kind IS NULL THEN 'unknown'
            WHEN customer_id[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS data_split,
        count(*) AS row_count
    FROM kinds JOIN (SELECT DISTINCT customer_id, account_id FROM customers) USING (customer_id)
    JOIN demand_ledger USING (account_id) GROUP BY ALL
"""


@pytest.fixture(params=["odd_book", "worked_book", "empty_book"])
def small_book(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    concordant_pairs = (
        scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return concordant_pairs / (num_positives * num_negatives)


def test_classifier_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    scored_df = with_predicted_probability(
        spark.range(21), [col("id")], col("id") > 10, "chance"
    )
    probabilities = [probability for _, probability in sorted(collect_rows(scored_df))]
    assert probabilities == sorted(probabilities)
    assert (
        0
        < probabilities[0]
        < probabilities[10]
        < 0.5
        < probabilities[11]
        < probabilities[20]
        < 1
    )


def test_renewal_model_outperforms_term_and_base_rate_baselines(spark, large_book):
    contracts_pdf = run_sql(MATURING_CONTRACTS_SQL, large_book).to_pandas()
    scored_pdf = (
        renewal_model(spark, large_book).toArrow().to_pandas().merge(contracts_pdf)
    )
    assert len(scored_pdf) == (~contracts_pdf.is_past).sum()

    probability = scored_pdf.renewal_probability
    renewed = scored_pdf.renewed
    assert (
        compute_roc_auc(probability, renewed)
        > compute_roc_auc(-scored_pdf.term, renewed) + 0.05
    )
    base_rate = contracts_pdf[contracts_pdf.is_past].renewed.mean()
    assert ((probability - renewed) ** 2).mean() < 0.95 * (
        (base_rate - renewed) ** 2
    ).mean()


def test_renewal_model_ignores_future_contracts(spark, sample_book, tmp_path):
    historical_rows = collect_rows(
        open_tables(spark, sample_book).savings.where("start_date <= '2024-06-30'")
    )
    with_future, without_future = (
        dict(collect_rows(renewal_model(spark, data_dir).drop("renewed")))
        for data_dir in (
            sample_book,
            write_dataset(tmp_path, {"savings_deposits": historical_rows}),
        )
    )
    assert without_future == pytest.approx(with_future, abs=1e-9)


def test_renewal_model_scores_every_maturing_contract(spark, small_book):
    scored_rows = collect_rows(renewal_model(spark, small_book))
    expected_sql = (
        f"SELECT contract_id, renewed FROM ({MATURING_CONTRACTS_SQL}) WHERE NOT is_past"
    )
    assert to_multiset([row[:2] for row in scored_rows]) == to_multiset(
        run_sql(expected_sql, small_book)
    )
    assert all(0 <= row[2] <= 1 for row in scored_rows)


def test_kind_model_outperforms_row_count_baseline(spark, large_book):
    customers_pdf = run_sql(CUSTOMERS_WITH_ROWS_SQL, large_book).to_pandas()
    scored_pdf = (
        customer_kind_model(spark, large_book)
        .toArrow()
        .to_pandas()
        .merge(customers_pdf)
    )
    assert len(scored_pdf) == len(customers_pdf)

    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    is_organisation = test_pdf.known_kind == "DN"
    auc = compute_roc_auc(test_pdf.org_probability, is_organisation)
    assert auc > max(0.85, compute_roc_auc(test_pdf.row_count, is_organisation))


def test_kind_model_ignores_names_types_and_held_out_labels(
    spark, sample_book, tmp_path
):
    tables = open_tables(spark, sample_book)
    flipped_kinds = {"CN": "DN", "DN": "CN"}
    masked_customers = [
        (
            customer_id,
            account_id,
            (
                flipped_kinds.get(kind)
                if customer_id and customer_id[-1] in "05"
                else kind
            ),
            None,
            None,
        )
        for customer_id, account_id, kind, _, _ in collect_rows(tables.customers)
    ]
    masked_dir = write_dataset(
        tmp_path,
        {"customers": masked_customers, "demand_ledger": collect_rows(tables.ledger)},
    )
    before, after = (
        dict(
            collect_rows(
                customer_kind_model(spark, data_dir).select(
                    "customer_id", "org_probability"
                )
            )
        )
        for data_dir in (sample_book, masked_dir)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_kind_model_scores_every_customer_with_ledger_rows(spark, small_book):
    scored_rows = collect_rows(customer_kind_model(spark, small_book))
    expected = run_sql(CUSTOMERS_WITH_ROWS_SQL, small_book).drop_columns("row_count")
    assert to_multiset([row[:3] for row in scored_rows]) == to_multiset(expected)
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_clusters_are_compact_and_converged(spark, sample_book):
    clusters_pdf = depositor_clusters(spark, sample_book).toArrow().to_pandas()
    points = np.log1p(clusters_pdf.filter(like="_vnd").to_numpy(float).clip(0))
    labels = clusters_pdf.cluster_no.to_numpy()
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() < 0.25 * points.var(
        axis=0
    ).sum() * len(points)
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_clusters_cover_every_customer_and_group_identical_positions(spark, small_book):
    clustered_rows = collect_rows(depositor_clusters(spark, small_book))
    positions_df = customer_positions(spark, small_book).drop(
        "account_count", "total_vnd"
    )
    assert to_multiset([row[:4] for row in clustered_rows]) == to_multiset(positions_df)
    assert len({row[1:] for row in clustered_rows}) == len(
        {row[1:4] for row in clustered_rows}
    )
    assert all(0 <= row[4] < 5 for row in clustered_rows)


def test_all_zero_balances_form_single_cluster(spark, tmp_path):
    data_dir = write_dataset(tmp_path, {"customers": WORKED_EXAMPLE["customers"]})
    assert (
        collect_rows(depositor_clusters(spark, data_dir).select("cluster_no"))
        == [(0,)] * 5
    )


def test_trend_is_exact_for_linear_and_large_constant_series(spark, tmp_path):
    rising_rows = [
        ("rising", "VND", f"2024-0{month}-15", 100 * month) for month in range(3, 7)
    ]
    other_rows = [
        ("flat", "VND", "2020-01-01", "9999999999999999.99"),
        ("new", "VND", "2024-05-01", 1),
    ]
    data_dir = write_dataset(
        tmp_path, {"demand_ledger": build_ledger_rows(*rising_rows, *other_rows)}
    )
    assert sorted(collect_rows(balance_trend_forecast(spark, data_dir))) == [
        ("flat", "VND", 12, 0, 1e16),
        ("rising", "VND", 4, 100, 1200),
    ]


def test_injected_anomalies_are_detected_and_classified(spark, tmp_path):
    rng, typical_balance = Random(6), 50_000_000
    weekly_dates = [date(2024, 1, 2) + timedelta(weeks=n) for n in range(25)]
    sigma_by_account = {f"plain {n}": 0.2 for n in range(40)}
    sigma_by_account |= {"parked": 0.2, "kept": 0.2, "drained": 0.2, "volatile": 3}
    ledger = [
        (account, "VND", day, round(typical_balance * rng.lognormvariate(0, sigma)))
        for account, sigma in sigma_by_account.items()
        for day in weekly_dates
    ]
    ledger += [
        ("quiet", None, "2020-01-01", 100),
        ("quiet", None, "2024-06-30 16:00", 90_000),
    ]
    ledger += [
        (account, "VND", "2024-06-29", 20 * typical_balance)
        for account in ("parked", "kept", "volatile")
    ]
    ledger += [
        ("parked", "VND", "2024-07-01", typical_balance),
        ("drained", "VND", "2024-06-30", None),
    ]
    ledger += [
        ("quiet", None, "2024-07-07", 100),
        ("untimed", "VND", None, typical_balance),
    ]
    data_dir = write_dataset(
        tmp_path, {"demand_ledger": build_ledger_rows(*ledger) * 2}
    )
    scores = unusual_balance_scores(spark, data_dir).collect()
    closing_scores = {
        row.account_id: row for row in scores if row.report_date == CLOSING_DATE
    }

    assert {key for key, row in closing_scores.items() if row.score > 5} == {
        "parked",
        "kept",
        "quiet",
    }
    assert {key for key, row in closing_scores.items() if row.score < -5} == {"drained"}
    assert {row.account_id for row in scores if row.is_parked} == {"parked", "quiet"}
    assert closing_scores["quiet"].excess_vnd == 89_900 * 20_000
    assert [
        (row.account_id, row.score) for row in scores if row.report_date != CLOSING_DATE
    ] == [("quiet", 0)]


def test_anomaly_scores_are_finite_and_unique_per_key(spark, small_book):
    scores_pdf = unusual_balance_scores(spark, small_book).toArrow().to_pandas()
    assert np.isfinite(scores_pdf.score).all() and scores_pdf.is_parked.notna().all()
    assert not scores_pdf.duplicated(["report_date", "account_id", "currency"]).any()


def test_every_balance_is_scored(spark, odd_book):
    period_name_expr = f"if(report_date = '{CLOSING_DATE}', 'closing', 'opening')"
    scored_df = unusual_balance_scores(spark, odd_book).selectExpr(
        period_name_expr, *BALANCE_KEY
    )
    balances_df = latest_per_account_currency(spark, odd_book).select(
        "period_name", *BALANCE_KEY
    )
    assert to_multiset(scored_df) == to_multiset(balances_df)


def test_parked_funds_in_new_account_are_flagged(spark, tmp_path):
    open_dates = {
        "same day": "2024-06-30",
        "two days": "2024-06-28",
        "stays": "2024-06-30",
    }
    ledger = [(account, "VND", day, 50 * 10**9) for account, day in open_dates.items()]
    ledger += [
        (account, "VND", "2024-07-01", 0)
        for account in ("same day", "two days", "later")
    ]
    data_dir = write_dataset(tmp_path, {"demand_ledger": build_ledger_rows(*ledger)})
    scores_df = unusual_balance_scores(spark, data_dir)
    assert sorted(
        collect_rows(scores_df.select("account_id", "history_days", "is_parked"))
    ) == [
        ("same day", 0, True),
        ("stays", 0, False),
        ("two days", 2, True),
    ]
