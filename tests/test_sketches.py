"""Tests that sketch estimates meet their error bounds, even when cardinality exceeds capacity."""

import numpy as np
import pytest

from riskloom.operators import sketches
from riskloom.sources.tables import load
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["awkward", "many accounts"])
def log(request, spark, awkward_dir):
    """Return a transaction log and a pandas copy of its valid rows for computing exact results."""
    txn_df = load(spark, awkward_dir, "txn_log")
    if request.param == "many accounts":
        txn_df = spark.range(150_000).selectExpr(
            "int(id % 400) AS step",
            "IF(id % 3 = 0, ' debit', 'PAYMENT') AS txn_type",
            "CAST(exp(pmod(hash(id), 100000) / 7000) AS DECIMAL(15,2)) AS amount",
            "string(pmod(hash(id, 1), 60000)) AS name_orig",
            "string(IF(id % 2 = 0, id, floor(exp(pmod(hash(id, 2), 1000) / 150)))) AS name_dest",
        )
    return txn_df, txn_df.where("amount > 0 OR amount IS NULL").toArrow().to_pandas()


def test_quantiles_are_observed_amounts_within_rank_error(log):
    txn_df, valid_pdf = log
    valid_pdf = valid_pdf.dropna(subset="amount")
    groups = {("all", None): valid_pdf.amount}
    groups |= {
        ("type", txn_type): group
        for txn_type, group in valid_pdf.amount.groupby(
            valid_pdf.txn_type.str.strip(" ").str.upper()
        )
    }
    sorted_amounts = {
        key: np.sort(amounts.astype(float)) for key, amounts in groups.items()
    }
    estimates = sketches.amount_quantiles(txn_df).collect()
    assert len(estimates) == 4 * len(groups)
    for row in estimates:
        amounts = sorted_amounts[row.scope, row.txn_type]
        ranks = np.flatnonzero(amounts == float(row.estimate)) + 1
        assert row.amount_count == len(amounts)
        assert (
            abs(ranks - len(amounts) * row.percentile / 100).min()
            <= len(amounts) / 1000 + 1
        )


def test_account_counts_are_within_five_percent(log):
    txn_df, valid_pdf = log
    valid_pdf = valid_pdf.dropna(subset="step")
    periods = {("total", None): valid_pdf}
    periods |= {
        ("day", day): pdf for day, pdf in valid_pdf.groupby(valid_pdf.step // 24)
    }
    periods |= {
        ("week", week): pdf
        for week, pdf in valid_pdf.groupby(valid_pdf.step // 168 + 1)
    }
    estimates = sketches.active_accounts(txn_df).collect()
    assert len(estimates) == len(periods)
    for row in estimates:
        pdf = periods[row.grain, row.period]
        exact_counts = (pdf.name_orig.nunique(), pdf.name_dest.nunique())
        assert row.txn_count == len(pdf)
        assert (row.senders, row.receivers) == pytest.approx(exact_counts, rel=0.05)


def test_account_counts_ignore_duplicates_and_row_order(log):
    txn_df, _ = log
    baseline_df = sketches.active_accounts(txn_df.coalesce(1))
    with_duplicates_df = sketches.active_accounts(txn_df.union(txn_df).repartition(5))
    assert_same_rows(
        baseline_df.drop("txn_count"), with_duplicates_df.drop("txn_count")
    )


def test_heavy_receivers_include_all_heavy_hitters_and_exclude_infrequent_keys(log):
    txn_df, valid_pdf = log
    counts = valid_pdf.name_dest.value_counts()
    max_error = counts.sum() / 1000
    heavy_hitters = sketches.heavy_receivers(txn_df).collect()
    assert set(counts[counts >= 2 * max_error].index) <= {
        row.name_dest for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == counts.sum()
        assert (
            counts[row.name_dest]
            >= max_error
            >= abs(row.estimated_count - counts[row.name_dest])
        )


@pytest.mark.parametrize(
    "estimate",
    [sketches.amount_quantiles, sketches.active_accounts, sketches.heavy_receivers],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, estimate):
    assert estimate(load(spark, empty_dir, "txn_log")).collect() == []
