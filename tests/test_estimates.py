"""Tests that approximate aggregations stay within their documented error bounds."""

import pytest

from duecast.functions.local_time import shift_month
from duecast.plans import portfolio
from tests.books import generate_edge_case_tables, make_payment, write_extended_book
from tests.support import index_by_key, run_reference_query


@pytest.fixture(scope="module")
def book(medium_book, tmp_path_factory):
    """Write regular and edge-case loans, plus a month with enough payers to make the sketch inexact."""
    extra_rows = generate_edge_case_tables(seed=3)
    extra_rows["loan_transactions"] += [
        make_payment(str(i), "2020-06-15") for i in range(30_000)
    ]
    return write_extended_book(
        tmp_path_factory.mktemp("estimates"), medium_book, extra_rows
    )


def test_approx_distinct_loans_within_five_percent(spark, book):
    payments = run_reference_query(book, "payments").to_pandas()
    estimates = index_by_key(
        portfolio.approx_distinct_loans(spark, book), "local_month"
    )
    assert set(estimates) == set(payments.local_month)
    for month, row in estimates.items():
        assert row.n_payments == (payments.local_month == month).sum()
        window_starts = (month, shift_month(month, -2), min(estimates))
        for start, estimate in zip(window_starts, row[2:], strict=True):
            exact = payments[
                payments.local_month.between(start, month)
            ].loanid.nunique()
            assert abs(estimate - exact) <= max(0.05 * exact, 3)


def test_early_days_quantiles_within_half_percent_rank_error(spark, book):
    exact = run_reference_query(book, "earliness_by_product").to_pylist()
    estimates = index_by_key(
        portfolio.approx_early_days_quantiles(spark, book), "product_id"
    )
    assert len(estimates) == len(exact) and None in estimates
    for group in exact:
        days, row = group["days"], estimates[group["product_id"]]
        assert row.n_paid == len(days)
        assert row.p01 <= row.p10 <= row.p50 <= row.p90
        for column, probability in portfolio.QUANTILES.items():
            assert row[column] in days
            assert (
                sum(day < row[column] for day in days)
                <= (probability + 0.005) * len(days) + 1
            )
            assert (
                sum(day <= row[column] for day in days)
                >= (probability - 0.005) * len(days) - 1
            )
