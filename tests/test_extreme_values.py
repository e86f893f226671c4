"""Tests that numeric boundary values neither fail a job nor affect results for other loans."""

import math
from itertools import product

import pyarrow.compute as pc
import pytest

from tests.books import (
    BOOK_TABLES,
    make_installment,
    loan,
    make_payment,
    make_snapshot,
    write_extended_book,
)
from tests.books import make_product as loan_product
from tests.support import assert_same_rows, run_reference_query, submit_selected_jobs

PER_LOAN_JOBS = [
    "loan_profile",
    "tenure_and_age",
    "overdue_recency",
    "month_over_month_change",
    "three_month_volatility",
    "reschedule_features",
    "payment_timing_stats",
    "payment_cadence",
    "last_activity",
    "payment_history_features",
    "payment_allocation",
    "snapshot_ledger_reconciliation",
    "stream_monthly_payments",
    "stream_payment_cadence",
]
PORTFOLIO_JOBS = [
    "officer_worklists",
    "feature_drift",
    "daily_ledger_totals",
    "approx_distinct_loans",
    "approx_early_days_quantiles",
    "vintage_arrears",
    "input_validation",
]


@pytest.fixture(scope="module")
def extreme_results(request, small_book, tmp_path_factory):
    """Run the selected jobs on the small book plus a few deliberately corrupt synthetic loans."""
    extra_rows = {table: [] for table in BOOK_TABLES}
    extra_rows["loan_products"].append(loan_product(1, False))
    boundary_values = product([-(2**63), 2**63 - 1], [math.inf, -math.inf, 1e308])
    for i, (int_value, float_value) in enumerate(boundary_values):
        loanid = f"extreme {i}"
        int_fields = dict.fromkeys(
            ["birthdate", "days_overdue", "installments_overdue"], int_value
        )
        float_fields = dict.fromkeys(
            ["wallet", "provision", "principal_overdue"], float_value
        )
        extra_rows["loans"].append(loan(loanid, officer_id=int_value))
        extra_rows["loan_snapshots"] += [
            make_snapshot(
                loanid,
                "2020-11",
                **int_fields,
                **({"issuedate": int_value} if i % 2 else {}),
            ),
            *[
                make_snapshot(loanid, m, **int_fields, **float_fields)
                for m in ("2020-12", "2021-01", "2021-03")
            ],
        ]
        extra_rows["loan_installments"] += [
            make_installment(
                loanid, 1, int_value, paid="2020-12-01", principal_due=float_value
            ),
            make_installment(
                loanid,
                2,
                "2020-12-10",
                paid=int_value,
                changed=int_value,
                is_rescheduled=1,
            ),
            make_installment(loanid, 3, "2021-04-10", interest_due=float_value),
        ]
        extra_rows["loan_transactions"] += [
            make_payment(loanid, txn_date, float_value)
            for txn_date in (int_value, "2020-12-01")
        ]
    book = write_extended_book(
        tmp_path_factory.mktemp("extreme"), small_book, extra_rows
    )
    yield from submit_selected_jobs(request, book)


@pytest.mark.parametrize("job", PORTFOLIO_JOBS)
def test_portfolio_job_succeeds(job, extreme_results):
    assert extreme_results[job].result().num_rows > 0


@pytest.mark.parametrize("job", PER_LOAN_JOBS)
def test_other_loans_are_unaffected(job, extreme_results, small_book):
    result = extreme_results[job].result()
    is_extreme = pc.starts_with(pc.field("loanid"), "extreme")
    assert result.filter(is_extreme).num_rows > 0
    assert_same_rows(result.filter(~is_extreme), run_reference_query(small_book, job))
