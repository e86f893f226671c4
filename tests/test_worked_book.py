"""Test job outputs against hand-calculated values for a book of nine synthetic loans.

All loans except `young` are at least ten months old in January 2021.

- steady: pays on time from December to February, and has an installment due in April.
- behind: pays November late and makes no further payments. It has no January snapshot.
- posted: pays January's installment on the 31st; the payment is posted and cleared in February.
- part: pays 1 towards January's installment, and has a payment with a null amount in February.
- matured: still owes the last installment of 2020.
- settled: paid off its entire schedule in December.
- young: was issued on 1 December and misses January's payment.
- seasonal, stray: miss January's payment; one has a seasonal product, the other an unknown one.
"""

import math
from datetime import date

import pytest

from tests.books import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_installment,
    loan,
    ms,
    make_payment,
    make_product,
    make_snapshot,
    write_book,
)
from tests.support import roughly, submit_selected_jobs

NOVEMBER = date(2020, 11, 1)
DECEMBER = date(2020, 12, 1)
CURRENT, LATE = "(-1, 0]", "(7, 30]"
OVERDUE_VALUES = {
    "principal_overdue": 100.0,
    "installments_overdue": 1,
    "days_overdue": 20,
    "overdue_tiers": LATE,
}
REGULAR_LOAN_IDS = ["behind", "matured", "part", "posted", "settled", "steady", "young"]
DUPLICATE_PAYMENT = make_payment("steady", "2021-01-10")

TABLES = {
    "loan_products": [make_product(1, False), make_product(2, True)],
    "loans": [
        *map(loan, REGULAR_LOAN_IDS),
        loan("seasonal", product_id=2),
        loan("stray", product_id=9),
    ],
    "loan_snapshots": [
        make_snapshot("steady", "2020-11"),
        *[make_snapshot("steady", "2020-12", wallet=800.0)] * 2,
        make_snapshot("steady", "2021-01", wallet=600.0),
        make_snapshot("steady", "2021-02", wallet=400.0),
        make_snapshot("steady", "2021-03", wallet=None),
        make_snapshot("behind", "2020-11", principal=None),
        make_snapshot("behind", "2020-12", gender="M", **OVERDUE_VALUES),
        make_snapshot("behind", "2021-02", **OVERDUE_VALUES | {"days_overdue": 80}),
        make_snapshot(
            "behind",
            "2021-03",
            governorate="South",
            **OVERDUE_VALUES | {"overdue_tiers": None}
        ),
        make_snapshot("matured", "2020-12", wallet=100.0, **OVERDUE_VALUES),
        make_snapshot("young", "2020-12", issuedate=ms("2020-12-01")),
        *[
            make_snapshot(loanid, "2020-12")
            for loanid in ("posted", "part", "settled", "seasonal", "stray")
        ],
    ],
    "loan_installments": [
        make_installment("steady", 1, "2020-12-10", paid="2020-12-10"),
        make_installment("steady", 2, "2021-01-10", paid="2021-01-10"),
        make_installment("steady", 3, "2021-02-10", paid="2021-02-01"),
        make_installment("steady", 4, "2021-04-10"),
        make_installment("behind", 1, "2020-11-10", paid="2020-11-15"),
        make_installment("behind", 2, "2021-01-01"),
        make_installment("posted", 1, "2020-12-10", paid="2020-12-10"),
        make_installment("posted", 2, "2021-01-10", paid="2021-02-01"),
        make_installment("part", 1, "2020-12-10", paid="2020-12-10"),
        make_installment("part", 2, "2021-01-10"),
        make_installment("matured", 1, "2020-11-10", paid="2020-11-10"),
        make_installment("matured", 2, "2020-12-31 23:59"),
        make_installment("settled", 1, "2021-01-10", paid="2020-12-20"),
        *[
            make_installment(loanid, 1, "2021-01-10")
            for loanid in ("young", "seasonal", "stray")
        ],
    ],
    "loan_transactions": [
        make_payment("steady", "2020-12-10"),
        *[DUPLICATE_PAYMENT] * 2,
        make_payment("steady", "2021-02-01"),
        make_payment("behind", "2020-11-15"),
        make_payment("behind", "2021-01-05", txn_type="PAY_INSTALLMENT"),
        make_payment("posted", "2021-01-31 23:59", posted_date=ms("2021-02-01")),
        make_payment("part", "2021-01-12", 3.0),
        make_payment("part", "2021-01-13", -2.0),
        make_payment("part", "2021-02-12", None),
    ],
}

# Job name -> (equality filters on its output, remaining column values of all matching rows).
EXPECTED = {
    "eligible_loans": ({}, [(loanid, 1, "active") for loanid in REGULAR_LOAN_IDS]),
    "loan_maturity": (
        {"is_mature": 1},
        [(JANUARY, "matured"), (MARCH, "behind"), (APRIL, "behind")],
    ),
    "open_loans": (
        {"label_month": FEBRUARY},
        [
            ("steady", ms("2021-01-10")),
            ("behind", ms("2020-11-15")),
            ("posted", ms("2020-12-10")),
            ("part", ms("2020-12-10")),
            ("matured", ms("2020-11-10")),
            *[(loanid, None) for loanid in ("young", "seasonal", "stray")],
        ],
    ),
    "label_month_payments": (
        {},
        [
            (JANUARY, "steady", 1, 110.0),
            (JANUARY, "posted", 1, 110.0),
            (JANUARY, "part", 2, 1.0),
            (FEBRUARY, "steady", 1, 110.0),
            (FEBRUARY, "part", 1, None),
        ],
    ),
    "label_source_crosstab": (
        {"label_month": JANUARY},
        [(0, 0, 0, 1), (0, 1, 0, 1), (1, 0, 0, 2), (1, 1, 1, 4)],
    ),
    "late_posting_label_changes": (
        {"label_month": JANUARY},
        [(0, 0, 3), (1, 0, 1), (1, 1, 5)],
    ),
    "training_population": (
        {"label_month": JANUARY},
        [
            ("steady", 12, 1, 0, 0),
            ("behind", 12, 1, 0, 1),
            ("posted", 12, 1, 0, 0),
            ("part", 12, 1, 0, 0),
            ("matured", 12, 1, 1, 1),
        ],
    ),
    "scoring_population": (
        {},
        [(APRIL, "steady", 15, 0, "due"), (APRIL, "behind", 15, 1, "arrears")],
    ),
    "panel_month_coverage": (
        {},
        [
            (NOVEMBER, 2, 2, 2, 0, False),
            (DECEMBER, 10, 9, 7, 0, False),
            (JANUARY, 1, 1, 0, 8, False),
            (FEBRUARY, 2, 2, 1, 0, False),
            (MARCH, 2, 2, 0, 0, True),
        ],
    ),
    "training_value_counts": (
        {},
        [
            ("pay_status", "0", 4, 1),
            ("pay_status", "1", 3, 2),
            ("is_mature", "0", 5, 1),
            ("is_mature", "1", 2, 2),
            ("overdue_tiers", CURRENT, 4, 1),
            ("overdue_tiers", LATE, 3, 2),
            ("months_since_last_max_days", "50", 4, 1),
            ("months_since_last_max_days", "0", 3, 2),
        ],
    ),
    "tier_default_crosstab": (
        {},
        [
            (JANUARY, CURRENT, 3, 0, 0.0),
            (JANUARY, LATE, 0, 2, 1.0),
            (FEBRUARY, CURRENT, 1, 0, 0.0),
            (MARCH, LATE, 0, 1, 1.0),
        ],
    ),
    "default_rate_breakdown": (
        {"label_month": JANUARY},
        [
            ("all", None, 9, 5, 5 / 9, 4100.0),
            ("beneficiarytype_s", "individual", 9, 5, 5 / 9, 4100.0),
            ("businesssector", "trade", 9, 5, 5 / 9, 4100.0),
            ("governorate", "North", 9, 5, 5 / 9, 4100.0),
            ("gender", "F", 8, 4, 0.5, 3100.0),
            ("gender", "M", 1, 1, 1.0, 1000.0),
        ],
    ),
    "tier_roll_rates": (
        {},
        [
            (NOVEMBER, CURRENT, CURRENT, 1, 1000.0, 0.5),
            (NOVEMBER, CURRENT, LATE, 1, 1000.0, 0.5),
            (DECEMBER, CURRENT, CURRENT, 1, 800.0, 1 / 7),
            (DECEMBER, CURRENT, "gone", 6, 6000.0, 6 / 7),
            (DECEMBER, LATE, "gone", 2, 1100.0, 1.0),
            (JANUARY, CURRENT, CURRENT, 1, 600.0, 1.0),
            (FEBRUARY, CURRENT, CURRENT, 1, 400.0, 1.0),
            (FEBRUARY, LATE, "unknown", 1, 1000.0, 1.0),
        ],
    ),
    # Of 11 transitions from CURRENT, 4 stay, 1 rolls to LATE and 6 exit. Of 3 from LATE, 2 exit.
    "tier_projection": (
        {"months_ahead": 2},
        [
            ("North", CURRENT, 16 / 121),
            ("North", LATE, 4 / 121),
            ("North", "unknown", 1 / 33),
            ("North", "gone", 6 / 11 + 24 / 121 + 2 / 33),
            ("South", "unknown", 1.0),
        ],
    ),
    "training_set_with_trends": (
        {"label_month": JANUARY},
        [
            (
                "steady",
                0,
                22,
                *[0, 0, 0, 0, 0, -0.2, 0],
                *[0, 0, 0, 0, 0, 200 / math.sqrt(2), 0],
            ),
            ("behind", 1, 47, *[1, 0, 1, 1, 0, 0, 0])
            + tuple(delta / math.sqrt(2) for delta in (100, 0, 20, 1, 0, 0, 0)),
        ],
    ),
    "stream_loan_profile": (
        {"latest_month": MARCH},
        [
            ("steady", 5, 1000.0, 400.0, 0, None, CURRENT),
            ("behind", 4, 1000.0, 1000.0, 80, MARCH, None),
        ],
    ),
    # `behind` is April's only mature loan and has no recent payments, so its timing can't be imputed.
    # `steady` has a null balance in March, so its wallet ratio is null.
    "unscored_loans": (
        {"label_month": APRIL, "officer_id": 1},
        [("behind", "no_timing_fill", 110.0), ("steady", "incomplete_profile", 110.0)],
    ),
}


@pytest.fixture(scope="module")
def worked_results(request, tmp_path_factory):
    yield from submit_selected_jobs(
        request, write_book(tmp_path_factory.mktemp("worked"), **TABLES)
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_values(job, worked_results):
    filters, expected = EXPECTED[job]
    actual = [
        tuple(value for column, value in row.items() if column not in filters)
        for row in worked_results[job].result().to_pylist()
        if filters.items() <= row.items()
    ]
    assert sorted(actual, key=str) == [
        tuple(map(roughly, row)) for row in sorted(expected, key=str)
    ]
