"""Tests for labels, ledger features and imputation against hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col

from duecast.operators.imputation import impute_payment_gaps, impute_timing
from duecast.plans import labels, ledger, quality
from tests.books import (
    FEBRUARY,
    JANUARY,
    make_installment,
    loan,
    make_payment,
    make_snapshot,
    write_book,
)
from tests.support import index_by_key


@pytest.fixture
def january(spark, tmp_path):
    """Provide a function that runs a job and returns its January label-month rows by loan ID."""

    def run_job(job, **tables):
        result_df = job(spark, write_book(tmp_path, **tables))
        return index_by_key(result_df.filter(col("label_month") == JANUARY), "loanid")

    return run_job


def active(*loanids):
    return [make_snapshot(loanid, "2020-12") for loanid in loanids]


def test_label_rules_apply_in_priority_order(january):
    rows = january(
        labels.default_labels,
        loan_snapshots=[
            *active(
                "part",
                "zero",
                "prepaid",
                "moved",
                "postponed",
                "late",
                "no amount",
                "idle",
            ),
            make_snapshot("behind", "2020-12", principal_overdue=50.0),
            make_snapshot("unknown", "2020-12", principal_overdue=None),
        ],
        loan_installments=[
            make_installment("part", 1, "2021-01-10"),
            make_installment("zero", 1, "2021-01-10"),
            make_installment("prepaid", 1, "2021-01-10", paid="2020-12-20"),
            make_installment("moved", 1, "2021-01-10", is_rescheduled=1),
            make_installment("postponed", 1, "2021-01-10", is_postponed=1),
            make_installment("late", 1, "2021-01-31", paid="2021-02-01"),
        ],
        loan_transactions=[
            make_payment("part", "2021-01-31 23:59:59.999", 10.0),
            make_payment("zero", "2021-01-01", 0.0),
            make_payment("late", "2021-02-01"),
            make_payment("no amount", "2021-01-05", None),
            make_payment("postponed", "2021-01-05", txn_type="PAY_INSTALLMENT"),
        ],
    )
    assert {
        loanid: (row.pay_status, row.label_source) for loanid, row in rows.items()
    } == {
        "part": (0, "payment"),
        "zero": (0, "payment"),
        "prepaid": (0, "schedule"),
        "moved": (0, "schedule"),
        "postponed": (1, "schedule"),
        "late": (1, "schedule"),
        "behind": (1, "arrears"),
        "unknown": (1, "arrears"),
    }


def test_timing_stats_use_only_payments_before_label_month(january):
    (row,) = january(
        ledger.payment_timing_stats,
        loan_installments=[
            make_installment("loan", 1, "2020-08-10", paid="2020-08-04 23:00"),
            make_installment("loan", 2, "2020-09-10", paid="2020-09-10 18:00"),
            make_installment("loan", 3, "2020-12-10", paid="2020-12-13"),
            make_installment("loan", 4, "2020-12-10", paid="2021-01-01"),
            make_installment("loan", 5, "2021-01-10", paid="2020-12-13"),
        ],
    ).values()
    assert tuple(row[2:6]) == (3, 2, 2, 1)
    assert (row.avg_early_days_month, row.avg_early_days_3m_month) == (1.0, -1.5)
    assert row.last_early_days_month is None
    assert row.std_early_days_month == math.sqrt(21)
    assert row.std_early_days_3m_month == math.sqrt(4.5)


def test_reschedule_features_count_events_and_elapsed_days(january):
    rows = january(
        ledger.reschedule_features,
        loan_snapshots=active("moved", "untouched"),
        loan_installments=[
            make_installment(
                "moved", 1, "2021-01-10", changed="2020-12-21 12:00", is_rescheduled=1
            ),
            make_installment(
                "moved", 2, "2021-02-10", changed="2020-12-21 12:00", is_rescheduled=1
            ),
            make_installment(
                "moved", 3, "2021-03-10", changed="2021-01-01", is_postponed=1
            ),
        ],
    )
    assert tuple(rows["moved"][2:]) == (2, 0, 1, 10, 1096)
    assert tuple(rows["untouched"][2:]) == (0, 0, 0, 1096, 1096)


def test_schedule_change_in_label_month_does_not_leak(january):
    rows = january(
        ledger.next_installment_features,
        loan_snapshots=active("before", "during", "nothing due"),
        loan_installments=[
            make_installment(
                "before", 1, "2021-01-31", changed="2020-12-31", is_rescheduled=1
            ),
            make_installment(
                "during", 1, "2021-01-01", changed="2021-01-01", is_rescheduled=1
            ),
        ],
    )
    assert {loanid: tuple(row[2:]) for loanid, row in rows.items()} == {
        "before": (1, 0, 30, 0),
        "during": (0, 0, 0, 0),
        "nothing due": (0, 0, -1, 1),
    }


def test_audit_filters_by_loan_id(spark, tmp_path):
    rescheduled_and_postponed = {
        "changed": "2020-12-01",
        "is_rescheduled": 1,
        "is_postponed": 1,
    }
    book = write_book(
        tmp_path,
        loan_snapshots=active("both", "nothing due"),
        loan_installments=[
            make_installment("both", 1, "2021-01-10", **rescheduled_and_postponed)
        ],
    )
    rows = quality.next_installment_audit(spark, book, loanid="both").collect()
    assert [tuple(row) for row in rows] == [
        (JANUARY, "both", "rescheduled_and_postponed", 1)
    ]


def test_payment_history_includes_months_without_payments(january):
    duplicate_payment = make_payment("loan", "2020-12-05", 50.0)
    (row,) = january(
        ledger.payment_history_features,
        loan_snapshots=active("loan"),
        loan_transactions=[
            make_payment("loan", "2020-10-01", 100.0),
            make_payment("loan", "2020-12-05", 50.0),
            duplicate_payment,
            duplicate_payment,
        ],
    ).values()
    assert tuple(row[2:]) == (100.0, 0.0, 100.0, 1, 0, 2, 1, 0, 1, 200.0, 2)


def test_cadence_assigns_gaps_to_windows_by_end_date(january):
    payment_dates = [
        "2020-06-01",
        "2020-09-01",
        "2020-10-11",
        "2020-10-11 15:00",
        "2021-01-01",
    ]
    rows = january(
        ledger.payment_cadence,
        loan_snapshots=active("steady", "once", "never"),
        loan_installments=[
            make_installment("steady", 1, "2020-12-01", paid="2020-12-02"),
            make_installment("once", 1, "2020-12-01", paid="2020-12-01"),
        ],
        loan_transactions=[
            make_payment("once", "2020-12-01"),
            *[make_payment("steady", d) for d in payment_dates],
        ],
    )
    assert {loanid: tuple(row[2:]) for loanid, row in rows.items()} == {
        "steady": ((92 + 40 + 0) / 3, (40 + 0) / 2, 1, 0, 0),
        "once": (None, None, 2, 1, 1),
        "never": (None, None, 999, 1, 1),
    }


def test_last_activity_takes_all_values_from_one_transaction(january):
    rows = january(
        ledger.last_activity,
        loans=[loan("busy"), loan("silent")],
        loan_snapshots=active("busy", "silent", "not in the ledger"),
        loan_transactions=[
            make_payment("busy", "2020-12-30", txn_no=1),
            make_payment("busy", "2020-12-30", None, txn_no=2, txn_type=None),
            make_payment("busy", "2020-11-30", txn_no=3),
            make_payment("busy", "2021-01-01", txn_no=4),
        ],
    )
    assert {loanid: tuple(row[2:]) for loanid, row in rows.items()} == {
        "busy": (2, 2, None, None),
        "silent": (1096, None, None, None),
    }


def test_timing_is_imputed_from_worst_payer_in_group(spark):
    df = spark.createDataFrame(
        [
            ("worst", JANUARY, 0, 1.0, -4.0, 0.0, 1.0, 1.0),
            ("best", JANUARY, 0, 1.0, 2.0, None, 1.0, 1.0),
            ("lapsed", JANUARY, 0, 1.0, None, None, None, None),
            ("never paid", JANUARY, 0, None, None, None, None, None),
            ("mature alone", JANUARY, 1, 1.0, None, None, None, None),
            ("other month", FEBRUARY, 0, 1.0, -90.0, 0.0, 1.0, 1.0),
        ],
        """loanid string, label_month date, is_mature int, avg_early_days_month double,
           avg_early_days_3m_month double, last_early_days_month double,
           std_early_days_month double, std_early_days_3m_month double""",
    )
    imputed = index_by_key(impute_timing(df), "loanid")
    assert set(imputed) == {"worst", "best", "lapsed", "other month"}
    assert tuple(imputed["lapsed"][4:]) == (-8.0, -38.0, -1.0, -1.0, 0, 1, 1, 1, 1)
    assert imputed["best"].last_early_days_month == -28.0


def test_both_gap_columns_are_imputed_with_mean_overall_gap(spark):
    df = spark.createDataFrame(
        [
            (1, JANUARY, 20.0, 10.0),
            (2, JANUARY, 40.0, None),
            (3, JANUARY, None, None),
            (4, FEBRUARY, None, None),
        ],
        "id int, label_month date, avg_time_betw_payments double, avg_time_betw_payments_3m double",
    )
    imputed = [tuple(row[2:]) for row in sorted(impute_payment_gaps(df).collect())]
    assert imputed == [(20.0, 10.0), (40.0, 30.0), (30.0, 30.0), (None, None)]
