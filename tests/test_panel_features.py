"""Tests for the calendar and snapshot-derived features, with hand-computed expected values."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from duecast.functions.tiers import overdue_tier
from duecast.plans import panel
from duecast.settings import DEFAULT_SETTINGS, Settings
from tests.books import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    ms,
    make_snapshot,
    write_book,
)
from tests.support import index_by_key

AUTUMN_MONTHS = ["2020-09", "2020-10", "2020-11", "2020-12"]


@pytest.fixture
def january(spark, tmp_path):
    """Provide a helper that runs a job on snapshots and returns January's rows keyed by loan ID."""

    def run_job(job, snapshots, settings=DEFAULT_SETTINGS):
        result_df = job(spark, write_book(tmp_path, loan_snapshots=snapshots), settings)
        return index_by_key(result_df.filter(col("label_month") == JANUARY), "loanid")

    return run_job


def make_snapshot_series(loanid, column, values, **overrides):
    """Build a loan's monthly snapshots through December 2020, setting `column` from `values`."""
    months = AUTUMN_MONTHS[-len(values) :]
    return [
        make_snapshot(loanid, m, **{column: v}, **overrides)
        for m, v in zip(months, values)
    ]


@pytest.mark.parametrize(
    ("as_of", "scoring_month"),
    [
        (date(2021, 1, 7), JANUARY),
        (date(2021, 1, 8), FEBRUARY),
        (date(2021, 4, 5), APRIL),
    ],
)
def test_run_date_determines_scoring_month(as_of, scoring_month):
    assert Settings(as_of=as_of).scoring_month == scoring_month


def test_calendar_bounds_are_local_midnights(spark):
    months = index_by_key(
        DEFAULT_SETTINGS.calendar.spread(spark.range(1)), "label_month"
    )
    assert list(months) == [JANUARY, FEBRUARY, MARCH, APRIL]
    first_month = months[JANUARY]
    assert (first_month.start_ms, first_month.back1_ms) == (
        1609452000000,
        1606773600000,
    )
    assert (first_month.back3_ms, first_month.back4_ms) == (
        1601503200000,
        1598911200000,
    )


def test_local_date_rolls_over_at_local_midnight(spark):
    timestamps_df = spark.createDataFrame(
        [(1609452000000,), (1609451999999,), (-7200001,)], "at long"
    )
    dates = [
        day
        for (day,) in timestamps_df.select(
            DEFAULT_SETTINGS.clock.date_of("at")
        ).collect()
    ]
    assert dates == [JANUARY, date(2020, 12, 31), date(1969, 12, 31)]


def test_label_month_cannot_follow_excluded_month():
    with pytest.raises(ValueError, match="excluded"):
        DEFAULT_SETTINGS.calendar_of(date(2020, 1, 1), date(2020, 2, 1))


def test_tier_intervals_are_right_closed(spark):
    days_df = spark.createDataFrame(
        zip([0, 7, 8, 120, 121, -1, 10001, None]), "days long"
    )
    tiers = [tier for (tier,) in days_df.select(overdue_tier(col("days"))).collect()]
    assert tiers == [
        "(-1, 0]",
        "(0, 7]",
        "(7, 30]",
        "(90, 120]",
        "(120, 10000]",
        None,
        None,
        None,
    ]


def test_profile_ignores_nulls_except_in_wallet_ratio(january):
    rows = january(
        panel.loan_profile,
        [
            *make_snapshot_series("gap", "wallet", [900.0, 800.0, NAN]),
            *make_snapshot_series("zero", "principal", [None, 500.0, 0.0]),
            make_snapshot("early", "2019-12", gender="M"),
            make_snapshot("early", "2020-12", wallet=250.0),
            make_snapshot("early", "2021-01", wallet=1.0),
            make_snapshot("left", "2020-11"),
        ],
    )
    assert set(rows) == {"gap", "zero", "early"}
    assert (rows["gap"].last_wallet, rows["gap"].wallet_ratio) == (800.0, None)
    assert (rows["zero"].principal, rows["zero"].wallet_ratio) == (500.0, None)
    assert (rows["early"].gender, rows["early"].wallet_ratio) == ("F", 0.25)


def test_tenure_uses_30_day_months_and_age_uses_360_day_years(january):
    rows = january(
        panel.tenure_and_age,
        [
            make_snapshot("three", "2020-12", issuedate=ms("2020-10-03")),
            make_snapshot("two", "2020-12", issuedate=ms("2020-10-03") + 1),
            make_snapshot("thirty", "2020-12"),
            *make_snapshot_series("unknown", "issuedate", [None, ms("2020-01-01")]),
            make_snapshot("reissued", "2020-11"),
            make_snapshot(
                "reissued",
                "2020-12",
                issuedate=ms("2020-02-01"),
                birthdate=ms("2000-01-01"),
            ),
        ],
    )
    assert (rows["three"].loan_tenure, rows["three"].is_new) == (3, 0)
    assert (
        rows["two"].loan_tenure,
        rows["two"].loan_tenure_days,
        rows["two"].is_new,
    ) == (2, 89, 1)
    assert rows["thirty"].age_at_issue == 30
    assert (rows["unknown"].loan_tenure, rows["unknown"].is_new) == (None, 0)
    assert (rows["reissued"].loan_tenure_days, rows["reissued"].age_at_issue) == (
        366,
        20,
    )


def test_overdue_recency(january):
    rows = january(
        panel.overdue_recency,
        [
            *make_snapshot_series("november", "installments_overdue", [1, 0, 1, 0]),
            *make_snapshot_series("never", "installments_overdue", [0, 0, 0, 0]),
            *make_snapshot_series(
                "unknown", "installments_overdue", [0, 0, 0, None], days_overdue=None
            ),
            *make_snapshot_series("twin peaks", "days_overdue", [20, 0, 20, 0]),
            make_snapshot("51 months ago", "2016-10", installments_overdue=1),
            make_snapshot("51 months ago", "2020-12"),
        ],
    )
    assert {loanid: tuple(row[2:]) for loanid, row in rows.items()} == {
        "november": (2, 0, 50),
        "never": (999, 1, 50),
        "unknown": (1, 0, None),
        "twin peaks": (999, 1, 3),
        "51 months ago": (999, 1, 50),
    }


def test_lookback_window_limits_history(spark, tmp_path, january):
    snapshots = make_snapshot_series("loan", "days_overdue", [90, 30, 5, 0])
    settings = replace(DEFAULT_SETTINGS, lookback_months=2)
    assert (
        january(panel.loan_profile, snapshots, settings)["loan"].max_days_overdue == 5
    )
    history_df = panel.cohort_history(spark, str(tmp_path), settings)
    assert sorted(row.months_back for row in history_df.collect()) == [1, 2]


def test_month_over_month_change(january):
    provisions = {
        "up": [100.0, 150.0],
        "new": [0.0, 5.0],
        "credit": [0.0, -5.0],
        "lost": [100.0, None],
    }
    rows = january(
        panel.month_over_month_change,
        [
            *[
                row
                for name, pair in provisions.items()
                for row in make_snapshot_series(name, "provision", pair)
            ],
            *make_snapshot_series("all zero", "wallet", [0.0, 0.0]),
            make_snapshot("skipped", "2020-10"),
            make_snapshot("skipped", "2020-12"),
        ],
    )
    changes = {loanid: row.provision_change for loanid, row in rows.items()}
    assert changes == {"up": 0.5, "new": 1.0, "credit": 1.0, "lost": 0.0}
    assert rows["up"].days_overdue_change == 0.0


def test_volatility_deduplicates_snapshots(january):
    snapshots = make_snapshot_series(
        "three", "wallet", [10.0, 20.0, 30.0], provision=0.1
    )
    rows = january(
        panel.three_month_volatility,
        [*snapshots, snapshots[0], make_snapshot("one", "2020-12")],
    )
    assert set(rows) == {"three"}
    assert (rows["three"].wallet_std, rows["three"].provision_std) == (10.0, 0.0)
