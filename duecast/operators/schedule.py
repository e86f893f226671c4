"""Installment schedule features for each loan as of the start of a label month.

The schedule table holds current state only. To avoid leakage, every feature ignores payments and
changes dated in or after the label month. Only `n_met`, which feeds the label, uses that month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame

from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.label_calendar import LabelCalendar, days_since
from duecast.functions.local_time import DAY_MS, MONTH_MS, LocalTime, shift_month

# Fill values for days to the next due date and months since the last payment, when there is none.
NOTHING_DUE_SENTINEL = -1
NEVER_PAID_SENTINEL = 999

AMOUNT_DUE = "coalesce(principal_due, 0) + coalesce(interest_due, 0)"

TIMING_COLUMNS = [
    "ppinsts_month",
    "previous_defaults",
    "previous_paid_intime",
    "earlyinst_month",
    "avg_early_days_month",
    "avg_early_days_3m_month",
    "last_early_days_month",
    "std_early_days_month",
    "std_early_days_3m_month",
]
RESCHEDULE_COLUMNS = [
    "rescheduledinsts",
    "postponedinsts",
    "rescheduledtimes",
    "last_rescheduled_date",
    "last_postponed_date",
]
NEXT_INSTALLMENT_COLUMNS = [
    "is_rescheduled_inst",
    "is_postponed_inst",
    "days_till_next_inst",
    "days_till_next_inst_na",
]

# SQL templates for an installment's state relative to a label month, for `LabelCalendar.per_loan`.
_IS_PAST = "due_date < {start_ms}"
_IS_DUE = "due_date >= {start_ms} AND due_date < {end_ms}"
_WAS_PAID = "paid_date < {start_ms}"
_WAS_CHANGED = "changed_date < {start_ms}"
_DAYS_EARLY = f"IF({_IS_PAST} AND {_WAS_PAID}, days_early, NULL)"
_RECENT_DAYS_EARLY = f"IF(due_date >= {{back4_ms}}, {_DAYS_EARLY}, NULL)"

_DUE_AGGREGATES = {
    "n_due": f"count_if({_IS_DUE})",
    "n_met": f"count_if({_IS_DUE} AND (is_rescheduled = 1 OR paid_date < {{end_ms}}))",
    "next_due_ms": f"min(IF({_IS_DUE}, due_date, NULL))",
    "next_is_rescheduled": f"bool_or({_IS_DUE} AND is_rescheduled = 1 AND {_WAS_CHANGED})",
    "next_is_postponed": f"bool_or({_IS_DUE} AND is_postponed = 1 AND {_WAS_CHANGED})",
}
_DUE_FEATURES = {
    "n_due": "coalesce(n_due, 0)",
    "is_rescheduled_inst": "IF(next_is_rescheduled, 1, 0)",
    "is_postponed_inst": "IF(next_is_postponed, 1, 0)",
    "days_till_next_inst": f"coalesce((next_due_ms - start_ms) DIV {DAY_MS}, {NOTHING_DUE_SENTINEL})",
    "days_till_next_inst_na": "int(next_due_ms IS NULL)",
}

# Orders the previous month's installments by due date, then installment number. A decimal encodes
# the pair exactly and, unlike a struct, lets Spark use hash instead of sort-based aggregation.
_LAST_MONTH_SORT_KEY = """
    IF(due_date >= {back1_ms} AND due_date < {start_ms},
       CAST(due_date - {back1_ms} AS DECIMAL(10)) * 100000000000000000000BD + inst_no,
       NULL)"""


def days_early(clock: LocalTime) -> Column:
    """Return the calendar days an installment was paid before its due date; negative if late."""
    return clock.day_number("due_date") - clock.day_number("paid_date")


def summarise_dues(installments: DataFrame, calendar: LabelCalendar) -> DataFrame:
    """Aggregate the installments due per loan and label month, omitting loans with none due."""
    dues = calendar.spread(_aggregate_dues_per_loan(installments, calendar))
    return calendar.pick(dues, _DUE_AGGREGATES).filter("n_due > 0")


def with_due_features(
    cohort: DataFrame, installments: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Add the `summarise_dues` columns and the `NEXT_INSTALLMENT_COLUMNS`."""
    joined = cohort.join(
        _aggregate_dues_per_loan(installments, calendar).hint("merge"), "loanid", "left"
    )
    return with_columns(calendar.pick(joined, _DUE_AGGREGATES), **_DUE_FEATURES)


def summarise_schedule(installments: DataFrame, calendar: LabelCalendar) -> DataFrame:
    """Aggregate dues, payment timing and open status per loan and label month."""
    summary = calendar.spread(_aggregate_schedule_per_loan(installments, calendar))
    return calendar.pick(summary, _schedule_aggregates())


def with_schedule_features(
    cohort: DataFrame, installments: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Add the `with_due_features` and `summarise_schedule` columns, maturity and payment recency."""
    # Force a sort-merge join: Spark underestimates the summary's size from the compressed input
    # and might otherwise broadcast it.
    summary = _aggregate_schedule_per_loan(installments, calendar).hint("merge")
    return with_columns(
        calendar.pick(cohort.join(summary, "loanid", "left"), _schedule_aggregates()),
        **_DUE_FEATURES,
        is_mature="IF(runs_on, 0, 1)",
        months_since_last_payment=(
            f"coalesce(ceil((start_ms - double(lastpaymentdate)) / {MONTH_MS}), {NEVER_PAID_SENTINEL})"
        ),
    )


def with_reschedule_features(
    cohort: DataFrame, installments: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Add the `RESCHEDULE_COLUMNS`. The two `last_..._date` columns hold elapsed days, not dates.

    Counting reschedule events needs a second shuffle. Keeping this separate from
    `with_schedule_features` limits that shuffle to the few installments that were changed.
    """
    change_events = (
        installments.filter("is_rescheduled = 1 OR is_postponed = 1")
        .filter(calendar.is_history("changed_date"))
        .groupBy("loanid", "changed_date")
        .agg(
            *named_columns(
                moved="count_if(is_rescheduled = 1)",
                put_off="count_if(is_postponed = 1)",
            )
        )
    )
    aggregates = {
        "rescheduledinsts": f"sum(IF({_WAS_CHANGED}, moved, 0))",
        "postponedinsts": f"sum(IF({_WAS_CHANGED}, put_off, 0))",
        "rescheduledtimes": f"count_if({_WAS_CHANGED} AND moved > 0)",
        "rescheduled_ms": f"max(IF({_WAS_CHANGED} AND moved > 0, changed_date, NULL))",
        "postponed_ms": f"max(IF({_WAS_CHANGED} AND put_off > 0, changed_date, NULL))",
    }
    joined = cohort.join(calendar.per_loan(change_events, aggregates), "loanid", "left")
    return with_columns(
        calendar.pick(joined, aggregates),
        rescheduledinsts="coalesce(rescheduledinsts, 0)",
        postponedinsts="coalesce(postponedinsts, 0)",
        rescheduledtimes="coalesce(rescheduledtimes, 0)",
        last_rescheduled_date=days_since("rescheduled_ms"),
        last_postponed_date=days_since("postponed_ms"),
    )


def amounts_to_collect(
    installments: DataFrame, month: date, clock: LocalTime
) -> DataFrame:
    """Compute each loan's amount owed in a month: arrears plus installments due and not prepaid."""
    return (
        installments.filter(f"due_date < {clock.ms(shift_month(month, 1))}L")
        .filter(f"paid_date IS NULL OR paid_date >= {clock.ms(month)}L")
        .groupBy("loanid")
        .agg(*named_columns(amount_to_collect=f"sum({AMOUNT_DUE})"))
    )


def _aggregate_dues_per_loan(
    installments: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    return calendar.per_loan(
        installments.filter(calendar.covers("due_date")), _DUE_AGGREGATES
    )


def _aggregate_schedule_per_loan(
    installments: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    with_days_early = installments.withColumn(
        "days_early", days_early(calendar.clock).cast("double")
    )
    return calendar.per_loan(with_days_early, _schedule_aggregates())


def _schedule_aggregates() -> dict[str, str]:
    return {
        **_DUE_AGGREGATES,
        "runs_on": "max(due_date) >= {start_ms}",
        "is_open": "bool_or(paid_date IS NULL) OR max(paid_date) >= {start_ms}",
        "lastpaymentdate": f"max(IF({_WAS_PAID}, paid_date, NULL))",
        "has_timing": "min(due_date) < {start_ms}",
        "ppinsts_month": f"count({_DAYS_EARLY})",
        "previous_defaults": f"count_if({_IS_PAST}) - count_if({_DAYS_EARLY} >= 0)",
        "previous_paid_intime": f"count_if({_DAYS_EARLY} >= 0)",
        "earlyinst_month": f"count_if({_DAYS_EARLY} > 0)",
        "avg_early_days_month": _mean_expr(_DAYS_EARLY),
        "avg_early_days_3m_month": _mean_expr(_RECENT_DAYS_EARLY),
        "last_early_days_month": f"max_by({_DAYS_EARLY}, {_LAST_MONTH_SORT_KEY})",
        "std_early_days_month": _stddev_expr(_DAYS_EARLY),
        "std_early_days_3m_month": _stddev_expr(_RECENT_DAYS_EARLY),
    }


# Day counts are whole numbers, so these sums are exact and the statistics are bit-identical
# regardless of partitioning. Spark's built-in `stddev` does not guarantee this.
def _mean_expr(days: str) -> str:
    return f"try_divide(sum({days}), count({days}))"


def _stddev_expr(days: str) -> str:
    n = f"double(count({days}))"
    numerator = f"abs({n} * sum({days} * {days}) - sum({days}) * sum({days}))"
    return f"sqrt(try_divide({numerator}, {n} * ({n} - 1)))"
