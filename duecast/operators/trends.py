"""Trend and volatility features for arrears and balances in the months before a label month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, stddev_samp, struct

from duecast.functions.expressions import named_columns
from duecast.functions.label_calendar import KEY, LabelCalendar
from duecast.operators.history import deduplicate_snapshots

MEASURES = [
    "principal_overdue",
    "interest_overdue",
    "days_overdue",
    "installments_overdue",
    "principal_paid",
    "wallet",
    "provision",
]
CHANGE_COLUMNS = [f"{measure}_change" for measure in MEASURES]
VOLATILITY_COLUMNS = [f"{measure}_std" for measure in MEASURES]


def compute_monthly_changes(snapshots: DataFrame, calendar: LabelCalendar) -> DataFrame:
    """Compute each measure's relative change between the two months before the label month.

    A null current value counts as unchanged, and any change from zero as +1. Rows where every
    change is undefined are dropped; remaining undefined changes are filled with 0.
    """
    recent_snapshots = deduplicate_snapshots(
        snapshots.filter(calendar.precedes("snapshot_month", 2)), MEASURES
    )
    previous_snapshot = lag(struct("month_no", *MEASURES)).over(
        Window.partitionBy("loanid").orderBy("month_no")
    )
    changes = {
        name: f"""
            IF(before.{measure} = 0 AND {measure} != 0,
               1D,
               try_divide(coalesce({measure}, before.{measure}), before.{measure}) - 1)"""
        for name, measure in zip(CHANGE_COLUMNS, MEASURES)
    }
    return (
        recent_snapshots.withColumn("before", previous_snapshot)
        .filter("before.month_no = month_no - 1")
        .select(
            *named_columns(
                label_month="add_months(snapshot_month, 1)", loanid="loanid", **changes
            )
        )
        .dropna(how="all", subset=CHANGE_COLUMNS)
        .fillna(0.0, subset=CHANGE_COLUMNS)
    )


def compute_volatility(snapshots: DataFrame, calendar: LabelCalendar) -> DataFrame:
    """Compute each measure's sample standard deviation for the 3 months before the label month."""
    recent_snapshots = deduplicate_snapshots(
        snapshots.filter(calendar.precedes("snapshot_month", 3)), MEASURES
    )
    stddevs = [
        stddev_samp(m).alias(name) for name, m in zip(VOLATILITY_COLUMNS, MEASURES)
    ]
    return (
        calendar.spread(recent_snapshots)
        .filter(
            "snapshot_month >= add_months(label_month, -3) AND snapshot_month < label_month"
        )
        .groupBy(*KEY)
        .agg(*stddevs)
        .dropna(how="all", subset=VOLATILITY_COLUMNS)
    )
