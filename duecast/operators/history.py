"""Loan cohorts and features aggregated from their snapshot history.

The cohort of a label month is the set of loans with a snapshot in the previous month. A loan's
features for that label month are its running aggregates as of that snapshot, so a single pass over
each loan's history covers all label months.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    collect_set,
    explode,
    expr,
    inline,
    struct,
)

from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.label_calendar import KEY, LabelCalendar
from duecast.functions.local_time import (
    DAY_MS,
    MONTH_MS,
    YEAR_MS,
    month_number,
    shift_month,
)

# Maximum tenure at which a loan counts as new.
NEW_LOAN_MONTHS = 2
# Sentinel values for the two recency features when the event never occurred.
NO_PEAK_SENTINEL = 50
NEVER_OVERDUE_SENTINEL = 999
# A loan last overdue exactly this many months ago is encoded as never overdue.
MONTHS_TREATED_AS_NEVER_OVERDUE = 51

BORROWER_COLUMNS = ("beneficiarytype_s", "businesssector", "gender", "governorate")


@dataclass(frozen=True)
class HistoryFeatureSpec:
    """Specification of features computed from a loan's snapshot history.

    Attributes:
        reads: The required snapshot columns.
        running: Window aggregates over the history, ordered by month.
        derived: Expressions over those aggregates and the latest snapshot.
    """

    reads: tuple[str, ...]
    running: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)


TIER_SPEC = HistoryFeatureSpec(reads=("overdue_tiers",))

ARREARS_SPEC = HistoryFeatureSpec(
    reads=("principal_overdue",),
    running={"last_principal_overdue": "last(principal_overdue) IGNORE NULLS"},
)

PROFILE_SPEC = HistoryFeatureSpec(
    reads=("principal", "interest_overdue", "days_overdue", "wallet", "provision")
    + BORROWER_COLUMNS,
    running={
        **{
            name: f"first({name}) IGNORE NULLS"
            for name in ("principal", *BORROWER_COLUMNS)
        },
        "last_interest_overdue": "last(interest_overdue) IGNORE NULLS",
        "last_wallet": "last(wallet) IGNORE NULLS",
        "last_provision": "last(provision) IGNORE NULLS",
        "max_days_overdue": "max(days_overdue)",
        "max_provision": "max(provision)",
        "wallet_ratio": "last(try_divide(wallet, principal))",
    },
)

TENURE_SPEC = HistoryFeatureSpec(
    reads=("issuedate", "birthdate"),
    running={
        "issued_ms": "first(issuedate)",
        "latest_issue": "max(IF(issuedate IS NULL, NULL, struct(issuedate, -month_no, birthdate)))",
    },
    derived={
        "loan_tenure": f"try_subtract(start_ms, issued_ms) DIV {MONTH_MS}",
        "loan_tenure_days": f"try_subtract(start_ms, issued_ms) DIV {DAY_MS}",
        "age_at_issue": f"try_subtract(issued_ms, latest_issue.birthdate) DIV {YEAR_MS}",
        "is_new": f"IF(issued_ms > start_ms - {(NEW_LOAN_MONTHS + 1) * MONTH_MS}, 1, 0)",
    },
)

# A month counts as overdue unless it is known to have no arrears, hence the null-safe comparisons.
_MONTHS_SINCE_OVERDUE = (
    f"nullif(month_no + 1L - overdue_month_no, {MONTHS_TREATED_AS_NEVER_OVERDUE})"
)
RECENCY_SPEC = HistoryFeatureSpec(
    reads=("installments_overdue", "days_overdue"),
    running={
        "overdue_month_no": "max(IF(installments_overdue <=> 0, NULL, month_no))",
        "always_current": "bool_and(days_overdue <=> 0)",
        "first_peak": "max(IF(days_overdue IS NULL, NULL, struct(days_overdue, -month_no AS age)))",
    },
    derived={
        "months_since_last_overdue": f"coalesce({_MONTHS_SINCE_OVERDUE}, {NEVER_OVERDUE_SENTINEL})",
        "never_overdue": f"int({_MONTHS_SINCE_OVERDUE} IS NULL)",
        "months_since_last_max_days": (
            f"IF(always_current, {NO_PEAK_SENTINEL}L, month_no + first_peak.age)"
        ),
    },
)


def collect_loan_histories(
    snapshots_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return one row per loan with a `history` array of its deduplicated monthly snapshots.

    The array size is bounded by the number of months in the panel. Duplicates are merged before
    the shuffle, and downstream per-loan operations need no further shuffle.
    """
    # Exploding a single struct makes Spark build it in generated code, before the aggregation.
    snapshot_struct = explode(array(struct("snapshot_month", *columns))).alias("month")
    monthly_df = snapshots_df.select("loanid", snapshot_struct)
    return monthly_df.groupBy("loanid").agg(collect_set("month").alias("history"))


def deduplicate_snapshots(snapshots_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the deduplicated snapshots, partitioned by loan, with `month_no` added."""
    return _explode_histories(collect_loan_histories(snapshots_df, columns))


def build_cohort(snapshots_df: DataFrame, calendar: LabelCalendar) -> DataFrame:
    """Return one row per label month and loan with a snapshot in the previous month."""
    prior_month_df = snapshots_df.filter(calendar.precedes("snapshot_month"))
    keys_df = prior_month_df.select(
        add_months("snapshot_month", 1).alias("label_month"), "loanid"
    )
    return calendar.with_anchors(keys_df.distinct())


def build_cohort_history(
    snapshots_df: DataFrame, calendar: LabelCalendar, columns: list[str]
) -> DataFrame:
    """Return one row per label month, cohort loan and earlier snapshot, with `months_back`."""
    cohort_df = calendar.spread(
        collect_loan_histories(
            _filter_usable_snapshots(snapshots_df, calendar), columns
        )
    ).filter("array_contains(history.snapshot_month, add_months(label_month, -1))")
    months_back = month_number("label_month") - month_number("snapshot_month")
    history_df = (
        cohort_df.select(*KEY, inline("history"))
        .select(*KEY, "snapshot_month", months_back.alias("months_back"), *columns)
        .filter("months_back >= 1")
    )
    if calendar.lookback_months is not None:
        history_df = history_df.filter(col("months_back") <= calendar.lookback_months)
    return history_df


def aggregate_history(
    snapshots_df: DataFrame, calendar: LabelCalendar, *specs: HistoryFeatureSpec
) -> DataFrame:
    """Return the cohort (see `build_cohort`) with the feature columns defined by `specs`."""
    input_columns = dict.fromkeys(name for spec in specs for name in spec.reads)
    running_exprs = {name: sql for spec in specs for name, sql in spec.running.items()}
    derived_exprs = {name: sql for spec in specs for name, sql in spec.derived.items()}

    histories_df = collect_loan_histories(
        _filter_usable_snapshots(snapshots_df, calendar), input_columns
    ).filter(array_max("history.snapshot_month") >= shift_month(calendar.first, -1))
    lookback = calendar.lookback_months
    lookback_window = (
        Window.partitionBy("loanid")
        .orderBy("month_no")
        .rangeBetween(
            Window.unboundedPreceding if lookback is None else 1 - lookback, 0
        )
    )
    aggregated_df = (
        _explode_histories(histories_df)
        .withColumns(
            {
                name: expr(sql).over(lookback_window)
                for name, sql in running_exprs.items()
            }
        )
        .filter(calendar.precedes("snapshot_month"))
        .select("*", *named_columns(label_month="add_months(snapshot_month, 1)"))
    )
    return with_columns(calendar.with_anchors(aggregated_df), **derived_exprs)


def _filter_usable_snapshots(
    snapshots_df: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    month = col("snapshot_month")
    usable_df = snapshots_df.filter(
        (month < calendar.last) & ~month.isin(*calendar.excluded_months)
    )
    if calendar.lookback_months is not None:
        usable_df = usable_df.filter(
            calendar.precedes("snapshot_month", calendar.lookback_months)
        )
    return usable_df


def _explode_histories(histories_df: DataFrame) -> DataFrame:
    snapshots_df = histories_df.select("loanid", inline("history"))
    return snapshots_df.withColumn("month_no", month_number("snapshot_month"))
