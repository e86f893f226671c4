"""Features derived from the snapshot panel for the training months and the scoring month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from duecast.functions.label_calendar import KEY
from duecast.operators.history import (
    ARREARS_SPEC,
    PROFILE_SPEC,
    RECENCY_SPEC,
    TENURE_SPEC,
    build_cohort_history,
    aggregate_history,
)
from duecast.operators.trends import compute_monthly_changes, compute_volatility
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book


def cohort_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the snapshot history of loans that were active just before each label month."""
    columns = [
        "principal_overdue",
        "interest_overdue",
        "installments_overdue",
        "days_overdue",
        "principal_paid",
        "wallet",
        "provision",
    ]
    return build_cohort_history(
        open_book(spark, source).snapshots, settings.calendar, columns
    )


def history_preview(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    size: int = 5,
) -> DataFrame:
    """Return the oldest `size` history rows per label month as a preview of the input data."""
    snapshots_df = open_book(spark, source).snapshots
    history_df = build_cohort_history(
        snapshots_df, settings.calendar, ["wallet", "days_overdue"]
    )
    # Spark applies the row_number limit before the shuffle, so each task emits at most `size` rows per month.
    oldest_first_window = Window.partitionBy("label_month").orderBy(
        "snapshot_month", "loanid"
    )
    return (
        history_df.withColumn("row_no", row_number().over(oldest_first_window))
        .filter(col("row_no") <= size)
        .select(
            "label_month",
            "row_no",
            "loanid",
            "snapshot_month",
            "wallet",
            "days_overdue",
        )
    )


def loan_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active loan's first, last and maximum known values and outstanding balance ratio."""
    snapshots_df = open_book(spark, source).snapshots
    return aggregate_history(
        snapshots_df, settings.calendar, ARREARS_SPEC, PROFILE_SPEC
    ).select(
        *KEY,
        "principal",
        "last_principal_overdue",
        "last_interest_overdue",
        "max_days_overdue",
        "beneficiarytype_s",
        "last_wallet",
        "wallet_ratio",
        "businesssector",
        "last_provision",
        "max_provision",
        "gender",
        "governorate",
    )


def tenure_and_age(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active loan's tenure, new-loan flag and borrower age at issue."""
    return aggregate_history(
        open_book(spark, source).snapshots, settings.calendar, TENURE_SPEC
    ).select(*KEY, "loan_tenure", "loan_tenure_days", "age_at_issue", "is_new")


def overdue_recency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the months since each active loan was last overdue and since its arrears first peaked."""
    return aggregate_history(
        open_book(spark, source).snapshots, settings.calendar, RECENCY_SPEC
    ).select(
        *KEY, "months_since_last_overdue", "never_overdue", "months_since_last_max_days"
    )


def month_over_month_change(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest month-over-month rate of change in each loan's arrears and balances."""
    return compute_monthly_changes(
        open_book(spark, source).snapshots, settings.calendar
    )


def three_month_volatility(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each loan's arrears and balance volatility over the three months before a label month."""
    return compute_volatility(open_book(spark, source).snapshots, settings.calendar)
