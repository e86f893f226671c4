"""Jobs that build ledger extracts and features for the training and scoring months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.functions.expressions import named_columns
from duecast.functions.label_calendar import KEY
from duecast.operators.allocation import allocate_payments
from duecast.operators.history import build_cohort
from duecast.operators.labels import filter_eligible_loans
from duecast.operators.payments import (
    ACTIVITY_COLUMNS,
    AMOUNT_PAID,
    CADENCE_COLUMNS,
    PAYMENT_HISTORY_COLUMNS,
    deduplicate_payments,
    with_last_activity,
    with_payment_features,
)
from duecast.operators.schedule import (
    NEXT_INSTALLMENT_COLUMNS,
    RESCHEDULE_COLUMNS,
    TIMING_COLUMNS,
    summarise_dues,
    summarise_schedule,
    with_due_features,
    with_reschedule_features,
    with_schedule_features,
)
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book


def eligible_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loans eligible for modelling: those with a non-seasonal product."""
    book = open_book(spark, source)
    return filter_eligible_loans(book.loans, book.products).select(
        "loanid", "product_id", "loan_status"
    )


def loan_maturity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each active loan's schedule ended before the start of the label month."""
    book = open_book(spark, source)
    calendar = settings.calendar
    upcoming_installments_df = book.installments.filter(
        col("due_date") >= calendar.clock.ms(calendar.first)
    )
    loans_df = with_schedule_features(
        build_cohort(book.snapshots, calendar), upcoming_installments_df, calendar
    )
    return loans_df.select(*KEY, "is_mature")


def open_loans(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the loans with an unpaid installment at the start of each label month."""
    summary_df = summarise_schedule(
        open_book(spark, source).installments, settings.calendar
    )
    return summary_df.filter("is_open").select(*KEY, "lastpaymentdate")


def due_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether the installments due in each label month were paid by month end or rescheduled."""
    summary_df = summarise_dues(
        open_book(spark, source).installments, settings.calendar
    )
    return summary_df.selectExpr(
        *KEY, "n_due", "n_met", "int(n_met = n_due) AS is_paid"
    )


def label_month_payments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and total amount of installment payments per loan and label month."""
    calendar = settings.calendar
    return (
        deduplicate_payments(
            open_book(spark, source).transactions.filter(calendar.covers("txn_date"))
        )
        .groupBy(calendar.clock.month_of("txn_date").alias("label_month"), "loanid")
        .agg(*named_columns(n_payments="count(*)", transactionamount=AMOUNT_PAID))
    )


def reschedule_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and recency in days of each active loan's reschedules and postponements."""
    book = open_book(spark, source)
    calendar = settings.calendar
    loans_df = with_reschedule_features(
        build_cohort(book.snapshots, calendar), book.installments, calendar
    )
    return loans_df.select(*KEY, *RESCHEDULE_COLUMNS)


def payment_timing_stats(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise how early or late each loan's installments due before each label month were paid."""
    calendar = settings.calendar
    past_installments_df = open_book(spark, source).installments.filter(
        calendar.is_history("due_date")
    )
    return (
        summarise_schedule(past_installments_df, calendar)
        .filter("has_timing")
        .select(*KEY, *TIMING_COLUMNS)
    )


def next_installment_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return when each active loan's next installment is due and whether its due date was changed."""
    book = open_book(spark, source)
    calendar = settings.calendar
    loans_df = with_due_features(
        build_cohort(book.snapshots, calendar), book.installments, calendar
    )
    return loans_df.select(*KEY, *NEXT_INSTALLMENT_COLUMNS)


def payment_history_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active loan's payments in the three months before the label month, pivoted by month."""
    book = open_book(spark, source)
    calendar = settings.calendar
    recent_txns_df = book.transactions.filter(
        calendar.is_history("txn_date", months_back=3)
    )
    loans_df = with_payment_features(
        build_cohort(book.snapshots, calendar), recent_txns_df, calendar
    )
    return loans_df.select(*KEY, *PAYMENT_HISTORY_COLUMNS)


def payment_cadence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active loan's average days between payments and months since its last paid installment."""
    book = open_book(spark, source)
    calendar = settings.calendar
    past_txns_df = book.transactions.filter(calendar.is_history("txn_date"))
    paid_installments_df = book.installments.filter(calendar.is_history("paid_date"))
    loans_df = with_payment_features(
        build_cohort(book.snapshots, calendar), past_txns_df, calendar
    )
    return with_schedule_features(loans_df, paid_installments_df, calendar).select(
        *KEY, *CADENCE_COLUMNS
    )


def last_activity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active loan's latest transaction before the label month and its recency."""
    book = open_book(spark, source)
    calendar = settings.calendar
    matched_loans_df = build_cohort(book.snapshots, calendar).join(
        book.loans, "loanid", "left_semi"
    )
    return with_last_activity(matched_loans_df, book.transactions, calendar).select(
        *KEY, *ACTIVITY_COLUMNS
    )


def payment_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each loan's payments to its installments and reconcile with the schedule's paid dates.

    `agrees` is true if the installment became fully covered on the schedule's paid date, or if
    both the allocation and the schedule show it as unpaid.
    """
    book = open_book(spark, source)
    day_number = settings.clock.day_number
    allocated_df = allocate_payments(book.installments, book.transactions)
    return allocated_df.withColumn(
        "agrees", day_number("covered_ms").eqNullSafe(day_number("paid_date"))
    )
