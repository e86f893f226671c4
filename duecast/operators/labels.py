"""Default labels per label month, and the filters that select loans for training and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.label_calendar import KEY, LabelCalendar
from duecast.operators.history import (
    ARREARS_SPEC,
    NEW_LOAN_MONTHS,
    TENURE_SPEC,
    HistoryFeatureSpec,
    aggregate_history,
)
from duecast.operators.joins import skew_aware_join
from duecast.operators.payments import IS_PAYMENT
from duecast.operators.schedule import with_due_features, with_schedule_features
from duecast.sources.book import LoanBook
from duecast.sources.scratch import materialize

LABEL = "pay_status"
PRODUCTS_IN_PLAN = 1_000

# A null overdue principal is treated as being in arrears.
IN_ARREARS = "NOT (last_principal_overdue <=> 0)"
SCHEDULE_LABEL = "int(n_met < n_due)"
SCORING_REASON = f"CASE WHEN n_due > 0 THEN 'due' WHEN {IN_ARREARS} THEN 'arrears' END"

# Filters a cohort loan must pass to enter the training set, in reporting order.
TRAINING_FILTERS = {
    "tenure": f"loan_tenure > {NEW_LOAN_MONTHS}",
    "product": "product_id IS NOT NULL",
    "labelled": f"{LABEL} IS NOT NULL",
    "open": "is_open",
}
IS_TRAINABLE = " AND ".join(TRAINING_FILTERS.values())
IS_SCORABLE = f"loan_tenure > 1 AND product_id IS NOT NULL AND is_open AND {SCORING_REASON} IS NOT NULL"

_FIRST_POSTED = (
    "min(IF(txn_date >= {start_ms} AND txn_date < {end_ms}, posted_date, NULL))"
)
_LABEL_PAYMENT_AGGREGATES = {
    "first_posted_ms": _FIRST_POSTED,
    "has_payment": f"{_FIRST_POSTED} IS NOT NULL",
}


def with_listed_flag(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Add `is_listed`, which is true if the loan's product is in `products`.

    `product_id` can be heavily skewed, so up to `PRODUCTS_IN_PLAN` IDs are inlined in the query
    plan as an IN list. Larger catalogues are joined with `skew_aware_join`.
    """
    product_keys = products.select("product_id")
    collected_ids = [
        product_id for (product_id,) in product_keys.take(PRODUCTS_IN_PLAN + 1)
    ]
    if len(collected_ids) <= PRODUCTS_IN_PLAN:
        return loans.withColumn(
            "is_listed", col("product_id").isin(collected_ids).eqNullSafe(True)
        )
    loan_counts = loans.groupBy("product_id").agg(
        *named_columns(n_rows="count(*)", is_listed="true")
    )
    listed_products = materialize(
        loan_counts.join(product_keys, "product_id", "left_semi")
    )
    return skew_aware_join(loans, listed_products, ["product_id"], "left").fillna(
        False, "is_listed"
    )


def filter_eligible_loans(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Return the loans whose product is known to be non-seasonal."""
    flagged = with_listed_flag(loans, products.filter("NOT is_seasonal"))
    return flagged.filter("is_listed").drop("is_listed")


def with_eligible_product(cohort: DataFrame, book: LoanBook) -> DataFrame:
    """Add `product_id`, which is null unless the loan passes `filter_eligible_loans`."""
    loan_products = filter_eligible_loans(book.loans, book.products).select(
        "loanid", "product_id"
    )
    return cohort.join(loan_products, "loanid", "left")


def candidates(
    book: LoanBook, calendar: LabelCalendar, *extra_specs: HistoryFeatureSpec
) -> DataFrame:
    """Build the cohort with its eligibility columns and the features in `extra_specs`."""
    history = aggregate_history(
        book.snapshots, calendar, ARREARS_SPEC, TENURE_SPEC, *extra_specs
    )
    return with_schedule_features(
        with_eligible_product(history, book), book.installments, calendar
    )


def get_label_payments(transactions: DataFrame, calendar: LabelCalendar) -> DataFrame:
    """Return loans that paid a non-null amount in a label month, with the first posting time."""
    payments = calendar.pick(
        calendar.spread(_aggregate_label_payments(transactions, calendar)),
        _LABEL_PAYMENT_AGGREGATES,
    )
    return payments.filter("has_payment").select(*KEY, *_LABEL_PAYMENT_AGGREGATES)


def label_expr(has_payment: str = "has_payment") -> str:
    """Return SQL for the label: 1 for a default, 0 if paid, null if nothing was owed.

    Any payment counts as paid. Otherwise the label comes from the installments due in the month.
    A loan with none due is a default if it was already in arrears.
    """
    return f"""
        CASE WHEN {has_payment} THEN 0
             WHEN n_due > 0 THEN {SCHEDULE_LABEL}
             WHEN {IN_ARREARS} THEN 1 END"""


def with_labels(
    rows: DataFrame, transactions: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    """Add the label and `label_source` to cohort rows that have arrears and schedule columns."""
    joined = rows.join(
        _aggregate_label_payments(transactions, calendar), "loanid", "left"
    )
    return with_columns(
        calendar.pick(joined, _LABEL_PAYMENT_AGGREGATES),
        pay_status=label_expr(),
        label_source=f"""
            CASE WHEN has_payment THEN 'payment'
                 WHEN n_due > 0 THEN 'schedule'
                 WHEN {IN_ARREARS} THEN 'arrears' END""",
    )


def build_labelled_cohort(
    book: LoanBook, calendar: LabelCalendar, *extra_specs: HistoryFeatureSpec
) -> DataFrame:
    """Return the cohort loans that have a non-null label, with the features in `extra_specs`."""
    history = aggregate_history(book.snapshots, calendar, ARREARS_SPEC, *extra_specs)
    loans = with_due_features(history, book.installments, calendar)
    return with_labels(loans, book.transactions, calendar).filter(
        f"{LABEL} IS NOT NULL"
    )


def _aggregate_label_payments(
    transactions: DataFrame, calendar: LabelCalendar
) -> DataFrame:
    valid_payments = transactions.filter(
        f"{IS_PAYMENT} AND transactionamount IS NOT NULL"
    )
    return calendar.per_loan(
        valid_payments.filter(calendar.covers("txn_date")), _LABEL_PAYMENT_AGGREGATES
    )
