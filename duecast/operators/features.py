"""Build the feature table, one row per label month and loan, for all months in a single pass.

Each input table is first aggregated to one row per loan, so all joins share the same partitioning
by loan and none has a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.functions.expressions import with_columns
from duecast.functions.label_calendar import KEY, LabelCalendar
from duecast.operators.history import PROFILE_SPEC, RECENCY_SPEC, TIER_SPEC
from duecast.operators.imputation import (
    TIMING_FLAGS,
    timing_imputable_expr,
    impute_payment_gaps,
    impute_timing,
)
from duecast.operators.labels import (
    IS_SCORABLE,
    IS_TRAINABLE,
    LABEL,
    candidates,
    label_expr,
    with_labels,
)
from duecast.operators.payments import (
    CADENCE_COLUMNS,
    PAYMENT_HISTORY_COLUMNS,
    with_payment_features,
)
from duecast.operators.schedule import (
    NEXT_INSTALLMENT_COLUMNS,
    RESCHEDULE_COLUMNS,
    TIMING_COLUMNS,
    with_reschedule_features,
)
from duecast.session import set_codegen_method_limit
from duecast.sources.book import LoanBook
from duecast.sources.scratch import materialize

# These columns are never imputed: a loan with a null in any is excluded from training and scoring.
PROFILE_COLUMNS = [
    "principal",
    "loan_tenure",
    "loan_tenure_days",
    "age_at_issue",
    "last_principal_overdue",
    "last_interest_overdue",
    "max_days_overdue",
    "months_since_last_max_days",
    "beneficiarytype_s",
    "last_wallet",
    "wallet_ratio",
    "businesssector",
    "last_provision",
    "max_provision",
    "gender",
    "governorate",
]
HAS_PROFILE = " AND ".join(f"{name} IS NOT NULL" for name in PROFILE_COLUMNS)

# Order matters: pruning keeps the earlier of two correlated features.
TRAINING_COLUMNS = [
    *KEY,
    *PROFILE_COLUMNS,
    "is_new",
    "months_since_last_overdue",
    "never_overdue",
    "product_id",
    "is_mature",
    LABEL,
    *RESCHEDULE_COLUMNS,
    *TIMING_COLUMNS,
    *TIMING_FLAGS,
    *NEXT_INSTALLMENT_COLUMNS,
    "overdue_tiers",
    *PAYMENT_HISTORY_COLUMNS,
    *CADENCE_COLUMNS,
]
SCORING_COLUMNS = [
    name for name in TRAINING_COLUMNS if name not in ("product_id", LABEL)
]

CATEGORICAL_FEATURES = [
    "beneficiarytype_s",
    "businesssector",
    "gender",
    "overdue_tiers",
]
NUMERIC_FEATURES = [
    name
    for name in SCORING_COLUMNS
    if name not in (*KEY, *CATEGORICAL_FEATURES, "governorate")
]
# Columns that `build_training_projection` can compute without payment history or imputation.
OUTLINE_COLUMNS = [
    *TRAINING_COLUMNS[: TRAINING_COLUMNS.index(LABEL) + 1],
    "overdue_tiers",
]


@dataclass(frozen=True)
class CycleFeatures:
    """The feature tables of one monthly cycle.

    Attributes:
        training: The labelled rows of the training months.
        scoring: The unlabelled rows of the scoring month.
        outcomes: The scoring rows that can already be labelled from the ledger, with their labels.
        population: All loans with a payment due in the scoring month, before imputation.
    """

    training: DataFrame
    scoring: DataFrame
    outcomes: DataFrame
    population: DataFrame

    def left_out(self) -> DataFrame:
        """Return the key and exclusion `reason` of each `population` loan with no scoring row."""
        reason_expr = f"""
            CASE WHEN NOT has_timing THEN 'no_timing'
                 WHEN ppinsts_month = 0 THEN 'never_cleared'
                 WHEN NOT has_profile THEN 'incomplete_profile'
                 WHEN NOT ({timing_imputable_expr(self.population)}) THEN 'no_timing_fill' END"""
        return self.population.selectExpr(*KEY, f"{reason_expr} AS reason").dropna()


def build_training_features(book: LoanBook, calendar: LabelCalendar) -> DataFrame:
    """Build features and labels for the loans eligible for training in each month of `calendar`."""
    return _impute_features(_build_raw_features(book, calendar, IS_TRAINABLE))


def build_training_projection(
    book: LoanBook, calendar: LabelCalendar, columns: Sequence[str] = ()
) -> DataFrame:
    """Return only the key, label and `columns` of `build_training_features`.

    If all `columns` are in `OUTLINE_COLUMNS`, only the label months' transactions are read, and the
    payment history and rescheduling features are not computed.
    """
    output_columns = list(dict.fromkeys([*KEY, LABEL, *columns]))
    if not set(output_columns) <= set(OUTLINE_COLUMNS):
        return build_training_features(book, calendar).select(*output_columns)
    book.check_schemas()
    loans_df = candidates(book, calendar, PROFILE_SPEC, RECENCY_SPEC, TIER_SPEC)
    loans_df = with_columns(
        with_labels(loans_df, book.transactions, calendar), has_profile=HAS_PROFILE
    )
    filter_columns = [
        "has_profile",
        "is_mature",
        "avg_early_days_month",
        "avg_early_days_3m_month",
    ]
    trainable_df = materialize(
        loans_df.filter(IS_TRAINABLE).select(
            *dict.fromkeys([*output_columns, *filter_columns])
        )
    )
    return trainable_df.filter(
        f"has_profile AND {timing_imputable_expr(trainable_df)}"
    ).select(*output_columns)


def build_scoring_features(book: LoanBook, calendar: LabelCalendar) -> DataFrame:
    """Build features for the loans with a payment due in each month of `calendar`."""
    return _impute_features(
        _build_raw_features(book, calendar, IS_SCORABLE)
    ).selectExpr(*SCORING_COLUMNS)


def cycle_features(book: LoanBook, calendar: LabelCalendar) -> CycleFeatures:
    """Build scoring rows for the calendar's last month and training rows for the rest in one pass."""
    population = f"""
        (label_month < DATE '{calendar.last}' AND {IS_TRAINABLE})
        OR (label_month = DATE '{calendar.last}' AND {IS_SCORABLE})"""
    raw_df = _build_raw_features(book, calendar, population)
    imputed_df = _impute_features(raw_df)
    scoring_month_df = imputed_df.filter(col("label_month") == calendar.last)
    return CycleFeatures(
        training=imputed_df.filter(col("label_month") < calendar.last),
        scoring=scoring_month_df.selectExpr(*SCORING_COLUMNS),
        outcomes=scoring_month_df.filter(col(LABEL).isNotNull()),
        population=raw_df.filter(col("label_month") == calendar.last),
    )


def _build_raw_features(
    book: LoanBook, calendar: LabelCalendar, population: str
) -> DataFrame:
    set_codegen_method_limit(book.spark)
    book.check_schemas()
    loans_df = candidates(book, calendar, PROFILE_SPEC, RECENCY_SPEC, TIER_SPEC)
    loans_df = with_payment_features(loans_df, book.transactions, calendar)
    loans_df = with_reschedule_features(loans_df, book.installments, calendar)
    columns = [name for name in TRAINING_COLUMNS if name not in TIMING_FLAGS]
    return materialize(
        with_columns(loans_df, pay_status=label_expr(), has_profile=HAS_PROFILE)
        .filter(population)
        .selectExpr(*columns, "has_timing", "has_profile")
    )


def _impute_features(raw_df: DataFrame) -> DataFrame:
    # Loans with an incomplete profile contribute to timing imputation but not payment gap imputation.
    complete_df = impute_timing(raw_df).filter("has_profile")
    return impute_payment_gaps(complete_df).selectExpr(*TRAINING_COLUMNS)
