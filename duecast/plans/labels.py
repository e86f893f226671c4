"""Jobs that build loan default labels and the training and scoring populations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, lit, posexplode

from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.label_calendar import KEY
from duecast.operators.features import HAS_PROFILE
from duecast.operators.history import PROFILE_SPEC, RECENCY_SPEC
from duecast.operators.labels import (
    IS_SCORABLE,
    IS_TRAINABLE,
    LABEL,
    SCHEDULE_LABEL,
    SCORING_REASON,
    TRAINING_FILTERS,
    candidates,
    get_label_payments,
    label_expr,
    build_labelled_cohort,
    with_labels,
)
from duecast.operators.schedule import summarise_dues
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book


def default_labels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the label (0 = paid, 1 = defaulted) and its source per active loan and label month."""
    labelled_df = build_labelled_cohort(open_book(spark, source), settings.calendar)
    return labelled_df.select(*KEY, LABEL, "label_source")


def label_source_crosstab(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate schedule-based and transaction-based labels for each label month."""
    book = open_book(spark, source)
    calendar = settings.calendar
    label_cols = named_columns(
        schedule_label=SCHEDULE_LABEL,
        transaction_label="IF(has_payment, 0, 1)",
        pay_status=f"IF(has_payment, 0, {SCHEDULE_LABEL})",
    )
    return (
        summarise_dues(book.installments, calendar)
        .join(get_label_payments(book.transactions, calendar), KEY, "full")
        .groupBy("label_month", *label_cols)
        .agg(*named_columns(n_loans="count(*)"))
    )


def late_posting_label_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate labels as of month end against final labels, which include late postings."""
    month_end_ms = settings.clock.midnight_ms(add_months("label_month", 1))
    status_cols = named_columns(
        month_end_status=label_expr("first_posted_ms < end_ms"), final_status=LABEL
    )
    return (
        build_labelled_cohort(open_book(spark, source), settings.calendar)
        .withColumn("end_ms", month_end_ms)
        .groupBy("label_month", *status_cols)
        .agg(*named_columns(n_loans="count(*)"))
    )


def training_population(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the labelled, open, non-seasonal loans with enough tenure for training."""
    book = open_book(spark, source)
    calendar = settings.calendar
    return (
        with_labels(candidates(book, calendar), book.transactions, calendar)
        .filter(IS_TRAINABLE)
        .select(*KEY, "loan_tenure", "product_id", "is_mature", LABEL)
    )


def scoring_population(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the open, non-seasonal loans with an installment or arrears due in the scoring month."""
    return (
        candidates(open_book(spark, source), settings.scoring_calendar)
        .filter(IS_SCORABLE)
        .selectExpr(*KEY, "loan_tenure", "is_mature", f"{SCORING_REASON} AS reason")
    )


def population_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the loans retained and dropped by each training set filter, in a single pass."""
    book = open_book(spark, source)
    calendar = settings.training_calendar
    loans_df = with_labels(
        candidates(book, calendar, PROFILE_SPEC, RECENCY_SPEC),
        book.transactions,
        calendar,
    )
    stage_filters = {
        "cohort": "true",
        **TRAINING_FILTERS,
        "timed": "has_timing",
        "complete": f"{HAS_PROFILE} AND avg_early_days_month IS NOT NULL",
    }
    predicates = list(stage_filters.values())
    cumulative_filters = {
        stage: " AND ".join(predicates[:stage_no])
        for stage_no, stage in enumerate(stage_filters, start=1)
    }
    count_exprs = {
        stage: f"count_if({predicate})"
        for stage, predicate in cumulative_filters.items()
    }
    # Recent timing is imputed per maturity group, so a group with no observed values is dropped.
    can_impute = f"bool_or({cumulative_filters['timed']} AND avg_early_days_3m_month IS NOT NULL)"
    count_exprs["complete"] = f"IF({can_impute}, {count_exprs['complete']}, 0)"

    group_counts_df = loans_df.groupBy("label_month", "is_mature").agg(
        *named_columns(**count_exprs)
    )
    all_months_df = calendar.spread(spark.range(1)).select("label_month")
    totals_sql = ", ".join(f"coalesce(sum({stage}), 0)" for stage in stage_filters)
    stages_df = (
        group_counts_df.unionByName(all_months_df, allowMissingColumns=True)
        .groupBy("label_month")
        .agg(*named_columns(kept=f"array({totals_sql})"))
        .select("*", posexplode(lit(list(stage_filters))).alias("position", "stage"))
    )
    return with_columns(
        stages_df,
        stage_no="position + 1",
        n_loans="kept[position]",
        n_lost="kept[greatest(position - 1, 0)] - kept[position]",
    ).select("label_month", "stage_no", "stage", "n_loans", "n_lost")
