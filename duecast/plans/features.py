"""Jobs that build the feature tables for training and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.functions.expressions import named_columns
from duecast.functions.label_calendar import KEY
from duecast.operators.features import (
    TRAINING_COLUMNS,
    build_scoring_features,
    build_training_features,
)
from duecast.operators.imputation import TIMING_FLAGS, impute_timing
from duecast.operators.labels import IS_TRAINABLE, LABEL, candidates, with_labels
from duecast.operators.payments import with_last_activity
from duecast.operators.restatement import diff_training_sets
from duecast.operators.schedule import TIMING_COLUMNS
from duecast.operators.trends import (
    CHANGE_COLUMNS,
    VOLATILITY_COLUMNS,
    compute_monthly_changes,
    compute_volatility,
)
from duecast.plans.ingest import snapshot_panel_upsert
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book
from duecast.sources.outputs import OutputStore
from duecast.sources.published import PublishedTable
from duecast.sources.scratch import materialize


def training_set(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return features and labels for all trainable loans across the training months."""
    return build_training_features(open_book(spark, source), settings.training_calendar)


def training_month(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    month: date | None = None,
) -> DataFrame:
    """Return the training rows for one label month, by default the first training month."""
    month = month or settings.calendar.first
    return build_training_features(
        open_book(spark, source), settings.calendar_of(month, month)
    )


def scoring_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return point-in-time features for the loans to score, as of the start of the scoring month."""
    return build_scoring_features(open_book(spark, source), settings.scoring_calendar)


def payment_timing_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training population's payment timing, with missing values flagged and imputed."""
    book = open_book(spark, source)
    calendar = settings.calendar
    timing_df = (
        with_labels(candidates(book, calendar), book.transactions, calendar)
        .filter(f"{IS_TRAINABLE} AND has_timing")
        .select(*KEY, "is_mature", *TIMING_COLUMNS)
    )
    return impute_timing(materialize(timing_df)).select(
        *timing_df.columns, *TIMING_FLAGS
    )


def training_set_with_trends(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the training set enriched with trend, volatility and last-activity features.

    Loans without a monthly rate of change are excluded. Returns the keys, the label and the added
    columns of the stored table.
    """
    book = open_book(spark, source)
    calendar = settings.training_calendar
    added_cols = ["last_activity_date", *CHANGE_COLUMNS, *VOLATILITY_COLUMNS]
    trends_df = (
        calendar.with_anchors(build_training_features(book, calendar))
        .join(compute_monthly_changes(book.snapshots, calendar), KEY)
        .join(compute_volatility(book.snapshots, calendar), KEY, "left")
    )
    enriched_df = with_last_activity(trends_df, book.transactions, calendar)
    stored_df = OutputStore(spark, out_dir).replace(
        "training_set_with_trends",
        enriched_df.selectExpr(*TRAINING_COLUMNS, *added_cols),
        "label_month",
    )
    return stored_df.selectExpr(*KEY, LABEL, *added_cols)


def refresh_training_set(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored training set for this run's window and summarise each month.

    Builds only the latest month, or backfills from the first missing month if the table is further
    behind. The rebuilt partitions are overwritten, and those outside the window are dropped in the
    same commit.
    """
    window = settings.training_calendar
    table = OutputStore(spark, out_dir).table("training_set", by_month="label_month")
    refresh_start = min({window.last, *set(window.months).difference(table.months())})
    features_df = build_training_features(
        open_book(spark, source), settings.calendar_of(refresh_start, window.last)
    )
    table.replace_months(
        features_df, retire=lambda month: not window.first <= month < refresh_start
    )
    return (
        table.read()
        .groupBy("label_month")
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_defaults=f"count_if({LABEL} = 1)",
                total_principal="sum(principal)",
                mean_payment_gap="avg(avg_time_betw_payments)",
            )
        )
    )


def training_set_restatement(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply late-arriving and restated snapshots to the stored training set and return the diff.

    Missing training months are first backfilled from the unmodified book. The updates are then
    upserted into the stored panel, the diff is written to `training_set_changes`, and the affected
    partitions are overwritten in one commit. Rerunning the job yields an empty diff.
    """
    book = open_book(spark, source)
    outputs = OutputStore(spark, out_dir)
    window = settings.training_calendar
    # Feature rows are read from evenly sized files, so a shuffle would not improve their layout.
    table = PublishedTable(
        spark, outputs.path("training_set"), "label_month", keep_layout=True
    )
    if missing_months := set(window.months).difference(table.months()):
        table.replace_months(
            build_training_features(book, window).filter(
                col("label_month").isin(*missing_months)
            )
        )

    panel_df = snapshot_panel_upsert(spark, book, outputs.root, keep_original=False)
    restated_df = build_training_features(
        book.with_table("loan_snapshots", panel_df), window
    )
    stored_df = table.read().filter(col("label_month").isin(*window.months))
    changes_table = outputs.table("training_set_changes", "label_month")
    changes_table.replace(diff_training_sets(stored_df, restated_df))
    if affected_months := changes_table.months():
        affected_df = restated_df.filter(col("label_month").isin(*affected_months))
        table.replace_months(affected_df, retire=lambda month: month in affected_months)
    return changes_table.read()
