"""Sampling, train/test splits and cross-validation folds for the training set."""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.label_calendar import KEY
from duecast.operators.features import build_training_projection
from duecast.operators.labels import LABEL
from duecast.operators.sampling import (
    with_random_order,
    sample_exact,
    split_by_loan,
    with_undersampling_flag,
    with_folds,
    with_holdout_split,
)
from duecast.operators.segments import SEGMENTATION_COLUMNS, segment_column
from duecast.plans.features import training_set
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book
from duecast.sources.outputs import OutputStore

DEFAULT_SAMPLE_SIZE = 200_000
SAMPLE_COLUMNS = [*KEY, "segment", LABEL]


def training_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    small_size: int = 1_000,
) -> DataFrame:
    """Write two exact-size random samples of the training set and flag the rows in each.

    The default sample has `settings.sample_size` rows (200,000 if unset); the small one is for
    quick experiments. Both are seeded with `settings.split_seed`.
    """
    sample_size = settings.sample_size or DEFAULT_SAMPLE_SIZE
    training_df = training_set(spark, source, settings)
    sample_df = sample_exact(
        training_df, max(sample_size, small_size), settings.split_seed
    ).selectExpr(
        *training_df.columns,
        f"place <= {sample_size} AS in_default_sample",
        f"place <= {small_size} AS in_small_sample",
    )
    flag_cols = ["in_default_sample", "in_small_sample"]
    flags_df = (
        OutputStore(spark, out_dir)
        .replace("training_sample", sample_df)
        .select(*KEY, *flag_cols)
    )
    return (
        training_df.select(*KEY, LABEL)
        .join(flags_df, KEY, "left")
        .fillna(False, subset=flag_cols)
    )


def train_test_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomly hold out an exact percentage of each segment's rows for testing."""
    split_df = with_holdout_split(
        _build_shuffled_training_rows(spark, source, settings), settings.test_percent
    )
    return split_df.select(*SAMPLE_COLUMNS, "split")


def loan_grouped_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split by loan, so that no loan appears in both the train and test sets."""
    training_df = build_training_projection(
        open_book(spark, source), settings.training_calendar
    )
    return split_by_loan(training_df, settings.test_percent, settings.split_seed)


def segment_undersample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag the rows used to fit each segment's model after undersampling to balance the classes."""
    split_df = with_holdout_split(
        _build_shuffled_training_rows(spark, source, settings), settings.test_percent
    )
    return with_undersampling_flag(split_df).select(*SAMPLE_COLUMNS, "split", "is_kept")


def cross_validation_folds(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    folds: int = 5,
) -> DataFrame:
    """Assign each segment's rows to equal-sized folds, stratified by label."""
    return with_folds(
        _build_shuffled_training_rows(spark, source, settings), folds
    ).select(*SAMPLE_COLUMNS, "fold")


def _build_shuffled_training_rows(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    training_df = build_training_projection(
        open_book(spark, source), settings.training_calendar, SEGMENTATION_COLUMNS
    )
    return with_random_order(
        training_df.select(*KEY, segment_column(), LABEL), settings.split_seed
    )
