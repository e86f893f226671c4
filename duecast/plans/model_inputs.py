"""Jobs that prepare model inputs: encoding, segmentation and correlation pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.functions.expressions import named_columns
from duecast.functions.label_calendar import KEY
from duecast.models.datasets import SegmentData, encode_training
from duecast.operators.correlation import (
    PAIR_KEY,
    compute_correlations,
    find_redundant_features,
)
from duecast.operators.encoding import Encoder, collect_feature_names, build_vocabulary
from duecast.operators.features import (
    CATEGORICAL_FEATURES,
    cycle_features,
    build_training_projection,
)
from duecast.operators.labels import LABEL
from duecast.operators.segments import with_segments
from duecast.plans.features import scoring_features, training_set
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import Source, open_book
from duecast.sources.outputs import OutputStore


def category_vocabulary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each categorical feature's values with their row counts and one-hot indicators."""
    book = open_book(spark, source)
    calendar = settings.training_calendar
    categorical_df = build_training_projection(book, calendar, CATEGORICAL_FEATURES)
    return build_vocabulary(categorical_df, CATEGORICAL_FEATURES)


def model_input_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model inputs in their fixed order, which determines which of a correlated pair is kept."""
    book = open_book(spark, source)
    calendar = settings.training_calendar
    categorical_df = build_training_projection(book, calendar, CATEGORICAL_FEATURES)
    return Encoder.fit(categorical_df, settings.drop_columns).inputs.drop("category")


def training_matrix(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save the encoder, and return the training set with categories encoded as `indicators`."""
    training_df = training_set(spark, source, settings)
    encoder = Encoder.fit(training_df, settings.drop_columns)
    encoder.publish(spark, OutputStore(spark, out_dir).path("encoder"))
    return encoder.matrix(training_df)


def scoring_matrix(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode the scoring month's features with the saved encoder, fitting one if none exists.

    Loans with a category unseen in training are quarantined in the `rejected` table rather than
    encoded as zeros. If `strict` is true, an unseen category fails the run instead.
    """
    outputs = OutputStore(spark, out_dir)
    if outputs.has("encoder"):
        features_df = scoring_features(spark, source, settings)
    else:
        cycle = cycle_features(open_book(spark, source), settings.calendar)
        Encoder.fit(cycle.training, settings.drop_columns).publish(
            spark, outputs.path("encoder")
        )
        features_df = cycle.scoring
    encoder = Encoder.load(spark, outputs.path("encoder"))
    valid_df = encoder.accept(features_df, strict)
    outputs.replace_month(
        "rejected", encoder.unseen(features_df), settings.scoring_month
    )
    return encoder.matrix(valid_df)


def unseen_categories(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each loan's category values in the scoring month that are absent from the training set."""
    cycle = cycle_features(open_book(spark, source), settings.calendar)
    encoder = Encoder.fit(cycle.training, settings.drop_columns)
    return encoder.unseen(cycle.scoring).drop("label_month")


def decode_tiers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode each training row's overdue tier from its one-hot indicators."""
    training_df = training_set(spark, source, settings)
    encoder = Encoder.fit(training_df, settings.drop_columns)
    decoded_tier = encoder.decode_tier(col("indicators")).alias("decoded_tier")
    return encoder.matrix(training_df).select(*KEY, decoded_tier, LABEL)


def segment_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each training row's risk segment and segment-dependent features."""
    return with_segments(training_set(spark, source, settings)).select(
        *KEY,
        "segment",
        LABEL,
        "last_early_days_month",
        "std_early_days_month",
        "avg_time_betw_payments_3m",
        "is_paid_month_3",
        "is_paid_month_2",
        "is_paid_month_1",
        "is_paid_month_last3",
    )


def feature_correlations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the absolute pairwise correlations of the model inputs within each segment."""
    encoder, encoded_df = encode_training(
        training_set(spark, source, settings), settings
    )
    correlations_df = compute_correlations(encoded_df, encoder)
    for suffix in "ab":
        correlations_df = _with_input_name(
            correlations_df, encoder, f"feature_no_{suffix}", f"feature_{suffix}"
        )
    return correlations_df.select(*PAIR_KEY, "feature_a", "feature_b", "abs_corr")


def correlated_feature_pruning(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag the redundant features in each segment and name the earlier feature each correlates with."""
    encoder, encoded_df = encode_training(
        training_set(spark, source, settings), settings
    )
    pruning_df = find_redundant_features(
        encoded_df, encoder, settings.correlation_limit
    )
    return _with_input_name(pruning_df, encoder, "partner_no", "partner").select(
        "segment", "feature_no", "feature", "partner", "is_dropped"
    )


def segment_datasets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one encoded, pruned dataset per segment and return its counts and feature lists."""
    path = OutputStore(spark, out_dir).path("segment_datasets")
    SegmentData.prepare(training_set(spark, source, settings), settings).publish(path)
    segment_data = SegmentData.load(spark, path)
    counts_df = segment_data.rows.groupBy("segment").agg(
        *named_columns(
            n_rows="count(*)",
            n_loans="count(DISTINCT loanid)",
            n_defaults=f"count_if({LABEL} = 1)",
        )
    )
    feature_lists_df = segment_data.features.groupBy("segment").agg(
        collect_feature_names(col("is_kept")).alias("kept_features"),
        collect_feature_names(~col("is_kept")).alias("dropped_features"),
    )
    return counts_df.join(feature_lists_df, "segment")


def _with_input_name(
    rows: DataFrame, encoder: Encoder, number: str, name: str
) -> DataFrame:
    feature_names_df = encoder.inputs.select("feature_no", "feature").toDF(number, name)
    return rows.join(feature_names_df, number, "left")
