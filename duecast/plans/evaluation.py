"""Model evaluation jobs: rule-based baseline, holdout metrics and out-of-time backtests."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, least, lit

from duecast.concurrency import run_concurrently
from duecast.functions.expressions import (
    with_columns,
    create_small_dataframe,
    union_by_name,
)
from duecast.functions.tiers import CURRENT_TIER
from duecast.models.boosting import fit
from duecast.models.datasets import SegmentData
from duecast.models.release import store_holdout_reports, stored_trials
from duecast.models.training import Experiment, holdout_scores
from duecast.operators.features import (
    cycle_features,
    build_training_projection,
    build_training_features,
)
from duecast.operators.labels import LABEL
from duecast.operators.metrics import (
    METRIC_COLUMNS,
    compute_class_metrics,
    classification_report,
    confusion_matrix,
    compute_decile_lift,
    compute_model_metrics,
    compute_threshold_metrics,
)
from duecast.operators.ranking import with_row_number
from duecast.operators.segments import SEGMENTATION_COLUMNS, segment_column
from duecast.plans.features import training_set
from duecast.settings import DEFAULT_SETTINGS, Settings, TreeSettings
from duecast.sources.book import Source, open_book
from duecast.sources.outputs import OutputStore
from duecast.sources.scratch import materialize

# Use many rounds and light regularisation so the curve extends past the onset of overfitting.
LEARNING_CURVE_TREE_SETTINGS = TreeSettings(
    n_estimators=100, min_child_weight=1, gamma=0.5, max_depth=2
)
LEARNING_CURVE_ROWS_PER_CLASS = 25

OUTCOME_COLUMNS = ["loanid", "segment", LABEL, "probability"]


def baseline_confusion_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the confusion matrix per segment for the "overdue loans default" baseline."""
    return confusion_matrix(_predict_baseline(spark, source, settings), ["segment"])


def baseline_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return precision, recall, F1 and accuracy per segment for the "overdue loans default" baseline."""
    metrics_df = compute_class_metrics(
        _predict_baseline(spark, source, settings), ["segment"]
    )
    return classification_report(metrics_df, ["segment"])


def holdout_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return per-class counts and metrics for each segment model on its holdout set.

    Also writes the classification report, with macro and support-weighted averages, to `out_dir`.
    """
    outputs = OutputStore(spark, out_dir)
    experiment = Experiment.from_training_set(
        training_set(spark, source, settings), settings
    )
    predictions_df = experiment.predictions(experiment.train())
    metrics_df = outputs.replace("holdout_scores", holdout_scores(predictions_df))
    outputs.replace("holdout_report", classification_report(metrics_df, ["segment"]))
    count_cols = ["n_rows AS n_test", "support", "n_predicted", "n_correct"]
    return metrics_df.selectExpr(
        "segment", "class_label", *count_cols, *METRIC_COLUMNS, "accuracy"
    )


def holdout_confusion_matrix(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the confusion matrix of each segment model on its holdout set.

    Also publishes the models, the confusion matrix and the holdout report to `out_dir`.
    """
    outputs = OutputStore(spark, out_dir)
    experiment = Experiment.from_training_set(
        training_set(spark, source, settings), settings
    )
    bundle = experiment.train(stored_trials(outputs, settings))
    store_holdout_reports(experiment.predictions(bundle), outputs)
    bundle.publish(spark, outputs.path("models"))
    return outputs.table("holdout_confusion_matrix").read()


def threshold_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    steps: int = 20,
) -> DataFrame:
    """Return holdout precision, recall and F1 for each segment model over a range of thresholds.

    When defaults are rare, few loans score above 0.5. The curve shows how many loans a lower
    threshold would flag for loan officers, and how many defaults it would capture.
    """
    experiment = Experiment.from_training_set(
        training_set(spark, source, settings), settings
    )
    holdout_df = experiment.predictions(experiment.train()).filter("split = 'test'")
    return compute_threshold_metrics(holdout_df, ["segment"], steps)


def single_model_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the three segment models with a single pooled model on the scoring month's outcomes."""
    cycle = cycle_features(open_book(spark, source), settings.calendar)
    experiment = Experiment.from_training_set(
        cycle.training, replace(settings, search=None)
    )
    outcomes_df = experiment.encoder.accept(cycle.outcomes)
    trainers = {"segmented": experiment.train, "single": experiment.train_pooled}
    bundles = run_concurrently(spark, lambda name: trainers[name](), trainers)
    scored_dfs = [
        bundle.score_modelled(outcomes_df).select(
            lit(name).alias("approach"), *OUTCOME_COLUMNS
        )
        for name, bundle in bundles.items()
    ]
    metrics_df = compute_model_metrics(
        union_by_name(scored_dfs), ["approach", "segment"]
    )
    return metrics_df.withColumnRenamed("n_rows", "n_loans")


def walk_forward_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest monthly retraining by fitting on earlier label months and testing on the next.

    Features are built once for all months. The encoder, feature pruning and models are refitted
    for each test month to prevent data leakage.
    """
    features_df = build_training_features(open_book(spark, source), settings.calendar)
    no_holdout_settings = replace(settings, test_percent=0)

    def backtest_month(month: date) -> DataFrame:
        training_df = features_df.filter(col("label_month") < month)
        bundle = Experiment.from_training_set(training_df, no_holdout_settings).train()
        return bundle.score_modelled(
            features_df.filter(col("label_month") == month)
        ).select(
            col("label_month").alias("test_month"),
            bundle.per_segment(lambda model: model.offered.total)
            .cast("long")
            .alias("n_train"),
            *OUTCOME_COLUMNS,
        )

    scored_dfs = run_concurrently(
        spark, backtest_month, settings.calendar.months[1:]
    ).values()
    metrics_df = compute_model_metrics(
        union_by_name(scored_dfs), ["test_month", "segment", "n_train"]
    )
    return metrics_df.withColumnRenamed("n_rows", "n_test")


def boosting_round_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    trees: TreeSettings = LEARNING_CURVE_TREE_SETTINGS,
) -> DataFrame:
    """Return training and holdout log loss per boosting round, for tuning each segment's tree count."""
    experiment = Experiment.from_training_set(
        training_set(spark, source, settings), settings
    )
    minority_count = least(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1))
    segment_counts = experiment.rows.groupBy("segment").agg(minority_count).collect()
    segments = [
        segment
        for segment, n_minority in segment_counts
        if n_minority >= LEARNING_CURVE_ROWS_PER_CLASS
        and experiment.fit_sets[segment].kept.rarer > 0
    ]

    def compute_loss_curve(segment: str) -> list[tuple]:
        fit_set = experiment.fit_sets[segment]
        model = fit(fit_set, trees, settings)
        holdout_df = experiment.rows.filter(f"segment = '{segment}' AND split = 'test'")
        train_loss = model.loss_by_tree(fit_set.rows)
        test_loss = model.loss_by_tree(holdout_df)
        best_index = test_loss.index(min(test_loss))
        return [
            (segment, index + 1, *losses, index == best_index)
            for index, losses in enumerate(zip(train_loss, test_loss))
        ]

    curves = run_concurrently(
        spark, compute_loss_curve, segments, settings.concurrent_fits
    )
    return create_small_dataframe(
        spark,
        [point for points in curves.values() for point in points],
        "segment string, round_no int, train_loss double, test_loss double, is_best boolean",
    )


def feature_importance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each segment model's features by their share of the total split gain."""
    segment_data = SegmentData.prepare(training_set(spark, source, settings), settings)
    models = Experiment.from_segments(segment_data, settings).train().models
    importances = [
        (name, *item)
        for name, model in models.items()
        for item in model.importances().items()
    ]
    importances_df = create_small_dataframe(
        spark, importances, "segment string, feature_no int, importance double"
    )
    features_df = segment_data.features.filter("is_kept").join(
        importances_df, ["segment", "feature_no"], "left"
    )
    ranked_df = with_row_number(
        features_df.fillna(0.0), ["segment"], [desc("importance"), "feature_no"]
    )
    return ranked_df.selectExpr(
        "segment",
        "feature_no",
        "feature",
        "importance",
        "int(place) AS importance_rank",
    )


def risk_decile_lift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual defaults and lift per risk decile for a completed scoring month."""
    cycle = cycle_features(open_book(spark, source), settings.calendar)
    bundle = Experiment.from_training_set(cycle.training, settings).train()
    scored_df = bundle.score_modelled(bundle.encoder.accept(cycle.outcomes))
    # Ranking samples its input before the full scan, so materialize to avoid scoring twice.
    return compute_decile_lift(
        materialize(scored_df.select(*OUTCOME_COLUMNS)), ["segment"]
    )


def _predict_baseline(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    df = build_training_projection(
        open_book(spark, source), settings.training_calendar, SEGMENTATION_COLUMNS
    )
    is_overdue = f"IF(overdue_tiers != '{CURRENT_TIER}', 1, 0)"
    return with_columns(df.select("*", segment_column()), prediction=is_overdue)
