"""Tuning, training and publishing the segment models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from duecast.functions.expressions import named_columns, union_by_name
from duecast.models.bundle import ModelBundle
from duecast.models.release import store_holdout_reports, store_search, stored_trials
from duecast.models.training import Experiment, class_balance
from duecast.operators.encoding import collect_feature_names
from duecast.operators.segments import SEGMENTS, with_segments
from duecast.plans.features import training_set
from duecast.settings import DEFAULT_SETTINGS, QUICK_SEARCH, Settings
from duecast.sources.book import Source
from duecast.sources.outputs import OutputStore

# Maximum absolute difference in predicted probability between a fitted model and its reloaded copy.
RELOAD_TOLERANCE = 1e-9


def tune_segment_models(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune each segment's tree hyperparameters by cross-validated F1, then write and return the trials.

    The budget and seed come from `settings.search`, defaulting to the short search.
    Later jobs that train models in the same `out_dir` reuse the best hyperparameters.
    """
    experiment = Experiment.from_training_set(
        training_set(spark, source, settings), settings
    )
    return store_search(experiment, OutputStore(spark, out_dir))


def train_segment_models(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Train a loan default model for each of `segments` and return predictions for all their rows.

    Hyperparameters come from `settings.search`, falling back to the trials in `out_dir` and then to
    the quick search. Class counts and the holdout report are written alongside the predictions.
    """
    outputs = OutputStore(spark, out_dir)
    trials = stored_trials(outputs, settings)
    if settings.search is None and not trials:
        settings = replace(settings, search=QUICK_SEARCH)
    training_df = training_set(spark, source, settings)
    experiment = Experiment.from_training_set(training_df, settings).only(segments)
    predictions_df = outputs.replace(
        "predictions", experiment.predictions(experiment.train(trials))
    )
    outputs.replace("class_balance", class_balance(experiment.rows))
    store_holdout_reports(predictions_df, outputs)
    return predictions_df


def model_bundle_publish(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the encoder and models, then check that the reloaded bundle gives the same output on every row."""
    outputs = OutputStore(spark, out_dir)
    training_df = training_set(spark, source, settings)
    trials = stored_trials(outputs, settings)
    fitted_bundle = Experiment.from_training_set(training_df, settings).train(trials)
    fitted_bundle.publish(spark, outputs.path("models"))
    loaded_bundle = ModelBundle.load(spark, outputs.path("models"))

    def with_bundle_output(
        df: DataFrame, bundle: ModelBundle, output_col: str
    ) -> DataFrame:
        output_struct = struct("segment", "probability", "marks").alias(output_col)
        return bundle.score_encoded(bundle.encoder.encode(df)).select(
            *df.columns, output_struct
        )

    scores_match_sql = (
        f"abs(fitted.probability - loaded.probability) <= {RELOAD_TOLERANCE}"
    )
    checks_df = (
        with_segments(training_df)
        .transform(with_bundle_output, fitted_bundle, "fitted")
        .transform(with_bundle_output, loaded_bundle, "loaded")
        .selectExpr(f"""stack(2, 'encoder', fitted.marks = loaded.marks,
                         fitted.segment, {scores_match_sql}) AS (artifact, is_same)""")
        .groupBy("artifact")
        .agg(
            *named_columns(
                n_checked="count(*)", n_changed="count(*) - count_if(is_same)"
            )
        )
    )
    feature_filters = {"encoder": col("kind") == "indicator"}
    feature_filters |= {
        name: model.inputs.has(col("feature_no"))
        for name, model in loaded_bundle.models.items()
    }
    artifacts_df = union_by_name(
        loaded_bundle.encoder.inputs.agg(
            lit(name), collect_feature_names(condition)
        ).toDF("artifact", "features")
        for name, condition in feature_filters.items()
    )
    return artifacts_df.join(checks_df, "artifact", "left").fillna(0)
