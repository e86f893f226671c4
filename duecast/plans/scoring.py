"""Batch scoring jobs for next month, and the collections reports derived from the scores.

These jobs load the model bundle stored in `out_dir` and reject one that was trained on the scoring
month or later. If no bundle exists, they first train and publish one, using the best hyperparameters
from any trials stored there. Every loan with an amount due is either scored or reported by
`unscored_loans`; the `rejected` table records the categories that were not seen during training.
"""

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, desc_nulls_last, lit

from duecast.functions.expressions import create_small_dataframe, named_columns
from duecast.functions.label_calendar import KEY
from duecast.models.bundle import ModelBundle
from duecast.models.reasons import REASON_COLUMNS, with_reasons
from duecast.models.release import store_search, stored_bundle, stored_trials
from duecast.models.search import TREES_DDL, get_best_trial
from duecast.models.training import Experiment
from duecast.operators.collections import get_unscored_loans, with_amount_to_collect
from duecast.operators.encoding import Encoder
from duecast.operators.features import cycle_features, build_scoring_features
from duecast.operators.ranking import with_row_number
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import LoanBook, Source, open_book
from duecast.sources.outputs import OutputStore

SCORE_TABLE_COLUMNS = [*KEY, "segment", "probability", "prediction"]


def score_next_month(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return each loan's probability of missing next month's payment."""
    outputs = OutputStore(spark, out_dir)
    bundle, features = _load_bundle_and_features(
        open_book(spark, source), settings, outputs
    )
    scores_df = bundle.score(features).select(*SCORE_TABLE_COLUMNS)
    return outputs.replace_month("scores", scores_df, settings.scoring_month)


def tuned_model_release(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Tune hyperparameters, refit and publish the bundle, then score next month with it.

    Uses `settings.search` if set, otherwise the short search. Each returned score includes the
    training month range, the number of trials, and the best trial's hyperparameters, F1 and tree
    count. The best-trial columns are null for segments too small to tune.
    """
    outputs = OutputStore(spark, out_dir)
    cycle = cycle_features(open_book(spark, source), settings.calendar)
    experiment = Experiment.from_training_set(cycle.training, settings)
    store_search(experiment, outputs)
    refit_experiment = replace(experiment, settings=replace(settings, search=None))
    refit_experiment.train(stored_trials(outputs, settings)).publish(
        spark, outputs.path("models")
    )

    bundle = stored_bundle(outputs, settings)
    scores_df = bundle.score(
        _filter_encodable_rows(cycle.scoring, bundle, settings, outputs)
    )
    stored_scores_df = outputs.replace_month(
        "scores", scores_df.select(*SCORE_TABLE_COLUMNS), settings.scoring_month
    )
    tuning_rows = [
        (
            segment,
            len(trials),
            *astuple(model.trees),
            get_best_trial(trials).mean_f1,
            model.n_trees,
        )
        for segment, model in bundle.models.items()
        if (trials := bundle.trials.get(segment))
    ]
    schema = f"segment string, n_trials int, {TREES_DDL}, mean_f1 double, n_trees int"
    tuning_df = create_small_dataframe(spark, tuning_rows, schema)
    month_columns = {
        "trained_from": lit(min(bundle.months)),
        "trained_to": lit(max(bundle.months)),
    }
    enriched_df = stored_scores_df.withColumns(month_columns).join(
        broadcast(tuning_df), "segment", "left"
    )
    columns = [*SCORE_TABLE_COLUMNS, *month_columns, *tuning_df.columns[1:]]
    return enriched_df.select(*columns).fillna({"n_trials": 0})


def score_reasons(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute feature contributions to each loan's score and report the three that raise it most."""
    book = open_book(spark, source)
    outputs = OutputStore(spark, out_dir)
    bundle, features = _load_bundle_and_features(book, settings, outputs)
    reasons_df = with_reasons(bundle.score_modelled(features), bundle)
    return reasons_df.select(*KEY, "segment", "probability", *REASON_COLUMNS)


def unscored_loans(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the loans that have an amount due next month but no score.

    Each row includes the exclusion reason, the loan officer and the amount to collect. Many of these
    loans have never paid off an installment, making them the highest priority for a visit. This job
    does not train a model: if there is no stored bundle, it fits only the encoder.
    """
    book = open_book(spark, source)
    outputs = OutputStore(spark, out_dir)
    if outputs.has("models"):
        encoder = stored_bundle(outputs, settings).encoder
        cycle = cycle_features(book, settings.scoring_calendar)
    else:
        cycle = cycle_features(book, settings.calendar)
        encoder = Encoder.fit(cycle.training, settings.drop_columns)
    unscored_df = get_unscored_loans(
        cycle.left_out(), encoder.unseen(cycle.scoring), book, settings
    )
    return outputs.replace_month("unscored", unscored_df, settings.scoring_month)


def officer_worklists(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return each officer's loans and amounts due next month, highest risk first.

    A worklist mixes segments whose models used different class balancing, so `probability` is
    calibrated to each segment's actual default rate. Loans without an officer share one worklist.
    """
    book = open_book(spark, source)
    outputs = OutputStore(spark, out_dir)
    bundle, features = _load_bundle_and_features(book, settings, outputs)
    columns = [
        "officer_id",
        "segment",
        "amount_to_collect",
        "days_till_next_inst",
        "probability",
    ]
    loans_df = (
        with_amount_to_collect(
            bundle.at_natural_rate(bundle.score(features)), book, settings
        )
        .join(book.loans.select("loanid", "officer_id"), "loanid")
        .select(*KEY, *columns)
    )
    priority_order = [
        desc_nulls_last("probability"),
        desc("amount_to_collect"),
        "loanid",
    ]
    worklists_df = (
        with_row_number(loans_df, ["officer_id"], priority_order)
        .selectExpr(*KEY, *columns, "place AS visit_rank")
        .orderBy("label_month", "officer_id", "visit_rank")
    )
    return outputs.replace_month(
        "worklists", worklists_df, settings.scoring_month
    ).drop("label_month")


def expected_missed_collections(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate next month's expected defaults and missed amounts by governorate and segment."""
    book = open_book(spark, source)
    bundle, features = _load_bundle_and_features(
        book, settings, OutputStore(spark, out_dir)
    )
    scores_df = bundle.at_natural_rate(bundle.score_modelled(features))
    return (
        with_amount_to_collect(scores_df, book, settings)
        .groupBy("governorate", "segment")
        .agg(
            *named_columns(
                n_loans="count(*)",
                amount_to_collect="sum(amount_to_collect)",
                expected_defaults="sum(probability)",
                expected_missed="sum(probability * amount_to_collect)",
            )
        )
    )


def _load_bundle_and_features(
    book: LoanBook, settings: Settings, outputs: OutputStore
) -> tuple[ModelBundle, DataFrame]:
    """Return the stored bundle, training one if needed, and the scoring month's encodable rows."""
    if outputs.has("models"):
        bundle = stored_bundle(outputs, settings)
        features = build_scoring_features(book, settings.scoring_calendar)
    else:
        trials = stored_trials(outputs, settings)
        cycle = cycle_features(book, settings.calendar)
        trained_bundle = Experiment.from_training_set(cycle.training, settings).train(
            trials
        )
        trained_bundle.publish(outputs.spark, outputs.path("models"))
        bundle = stored_bundle(outputs, settings)
        features = cycle.scoring
    return bundle, _filter_encodable_rows(features, bundle, settings, outputs)


def _filter_encodable_rows(
    features: DataFrame, bundle: ModelBundle, settings: Settings, outputs: OutputStore
) -> DataFrame:
    outputs.replace_month(
        "rejected", bundle.encoder.unseen(features), settings.scoring_month
    )
    return bundle.encoder.accept(features)
