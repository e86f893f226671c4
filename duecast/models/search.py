"""Tune each segment's tree hyperparameters by cross-validated F1 on the defaulted loans class."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from duecast.concurrency import run_concurrently
from duecast.functions.expressions import create_small_dataframe
from duecast.models.boosting import FitSet, fit
from duecast.operators.metrics import compute_class_metrics, with_prediction
from duecast.settings import Search, Settings, TreeSettings

TREES_DDL = """n_estimators int, min_child_weight int, gamma double, subsample double,
    colsample_bytree double, max_depth int"""
TRIALS_DDL = (
    f"segment string, trial_no int, {TREES_DDL}, mean_f1 double, is_best boolean"
)


@dataclass(frozen=True)
class Trial:
    number: int
    trees: TreeSettings
    mean_f1: float


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.mean_f1, -trial.number))


def build_trials_table(
    spark: SparkSession, results: Mapping[str, Sequence[Trial]]
) -> DataFrame:
    """Build a DataFrame with one row per segment and trial, using the `TRIALS_DDL` schema."""
    rows = [
        (
            segment,
            trial.number,
            *astuple(trial.trees),
            trial.mean_f1,
            trial is get_best_trial(trials),
        )
        for segment, trials in results.items()
        for trial in trials
    ]
    return create_small_dataframe(spark, rows, TRIALS_DDL)


def read_trials(trials_df: DataFrame) -> dict[str, list[Trial]]:
    """Collect the output of `build_trials_table` back into trials by segment."""
    results: dict[str, list[Trial]] = {}
    for segment, trial_no, *tree_params, mean_f1, _ in sorted(trials_df.collect()):
        results.setdefault(segment, []).append(
            Trial(trial_no, TreeSettings(*tree_params), mean_f1)
        )
    return results


def cross_validate(
    spark: SparkSession,
    fit_sets: Mapping[str, FitSet],
    search: Search,
    settings: Settings,
) -> dict[str, list[Trial]]:
    """Evaluate every candidate on the same stratified folds of each segment.

    Segments with too few rows to have both classes in every fold are skipped. All fits are
    independent, so they share one queue across segments, candidates and folds.

    Spark computes split statistics for every feature at every tree level, even constant ones.
    Dropping those produces the same trees faster, unless the candidate subsamples features.
    """
    candidates = search.candidates()
    segments = [
        name for name, fit_set in fit_sets.items() if fit_set.kept.rarer >= search.folds
    ]
    pruned_sets = {}
    if any(params.colsample_bytree == 1 for params in candidates):
        pruned_sets = run_concurrently(
            spark, lambda name: fit_sets[name].varying(), segments
        )

    def compute_fold_f1(task: tuple[str, TreeSettings, int]) -> float:
        segment, params, fold = task
        fit_set = (
            pruned_sets[segment] if params.colsample_bytree == 1 else fit_sets[segment]
        )
        train_set, validation_df = fit_set.split_fold(fold, search.folds)
        predictions_df = with_prediction(
            fit(train_set, params, settings).score(validation_df)
        )
        return (
            compute_class_metrics(predictions_df, [])
            .filter("class_label = 1")
            .first()
            .f1_score
        )

    tasks = product(segments, candidates, range(search.folds))
    f1_scores = run_concurrently(
        spark, compute_fold_f1, tasks, settings.concurrent_fits
    )
    return {
        segment: [
            Trial(
                trial_no,
                params,
                fmean(f1_scores[segment, params, fold] for fold in range(search.folds)),
            )
            for trial_no, params in enumerate(candidates, start=1)
        ]
        for segment in segments
    }
