"""End-to-end tests for the model training, evaluation and scoring jobs."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from duecast.catalog import JOBS
from duecast.concurrency import run_concurrently
from duecast.models.bundle import LookAheadError, ModelBundle
from duecast.operators.segments import PROVISIONS_SEGMENT, SEGMENTS
from duecast.plans import scoring, training
from duecast.settings import Search, Settings, TreeSettings
from duecast.sources.outputs import OutputStore
from tests.books import JANUARY, MARCH, generate_edge_case_tables, write_extended_book
from tests.support import run_reference_query

SMALL_MODEL_SETTINGS = Settings(trees=TreeSettings(n_estimators=8))
TINY_SEARCH = Search({"n_estimators": (2,), "max_depth": (1, 2)}, folds=2)
CURVE_LENGTH = 6


@pytest.fixture(scope="module")
def book(medium_book, tmp_path_factory):
    """Write regular loans plus a few edge cases, some with categories unseen in training."""
    return write_extended_book(
        tmp_path_factory.mktemp("book"), medium_book, generate_edge_case_tables(5, 40)
    )


@pytest.fixture(scope="module")
def out_dirs(tmp_path_factory):
    job_names = [
        "tune_segment_models",
        "train_segment_models",
        "holdout_report",
        "score_next_month",
    ]
    job_names += ["tuned_model_release", "holdout_confusion_matrix"]
    return {job: str(tmp_path_factory.mktemp(job)) for job in job_names}


@pytest.fixture(scope="module")
def results(spark, book, out_dirs):
    """Return each job's result as a pandas DataFrame. Jobs are independent and run concurrently."""
    options = {
        "tune_segment_models": {
            "settings": replace(SMALL_MODEL_SETTINGS, search=TINY_SEARCH)
        },
        "train_segment_models": {
            "settings": replace(SMALL_MODEL_SETTINGS, search=TINY_SEARCH)
        },
        "tuned_model_release": {
            "settings": replace(SMALL_MODEL_SETTINGS, search=TINY_SEARCH)
        },
        "holdout_confusion_matrix": {},
        "walk_forward_backtest": {},
        "single_model_comparison": {},
        "boosting_round_curve": {
            "trees": TreeSettings(CURVE_LENGTH, min_child_weight=1)
        },
        "holdout_report": {},
        "threshold_curve": {},
        "feature_importance": {},
        "risk_decile_lift": {},
        "score_next_month": {},
    }
    for job, out_dir in out_dirs.items():
        options[job]["out_dir"] = out_dir

    def run_job(job):
        return JOBS[job](
            spark, book, **{"settings": SMALL_MODEL_SETTINGS} | options[job]
        ).toPandas()

    return run_concurrently(spark, run_job, options, limit=4)


@pytest.fixture(scope="module")
def segments(book):
    return run_reference_query(book, "segment_rows").to_pandas()


@pytest.fixture(scope="module")
def april_outcomes(book, results):
    """Return the scored loans that have an April label."""
    labels = run_reference_query(book, "default_labels").to_pandas()
    return results["score_next_month"].merge(labels, on=["label_month", "loanid"])


def test_threshold_curve_matches_holdout_report_at_default_threshold(results):
    default_metrics = (
        results["threshold_curve"].query("threshold == 0.5").set_index("segment")
    )
    for row in results["holdout_report"].query("class_label == 1").itertuples():
        assert default_metrics.n_flagged[row.segment] == row.n_predicted
        assert default_metrics.f1_score[row.segment] == pytest.approx(row.f1_score)


def test_train_loss_decreases_and_best_round_has_lowest_test_loss(results):
    curves = results["boosting_round_curve"].sort_values("round_no")
    assert set(curves.segment) == set(SEGMENTS)
    for _, curve in curves.groupby("segment"):
        assert list(curve.round_no) == list(range(1, CURVE_LENGTH + 1))
        assert 0 < curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
        assert list(curve[curve.is_best].test_loss) == [curve.test_loss.min()]


def test_segmented_and_single_models_are_evaluated_on_scored_loans(
    results, april_outcomes
):
    comparison = results["single_model_comparison"]
    assert Counter(comparison.approach) == {"segmented": 3, "single": 3}
    for row in comparison.itertuples():
        outcomes = april_outcomes[april_outcomes.segment == row.segment]
        assert (row.n_loans, row.n_defaults) == (
            len(outcomes),
            outcomes.pay_status.sum(),
        )
        assert row.auc >= 0.7 or row.segment != PROVISIONS_SEGMENT
        if row.approach == "segmented":
            mean_rank = outcomes.probability.rank()[outcomes.pay_status == 1].mean()
            auc = (mean_rank - (row.n_defaults + 1) / 2) / (
                row.n_loans - row.n_defaults
            )
            assert row.auc == pytest.approx(auc)


def test_top_five_deciles_capture_most_defaults(results, april_outcomes):
    lift = results["risk_decile_lift"].set_index(["segment", "decile"])
    assert lift.n_loans.sum() == len(april_outcomes)
    assert lift.n_defaults.sum() == april_outcomes.pay_status.sum()
    assert lift.captured_share[PROVISIONS_SEGMENT, 5] >= 0.6


def test_worklists_rank_loans_per_officer_using_saved_models(
    spark, book, results, out_dirs
):
    out_dir = out_dirs["score_next_month"]
    worklists = scoring.officer_worklists(spark, book, out_dir=out_dir).toPandas()
    scores = results["score_next_month"]
    models = ModelBundle.load(spark, f"{out_dir}/models").models
    odds = scores.probability / (1 - scores.probability)
    odds *= scores.segment.map(lambda segment: models[segment].odds_correction)
    expected = (
        scores.assign(chance=odds / (1 + odds))
        .drop(columns="probability")
        .merge(pd.read_parquet(f"{book}/loans.parquet"))
        .merge(run_reference_query(book, "amounts_to_collect").to_pandas(), how="left")
        .fillna({"owed": 0, "officer_id": -1})
        .sort_values(["chance", "owed", "loanid"], ascending=[False, False, True])
    )
    expected["place"] = expected.groupby("officer_id").cumcount() + 1
    merged = worklists.fillna({"officer_id": -1}).merge(expected)
    assert len(merged) == len(worklists) == len(expected)
    assert (merged.officer_id == -1).any()
    assert list(merged.probability) == pytest.approx(list(merged.chance))
    assert list(merged.visit_rank) == list(merged.place)
    assert list(merged.amount_to_collect) == list(merged.owed)

    files = sorted(Path(out_dir).glob("worklists/*/*/part-*.parquet"))
    written = pd.concat(map(pd.read_parquet, files)).fillna({"officer_id": -1})
    assert written.set_index(["officer_id", "visit_rank"]).index.is_monotonic_increasing


def test_forecast_approximates_actual_defaults(
    spark, book, results, april_outcomes, out_dirs
):
    out_dir = out_dirs["score_next_month"]
    forecast = scoring.expected_missed_collections(
        spark, book, out_dir=out_dir
    ).toPandas()
    amounts = results["score_next_month"].merge(
        run_reference_query(book, "amounts_to_collect").to_pandas()
    )
    assert forecast.n_loans.sum() == len(results["score_next_month"])
    assert forecast.amount_to_collect.sum() == pytest.approx(amounts.owed.sum())
    assert (forecast.expected_missed <= forecast.amount_to_collect).all()
    assert (
        1 / 1.5
        <= forecast.expected_defaults.sum() / april_outcomes.pay_status.sum()
        <= 1.5
    )


def test_confusion_matrix_totals_match_holdout_report(spark, results, out_dirs):
    counts = results["holdout_confusion_matrix"].set_index(
        ["segment", "actual", "predicted"]
    )
    assert len(counts) == 4 * len(SEGMENTS)
    for row in results["holdout_report"].itertuples():
        matrix = counts.n_rows[row.segment].unstack()
        label = row.class_label
        assert set(counts.n_test[row.segment]) == {row.n_test}
        actual = matrix.loc[label].sum(), matrix[label].sum(), matrix.loc[label, label]
        assert actual == (row.support, row.n_predicted, row.n_correct)
    assert OutputStore(spark, out_dirs["holdout_confusion_matrix"]).has("models")


def test_release_reports_best_trial_of_models_used_for_scoring(
    spark, book, results, out_dirs
):
    release = results["tuned_model_release"]
    trials = results["tune_segment_models"]
    assert sorted(release.loanid) == sorted(results["score_next_month"].loanid)
    best_trials = trials[trials.is_best].drop(columns=["trial_no", "is_best"])
    expected = best_trials.assign(
        n_trials=2, n_trees=2, trained_from=JANUARY, trained_to=MARCH
    )
    assert len(release.merge(expected)) == len(release)
    rescored_df = scoring.score_next_month(
        spark, book, out_dir=out_dirs["tuned_model_release"]
    )
    assert len(release.merge(rescored_df.toPandas())) == len(release)


def test_scoring_trains_with_saved_trials_and_rejects_look_ahead(
    spark, book, out_dirs, results, tmp_path
):
    shutil.copytree(f"{out_dirs['tune_segment_models']}/trials", tmp_path / "trials")
    prior_month_settings = Settings(as_of=date(2021, 3, 5))
    with pytest.raises(LookAheadError, match="tuning up to 2021-03-01"):
        scoring.score_next_month(spark, book, prior_month_settings, tmp_path)
    scoring.score_next_month(spark, book, out_dir=tmp_path)
    assert {
        m.n_trees for m in ModelBundle.load(spark, tmp_path / "models").models.values()
    } == {2}
    with pytest.raises(LookAheadError, match="trained up to 2021-03-01"):
        scoring.score_next_month(spark, book, prior_month_settings, tmp_path)


def test_union_of_scored_and_unscored_loans_equals_population(
    spark, book, results, out_dirs
):
    out_dir = out_dirs["score_next_month"]
    unscored = scoring.unscored_loans(spark, book, out_dir=out_dir).toPandas()
    population = run_reference_query(book, "scoring_population")["loanid"].to_pylist()
    assert sorted([*results["score_next_month"].loanid, *unscored.loanid]) == sorted(
        population
    )
    rejected = OutputStore(spark, out_dir).table("rejected").read().toPandas()
    assert set(unscored[unscored.reason == "unseen_category"].loanid) == set(
        rejected.loanid
    )


def test_feature_contributions_reproduce_saved_model_scores(
    spark, book, results, out_dirs
):
    reasons = scoring.score_reasons(
        spark, book, out_dir=out_dirs["score_next_month"]
    ).toPandas()
    assert len(reasons.merge(results["score_next_month"])) == len(
        results["score_next_month"]
    )
    importances = results["feature_importance"].sort_values("feature_no")
    for segment, group in reasons.groupby("segment"):
        segment_importances = importances[importances.segment == segment]
        contributions, (base_prob,) = np.stack(group.contributions), set(
            group.base_probability
        )
        odds = base_prob / (1 - base_prob) * np.exp(contributions.sum(axis=1))
        assert list(odds / (1 + odds)) == pytest.approx(
            list(group.probability), abs=1e-9
        )
        assert list(contributions.any(axis=0)) == list(
            segment_importances.importance > 0
        )
        for row, top_reasons in zip(contributions, group.top_reasons):
            positive_indices = sorted(np.flatnonzero(row > 0), key=lambda i: -row[i])
            assert list(top_reasons) == list(
                segment_importances.feature.iloc[positive_indices[:3]]
            )
