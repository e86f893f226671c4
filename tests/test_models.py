"""Tests for training, tuning, persisting and applying the segment models."""

import math
import random
import re
from dataclasses import replace

import pytest

from duecast.functions.expressions import create_small_dataframe
from duecast.models.boosting import ClassCounts, DefaultModel, fit
from duecast.models.datasets import SegmentData
from duecast.models.search import Trial, get_best_trial
from duecast.models.training import Experiment
from duecast.operators.encoding import Encoder, FeatureSelection
from duecast.operators.metrics import compute_model_metrics
from duecast.operators.segments import SEGMENTS
from duecast.settings import (
    DEFAULT_SETTINGS,
    FULL_GRID,
    FULL_SEARCH,
    Search,
    TreeSettings,
)
from duecast.sources.scratch import materialize
from tests.books import JANUARY
from tests.support import run_reference_query

STUMP_SETTINGS = TreeSettings(n_estimators=3, max_depth=1)
STUMP_TRIALS = [Trial(1, STUMP_SETTINGS, 0.5)]


@pytest.fixture(scope="module")
def training(spark, medium_book):
    return materialize(
        spark.createDataFrame(run_reference_query(medium_book, "training_set"))
    )


@pytest.fixture(scope="module")
def segment_data(training):
    return SegmentData.prepare(training, DEFAULT_SETTINGS)


@pytest.fixture(scope="module")
def experiment(segment_data):
    return Experiment.from_segments(segment_data, DEFAULT_SETTINGS)


@pytest.fixture(scope="module")
def bundle(experiment):
    return experiment.train()


def make_constant_model(original_counts, sampled_counts):
    return DefaultModel(
        FeatureSelection(0, 0),
        ClassCounts(*original_counts),
        ClassCounts(*sampled_counts),
        STUMP_SETTINGS,
        None,
    )


def test_model_learns_synthetic_signal_and_assigns_it_high_importance(spark):
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        signal = rng.random()
        noise = rng.choice([None, math.inf, rng.random()])
        label = int(rng.random() < (0.9 if signal > 0.8 else 0.02))
        rows.append((JANUARY, str(i), SEGMENTS[i % 3], label, noise, signal))
    schema = """label_month date, loanid string, segment string, pay_status int,
                noise double, signal double"""
    features_df = create_small_dataframe(spark, rows, schema)
    encoder = Encoder.of(features_df, ["noise", "signal"], [])
    selections = dict.fromkeys(SEGMENTS, encoder.without())
    encoded_df = encoder.encode(features_df)
    synthetic_experiment = Experiment.from_segments(
        SegmentData(encoder, encoded_df, selections), DEFAULT_SETTINGS
    )

    trained_bundle = synthetic_experiment.train(dict.fromkeys(SEGMENTS, STUMP_TRIALS))
    holdout_df = synthetic_experiment.predictions(trained_bundle).filter(
        "split = 'test'"
    )
    for row in compute_model_metrics(holdout_df, ["segment"]).collect():
        assert row.auc > 0.9 and row.f1_score > 0.8
        assert trained_bundle.models[row.segment].importances()[2] > 0.9


def test_full_search_samples_distinct_candidates_from_grid():
    candidates = FULL_SEARCH.candidates()
    assert len(set(candidates)) == 40
    for name, values in FULL_GRID.items():
        assert {getattr(candidate, name) for candidate in candidates} <= set(values)
    assert Search(budget=5).candidates() == candidates[:5]
    assert Search(seed=1).candidates() != candidates
    assert len(Search(budget=10_000).candidates()) == 3600


def test_get_best_trial_returns_earliest_on_tie():
    trials = [
        Trial(1, STUMP_SETTINGS, 0.2),
        Trial(2, STUMP_SETTINGS, 0.6),
        Trial(3, STUMP_SETTINGS, 0.6),
    ]
    assert get_best_trial(trials).number == 2
