"""Train the segment models: train/test split, undersampling, hyperparameter tuning and fitting."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duecast.concurrency import run_concurrently
from duecast.functions.expressions import with_columns, named_columns
from duecast.functions.label_calendar import KEY
from duecast.models.boosting import ClassCounts, DefaultModel, FitSet, fit
from duecast.models.bundle import ModelBundle
from duecast.models.datasets import SegmentData
from duecast.models.search import Trial, get_best_trial, cross_validate
from duecast.operators.encoding import Encoder
from duecast.operators.labels import LABEL
from duecast.operators.metrics import compute_class_metrics, confusion_matrix
from duecast.operators.sampling import (
    with_random_order,
    with_undersampling_flag,
    with_holdout_split,
)
from duecast.operators.segments import validate_segment
from duecast.settings import Settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """Segment data that has been split and balanced, ready for training and evaluation.

    Attributes:
        rows: All encoded rows, with `split` and `is_kept`.
        fit_sets: Training data for each non-empty segment. `sample_size` limits only these.
    """

    encoder: Encoder
    rows: DataFrame
    fit_sets: Mapping[str, FitSet]
    settings: Settings

    @classmethod
    def from_training_set(
        cls, training_df: DataFrame, settings: Settings
    ) -> "Experiment":
        return cls.from_segments(SegmentData.prepare(training_df, settings), settings)

    @classmethod
    def from_segments(cls, data: SegmentData, settings: Settings) -> "Experiment":
        """Split and undersample once, materializing the result so every fit uses the same rows."""
        split_df = with_holdout_split(
            with_random_order(data.rows, settings.split_seed), settings.test_percent
        )
        df = with_undersampling_flag(split_df)
        fit_sets = {
            counts.segment: FitSet(
                rows=df.filter((col("segment") == counts.segment) & col("is_kept")),
                inputs=data.kept[counts.segment],
                offered=ClassCounts(counts.payers_before, counts.defaults_before),
                kept=ClassCounts(counts.payers_after, counts.defaults_after),
            ).at_most(settings.sample_size)
            for counts in sorted(class_balance(df).collect())
        }
        return cls(data.encoder, df, fit_sets, settings)

    def only(self, segments: Iterable[str]) -> "Experiment":
        """Return a copy of the experiment filtered to the given segments."""
        names = [validate_segment(segment) for segment in segments]
        fit_sets = {
            name: fit_set for name, fit_set in self.fit_sets.items() if name in names
        }
        return replace(
            self, rows=self.rows.filter(col("segment").isin(names)), fit_sets=fit_sets
        )

    def train(self, trials: Mapping[str, Sequence[Trial]] | None = None) -> ModelBundle:
        """Fit one model per segment.

        Hyperparameters come from, in order of precedence: a new search if one is configured, the
        segment's best trial in `trials`, or `settings.trees`.
        """
        spark, settings, trials = (
            self.rows.sparkSession,
            self.settings,
            dict(trials or {}),
        )
        if settings.search is not None:
            trials |= cross_validate(spark, self.fit_sets, settings.search, settings)
        best_params = {
            segment: get_best_trial(results).trees
            for segment, results in trials.items()
        }

        def fit_segment(segment: str) -> DefaultModel:
            fit_set = self.fit_sets[segment]
            params = best_params.get(segment, settings.trees)
            log.info(
                "%s: %s balanced to %s, %s",
                segment,
                fit_set.offered,
                fit_set.kept,
                params,
            )
            return fit(fit_set, params, settings)

        models = run_concurrently(
            spark, fit_segment, self.fit_sets, settings.concurrent_fits
        )
        return ModelBundle(
            self.encoder, models, settings.training_calendar.months, trials
        )

    def train_pooled(self) -> ModelBundle:
        """Fit a single model on all training rows and features, and use it for every segment."""
        segment_counts = [fit_set.offered for fit_set in self.fit_sets.values()]
        totals = ClassCounts(
            sum(c.payers for c in segment_counts),
            sum(c.defaults for c in segment_counts),
        )
        train_df = self.rows.filter("split = 'train'")
        sample_size = self.settings.sample_size
        if sample_size is not None:
            pooled_df = train_df.select(
                *KEY, lit("pooled").alias("segment"), LABEL, "inputs", "marks"
            )
            train_df = with_random_order(pooled_df, self.settings.split_seed)
        fit_set = FitSet(train_df, self.encoder.without(), totals, totals).at_most(
            sample_size
        )
        models = dict.fromkeys(
            self.fit_sets, fit(fit_set, self.settings.trees, self.settings)
        )
        return ModelBundle(self.encoder, models, self.settings.training_calendar.months)

    def predictions(self, bundle: ModelBundle) -> DataFrame:
        """Score every row in both the train and test splits."""
        columns = [*KEY, "segment", LABEL, "split", "probability", "prediction"]
        return bundle.score_encoded(self.rows).select(*columns)


def class_balance(df: DataFrame) -> DataFrame:
    """Count each segment's training rows per class, before and after undersampling."""
    return df.groupBy("segment").agg(
        *named_columns(
            payers_before=f"count_if(split = 'train' AND {LABEL} = 0)",
            defaults_before=f"count_if(split = 'train' AND {LABEL} = 1)",
            payers_after=f"count_if(is_kept AND {LABEL} = 0)",
            defaults_after=f"count_if(is_kept AND {LABEL} = 1)",
        )
    )


def holdout_scores(predictions_df: DataFrame) -> DataFrame:
    """Compute per-class metrics for each segment on the test split."""
    return compute_class_metrics(predictions_df.filter("split = 'test'"), ["segment"])


def holdout_counts(predictions_df: DataFrame) -> DataFrame:
    """Compute each segment's confusion matrix on the test split, with its row count `n_test`."""
    counts_df = confusion_matrix(predictions_df.filter("split = 'test'"), ["segment"])
    return with_columns(counts_df, n_test="sum(n_rows) OVER (PARTITION BY segment)")
