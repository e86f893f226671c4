"""Monthly pipeline from raw tables to published models and next month's scores."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import (
    create_small_dataframe,
    named_columns,
    union_by_name,
)
from duecast.models.bundle import ModelBundle
from duecast.models.datasets import SegmentData
from duecast.models.release import store_holdout_reports, stored_bundle, stored_trials
from duecast.models.training import Experiment
from duecast.operators.collections import get_unscored_loans
from duecast.operators.features import CycleFeatures, cycle_features
from duecast.plans.scoring import SCORE_TABLE_COLUMNS
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.book import LoanBook, Source, open_book
from duecast.sources.outputs import OutputStore
from duecast.sources.published import VersionedStore

log = logging.getLogger(__name__)


def monthly_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run or resume the pipeline for `settings.as_of` and return row counts per stage.

    Outputs are written to a subdirectory of `out_dir` named after the scoring month, e.g. `2021-04`.
    Hyperparameters come from the trials in that subdirectory, falling back to those in `out_dir`.
    The holdout reports and the `unscored` table are also written, but are not counted.
    """
    book = open_book(spark, source)
    book.check_schemas()
    pipeline = MonthlyPipeline(book, settings, OutputStore(spark, out_dir))
    pipeline.run()
    return pipeline.row_counts()


class MonthlyPipeline:
    """Resumable pipeline for one monthly cycle.

    Each stage reads the outputs of earlier stages and, as its last step, publishes the output it is
    named after. Publishing is atomic, so that output also serves as the stage's completion
    marker.
    """

    def __init__(self, book: LoanBook, settings: Settings, all_cycles: OutputStore):
        self.book = book
        self.settings = settings
        self.all_cycles = all_cycles
        self.spark = all_cycles.spark
        self.outputs = OutputStore(
            self.spark, all_cycles.path(f"{settings.scoring_month:%Y-%m}")
        )
        self.stages: dict[str, Callable[[], None]] = {
            "training_set": self._store_training_set,
            "scoring_features": self._store_scoring_features,
            "segment_datasets": self._store_segments,
            "models": self._train_and_publish,
            "rejected": self._store_rejected,
            "unscored": self._store_unscored,
            "scores": self._store_scores,
        }

    def run(self) -> None:
        self._check_settings()
        for name, stage in self.stages.items():
            if self.outputs.has(name):
                log.info("%s: finished earlier, skipped", name)
            else:
                stage()
                log.info("%s: finished", name)

    def row_counts(self) -> DataFrame:
        """Return `n_rows` per `stage`, counted from the stored outputs."""
        stage_outputs = {
            "training_set": self._read("training_set"),
            "segment_datasets": self._segments.rows,
            "models": create_small_dataframe(
                self.spark, zip(self._bundle.models), "segment string"
            ),
            "scoring_features": self._read("scoring_features"),
            "rejected": self._read("rejected").select("loanid").distinct(),
            "scores": self._read("scores"),
        }
        count_dfs = [
            df.agg(*named_columns(stage=f"'{name}'", n_rows="count(*)"))
            for name, df in stage_outputs.items()
        ]
        return union_by_name(count_dfs)

    def _check_settings(self) -> None:
        """Save the settings on the first run, and raise if a resumed run uses different ones."""
        settings_store = VersionedStore(self.spark, self.outputs.path("settings"))
        current_settings = {
            name: json.dumps(value, default=str)
            for name, value in asdict(self.settings).items()
            if name not in ("as_of", "concurrent_fits")
        }
        if not settings_store.exists():
            settings_store.publish(
                lambda _: {"folders": [], "settings": current_settings}
            )
        saved_settings = settings_store.manifest()["settings"]
        changed_keys = [
            name
            for name, value in current_settings.items()
            if saved_settings.get(name) != value
        ]
        if changed_keys:
            raise ValueError(
                f"{self.outputs.root} was begun with another {', '.join(changed_keys)}"
            )

    def _store_training_set(self) -> None:
        self.outputs.replace(
            "training_set", self._features.training, by_month="label_month"
        )

    def _store_scoring_features(self) -> None:
        self.outputs.replace(
            "left_out", self._features.left_out(), by_month="label_month"
        )
        self.outputs.replace(
            "scoring_features", self._features.scoring, by_month="label_month"
        )

    def _store_segments(self) -> None:
        segment_data = SegmentData.prepare(self._read("training_set"), self.settings)
        segment_data.publish(self.outputs.path("segment_datasets"))

    def _train_and_publish(self) -> None:
        experiment = Experiment.from_segments(self._segments, self.settings)
        trials_store = self.outputs if self.outputs.has("trials") else self.all_cycles
        bundle = experiment.train(stored_trials(trials_store, self.settings))
        store_holdout_reports(experiment.predictions(bundle), self.outputs)
        bundle.publish(self.spark, self.outputs.path("models"))

    def _store_rejected(self) -> None:
        rejected_df = self._bundle.encoder.unseen(self._read("scoring_features"))
        self.outputs.replace("rejected", rejected_df, by_month="label_month")

    def _store_unscored(self) -> None:
        unscored_df = get_unscored_loans(
            self._read("left_out"), self._read("rejected"), self.book, self.settings
        )
        self.outputs.replace("unscored", unscored_df, by_month="label_month")

    def _store_scores(self) -> None:
        scores_df = self._bundle.score(
            self._bundle.encoder.accept(self._read("scoring_features"))
        )
        self.outputs.replace(
            "scores", scores_df.select(*SCORE_TABLE_COLUMNS), by_month="label_month"
        )

    @cached_property
    def _features(self) -> CycleFeatures:
        return cycle_features(self.book, self.settings.calendar)

    @cached_property
    def _segments(self) -> SegmentData:
        return SegmentData.load(self.spark, self.outputs.path("segment_datasets"))

    @cached_property
    def _bundle(self) -> ModelBundle:
        return stored_bundle(self.outputs, self.settings)

    def _read(self, name: str) -> DataFrame:
        return self.outputs.table(name).read()
