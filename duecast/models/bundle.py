"""Save, load and apply the encoder and the segment models as a single bundle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from duecast.concurrency import run_concurrently
from duecast.models.boosting import (
    ClassCounts,
    DefaultModel,
    assemble_features,
    build_vector_parts,
)
from duecast.models.search import Trial
from duecast.operators.encoding import Encoder
from duecast.operators.metrics import with_prediction
from duecast.operators.segments import validate_segment, segment_column, with_segments
from duecast.settings import TreeSettings
from duecast.sources.files import Folder
from duecast.sources.published import VersionedStore

ENCODER_FILE = "encoder.json"


class IncompleteBundleError(RuntimeError):
    """A bundle was never committed, or an artifact listed in its manifest is missing."""


class LookAheadError(ValueError):
    """A model or hyperparameter search used data from the scoring month or later."""


@dataclass(frozen=True)
class ModelBundle:
    """The encoder and models needed for scoring, with their training metadata.

    Attributes:
        models: Fitted models by segment. Segments without training rows are omitted.
        months: The label months used for training.
        trials: Hyperparameter search trials by segment, if a search was run.
        folder: The path the bundle was loaded from, if any.
    """

    encoder: Encoder
    models: Mapping[str, DefaultModel]
    months: Sequence[date]
    trials: Mapping[str, Sequence[Trial]] = field(default_factory=dict)
    folder: str | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        for segment in self.models:
            validate_segment(segment)

    def check_precedes(self, month: date) -> None:
        """Raise `LookAheadError` if the models were trained on labels from `month` or later."""
        if max(self.months) >= month:
            raise LookAheadError(
                f"cannot score {month} with models trained up to {max(self.months)}"
            )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `segment`, `probability` and `prediction` to feature rows."""
        return self.score_encoded(self.encoder.encode(with_segments(features_df)))

    def score_modelled(self, features_df: DataFrame) -> DataFrame:
        """Score feature rows, filtering out segments that have no model."""
        return self.score(features_df.filter(segment_column().isin(*self.models)))

    def score_encoded(self, df: DataFrame) -> DataFrame:
        """Score rows that are already segmented and encoded. Segments without a model score null.

        The input is scanned once, and each row's vector holds its own segment's features. Spark
        inlines each model into its branch of the final conditional, so only one model is
        evaluated per row.
        """
        width = self.encoder.width
        parts = build_vector_parts(self.encoder.without(), width)
        for segment, model in self.models.items():
            part_pairs = zip(build_vector_parts(model.inputs, width), parts)
            parts = [
                when(col("segment") == segment, a).otherwise(b) for a, b in part_pairs
            ]
        df = assemble_features(df, parts, width)
        probability_cols = {
            segment: f"probability_{segment}" for segment in self.models
        }
        for segment, model in self.models.items():
            df = model.apply(df).withColumnRenamed(
                "probability", probability_cols[segment]
            )
        probability = _by_segment(
            {segment: col(name) for segment, name in probability_cols.items()}
        )
        scores_df = df.withColumn("probability", probability.cast("double"))
        return with_prediction(scores_df.drop("features", *probability_cols.values()))

    def per_segment(self, get_value: Callable[[DefaultModel], float]) -> Column:
        """Return a column with `get_value(model)` for the model of each row's `segment`."""
        return _by_segment(
            {segment: lit(get_value(model)) for segment, model in self.models.items()}
        )

    def at_natural_rate(self, scores_df: DataFrame) -> DataFrame:
        """Recalibrate each `probability` to its segment's default rate before undersampling.

        Undersampling inflates the odds of default by a known factor. This does not affect ranking
        within a segment, but must be corrected before scores are summed or compared across segments.
        """
        probability = col("probability")
        weighted = probability * self.per_segment(lambda model: model.odds_correction)
        calibrated = weighted / (weighted + (1 - probability))
        return with_prediction(scores_df.withColumn("probability", calibrated))

    def publish(self, spark: SparkSession, path: str) -> None:
        """Publish the bundle to `path`, replacing the previous version only once fully written."""
        store = VersionedStore(spark, path)

        def write_version(version: str) -> dict[str, Any]:
            folder = store.folder / version
            folder.write_json(ENCODER_FILE, self.encoder.write(folder.path))
            run_concurrently(
                spark,
                lambda name: _save_model(self.models[name], folder, name),
                self.models,
            )
            return {
                "folders": [version],
                "parts": folder.names(),
                "segments": list(self.models),
                "months": [month.isoformat() for month in self.months],
                "trials": {
                    name: list(map(asdict, trials))
                    for name, trials in self.trials.items()
                },
            }

        store.publish(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """Load the current version of the bundle, using only the files under `path`."""
        store = VersionedStore(spark, path)
        if not store.exists():
            raise IncompleteBundleError(f"no bundle has been published at {path}")
        manifest = store.manifest()
        folder = store.folder / manifest["folders"][0]
        missing = sorted(set(manifest["parts"]) - set(folder.names()))
        if missing:
            raise IncompleteBundleError(
                f"the bundle at {path} lacks {', '.join(missing)}"
            )
        encoder = Encoder.read(spark, folder.path, folder.read_json(ENCODER_FILE))
        models = run_concurrently(
            spark, partial(_load, encoder, folder), manifest["segments"]
        )
        trials = {
            name: [
                Trial(**trial | {"trees": TreeSettings(**trial["trees"])})
                for trial in records
            ]
            for name, records in manifest["trials"].items()
        }
        months = [date.fromisoformat(month) for month in manifest["months"]]
        return cls(encoder, models, months, trials, folder.path)


def _by_segment(values: Mapping[str, Column]) -> Column:
    cases = [
        when(col("segment") == segment, value) for segment, value in values.items()
    ]
    return coalesce(*cases, lit(None))


def _save_model(model: DefaultModel, folder: Folder, segment: str) -> None:
    if model.classifier is not None:
        model.classifier.write().session(folder.spark).save(f"{folder.path}/{segment}")
    folder.write_json(
        f"{segment}.json",
        {
            "dropped_inputs": model.inputs.dropped,
            "offered": asdict(model.offered),
            "kept": asdict(model.kept),
            "trees": asdict(model.trees),
            "is_constant": model.classifier is None,
        },
    )


def _load(encoder: Encoder, folder: Folder, segment: str) -> DefaultModel:
    metadata = folder.read_json(f"{segment}.json")
    reader = GBTClassificationModel.read().session(folder.spark)
    return DefaultModel(
        inputs=encoder.without(metadata["dropped_inputs"]),
        offered=ClassCounts(**metadata["offered"]),
        kept=ClassCounts(**metadata["kept"]),
        trees=TreeSettings(**metadata["trees"]),
        classifier=(
            None if metadata["is_constant"] else reader.load(f"{folder.path}/{segment}")
        ),
    )
