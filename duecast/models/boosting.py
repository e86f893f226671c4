"""Gradient-boosted tree classifier for loan default, trained with Spark ML using logistic loss."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType

from duecast.functions.expressions import named_columns
from duecast.operators.encoding import FeatureSelection
from duecast.operators.labels import LABEL
from duecast.operators.sampling import with_folds
from duecast.settings import Settings, TreeSettings
from duecast.sources.scratch import shared_folder

# Spark's tree models reject null and infinite values. The features already use -1 for missing.
MISSING_VALUE = -1.0
# Up to this vector size, a dense vector is cheaper to build than a sparse one.
MAX_DENSE_SIZE = 128

# Each tree level runs a Spark job, so partitions should be large enough to justify the task
# overhead but small enough to cache.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 100_000
MAX_CELLS_PER_TASK = 50_000_000
SMALL_FIT_TASKS = 8


@dataclass(frozen=True)
class ClassCounts:
    payers: int
    defaults: int

    @property
    def total(self) -> int:
        return self.payers + self.defaults

    @property
    def rarer(self) -> int:
        return min(self.payers, self.defaults)

    @property
    def default_rate(self) -> float:
        """The default rate, Laplace-smoothed so that it is never 0, 1 or undefined."""
        return (self.defaults + 1) / (self.total + 2)


@dataclass(frozen=True)
class FitSet:
    """Training data for a single model.

    Attributes:
        rows: Encoded, labelled rows with their random-order ranks `place` and `class_place`.
        inputs: The selected features, in vector order.
        offered: Class counts of the training rows before undersampling.
        kept: Class counts of `rows`.
    """

    rows: DataFrame
    inputs: FeatureSelection
    offered: ClassCounts
    kept: ClassCounts

    def at_most(self, max_rows: int | None) -> "FitSet":
        """Return a stratified random sample of `max_rows` rows, or all rows if within the limit."""
        if max_rows is None or self.kept.total <= max_rows:
            return self
        n_defaults = round(max_rows * self.kept.defaults / self.kept.total)
        if self.kept.rarer > 0:
            n_defaults = min(max(n_defaults, 1), max_rows - 1)
        sample_df = self.rows.filter(
            f"class_place <= IF({LABEL} = 1, {n_defaults}, {max_rows - n_defaults})"
        )
        return replace(
            self, rows=sample_df, kept=ClassCounts(max_rows - n_defaults, n_defaults)
        )

    def varying(self) -> "FitSet":
        """Drop constant features from the selection, unless every feature is constant."""
        min_max = Summarizer.metrics("min", "max").summary(col("features"))
        mins, maxes = with_features(self.rows, self.inputs).agg(min_max).first()[0]
        (constant_indices,) = (mins.toArray() == maxes.toArray()).nonzero()
        if len(constant_indices) == len(self.inputs):
            return self
        dropped = [
            *self.inputs.dropped,
            *map(self.inputs.number_at, constant_indices.tolist()),
        ]
        return replace(self, inputs=replace(self.inputs, dropped=dropped))

    def split_fold(self, fold: int, n_folds: int) -> tuple["FitSet", DataFrame]:
        """Return the training set and validation rows for one of `n_folds` stratified folds."""
        df = with_folds(self.rows, n_folds)
        train_counts = ClassCounts(
            *[n - len(range(fold, n, n_folds)) for n in astuple(self.kept)]
        )
        is_validation = col("fold") == fold
        return replace(
            self, rows=df.filter(~is_validation), kept=train_counts
        ), df.filter(is_validation)


@dataclass(frozen=True)
class DefaultModel:
    """A fitted model. With single-class data, it has no `classifier` and predicts a constant."""

    inputs: FeatureSelection
    offered: ClassCounts
    kept: ClassCounts
    trees: TreeSettings
    classifier: GBTClassificationModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of default to encoded rows."""
        return self.apply(with_features(df, self.inputs)).drop("features")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of default to rows that already have a `features` vector."""
        if self.classifier is None:
            return df.withColumn("probability", lit(self.kept.default_rate))
        scored_df = self.classifier.transform(df).drop("rawPrediction", "prediction")
        return scored_df.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )

    @property
    def n_trees(self) -> int:
        return 0 if self.classifier is None else self.classifier.getNumTrees

    @property
    def odds_correction(self) -> float:
        """The multiplier on the odds of default that corrects for undersampling."""
        if self.kept.rarer == 0:
            return 1.0
        return (self.offered.defaults / self.offered.payers) / (
            self.kept.defaults / self.kept.payers
        )

    def importances(self) -> dict[int, float]:
        """Return the normalized importance of each feature used in a split, by feature number."""
        if self.classifier is None:
            return {}
        importances = self.classifier.featureImportances
        return dict(
            zip(
                map(self.inputs.number_at, importances.indices.tolist()),
                importances.values.tolist(),
            )
        )

    def loss_by_tree(self, df: DataFrame) -> list[float]:
        """Return the mean log loss on labelled rows after each boosting iteration."""
        labelled_df = with_features(df, self.inputs).select(LABEL, "features")
        # Spark reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in self.classifier.evaluateEachIteration(labelled_df)
        ]


def build_vector_parts(selection: FeatureSelection, size: int) -> list[Column]:
    """Build a dense vector of the selected numeric features and a sparse one of the indicators.

    Their combined length is `size`, zero-padded beyond the selected features. If `size` is at
    most `MAX_DENSE_SIZE`, a single dense vector is returned instead.
    """
    dropped_sql = f"CAST(array({', '.join(map(str, selection.dropped))}) AS array<int>)"
    numeric_sql = _impute_non_finite(selection.numeric)
    if size <= MAX_DENSE_SIZE:
        indicator_nos = map(
            selection.number_at, range(len(selection.numeric), len(selection))
        )
        flags = [f"double(array_contains(marks, {no}))" for no in indicator_nos]
        flags += ["0D"] * (size - len(selection))
        indicators_sql = f"CAST(array({', '.join(flags)}) AS array<double>)"
        return [array_to_vector(expr(f"concat({numeric_sql}, {indicators_sql})"))]
    active_sql = f"array_except(marks, {dropped_sql})"
    index_sql = f"mark - {len(selection.numeric) + 1} - size(filter({dropped_sql}, no -> no < mark))"
    sparse_fields = named_columns(
        type="0",
        size=str(size - len(selection.numeric)),
        indices=f"transform({active_sql}, mark -> {index_sql})",
        values=f"array_repeat(1, size({active_sql}))",
    )
    return [
        array_to_vector(expr(numeric_sql)),
        # A struct cannot be cast to a vector, so convert it through JSON.
        from_json(to_json(array(struct(*sparse_fields))), ArrayType(VectorUDT()))[0],
    ]


def assemble_features(df: DataFrame, parts: Sequence[Column], size: int) -> DataFrame:
    """Concatenate the vectors in `parts` into a `features` column."""

    def size_metadata(num_attrs: int) -> dict:
        return {"ml_attr": {"num_attrs": num_attrs}}

    if len(parts) == 1:
        return df.select("*", parts[0].alias("features", metadata=size_metadata(size)))
    # Without size metadata, VectorAssembler runs a job to infer it. A placeholder is enough,
    # because it concatenates the vectors regardless of their declared size.
    part_cols = [f"part_{i}" for i in range(len(parts))]
    df = df.select(
        "*",
        *[
            part.alias(n, metadata=size_metadata(1))
            for n, part in zip(part_cols, parts)
        ],
    )
    assembled_df = VectorAssembler(inputCols=part_cols, outputCol="features").transform(
        df
    )
    return assembled_df.withMetadata("features", size_metadata(size)).drop(*part_cols)


def with_features(df: DataFrame, selection: FeatureSelection) -> DataFrame:
    """Add the selected features of encoded rows as a `features` vector, sparse where cheaper."""
    return assemble_features(
        df, build_vector_parts(selection, len(selection)), len(selection)
    )


def fit(
    fit_set: FitSet, tree_settings: TreeSettings, settings: Settings
) -> DefaultModel:
    """Fit all `n_estimators` trees, or return a constant model if either class is missing."""
    constant_model = DefaultModel(
        fit_set.inputs, fit_set.offered, fit_set.kept, tree_settings, classifier=None
    )
    if fit_set.kept.rarer == 0:
        return constant_model

    # Boosting truncates its lineage every few trees, but only if a checkpoint directory is set.
    shared_folder(fit_set.rows.sparkSession)
    train_df = _repartition_for_training(fit_set)
    estimator = build_estimator(tree_settings, fit_set.kept, settings)
    # Persist because Spark ML evaluates its input more than once and would repeat the shuffle. The
    # unique tag stops concurrent fits on the same rows from unpersisting each other's cache.
    train_df = train_df.withColumn("tag", lit(uuid.uuid4().hex)).persist()
    try:
        return replace(constant_model, classifier=estimator.fit(train_df))
    finally:
        train_df.unpersist()


def build_estimator(
    tree_settings: TreeSettings, class_counts: ClassCounts, settings: Settings
) -> GBTClassifier:
    """Build the `GBTClassifier` that most closely matches `tree_settings`.

    `min_child_weight` and `gamma` are totals in units of the loss's Hessian, which is p(1 - p)
    per row. Spark counts rows and measures the gain per row, so both are converted using the
    default rate of the data. Features are sampled per node rather than per tree.
    """
    hessian = class_counts.default_rate * (1 - class_counts.default_rate)
    # Spark's residuals are four times the difference between label and probability.
    gain_scale = 4**2 * hessian / class_counts.total
    return GBTClassifier(
        labelCol=LABEL,
        lossType="logistic",
        maxIter=tree_settings.n_estimators,
        maxDepth=tree_settings.max_depth,
        minInstancesPerNode=max(1, round(tree_settings.min_child_weight / hessian)),
        minInfoGain=tree_settings.gamma * gain_scale,
        subsamplingRate=tree_settings.subsample,
        featureSubsetStrategy=str(float(tree_settings.colsample_bytree)),
        stepSize=settings.learning_rate,
        seed=settings.model_seed,
    )


def _impute_non_finite(feature_nos: Sequence[int]) -> str:
    """Return SQL that selects features from `inputs`, imputing `MISSING_VALUE` where not finite.

    `feature_nos` must be in ascending order. Spark interprets lambdas element by element, so the
    imputation only runs on rows that contain a null or non-finite value.
    """
    starts = [no for no in feature_nos if no - 1 not in feature_nos]
    ends = [no for no in feature_nos if no + 1 not in feature_nos]
    slices = [
        f"slice(inputs, {start}, {end - start + 1})" for start, end in zip(starts, ends)
    ]
    values = (
        f"concat({', '.join(slices)})" if slices else "CAST(array() AS array<double>)"
    )
    # NaN sorts above every other double, and array_contains returns null if it finds no match in
    # an array with nulls, so this check catches both.
    all_finite = "array_max(inputs) < double('inf') AND NOT array_contains(inputs, double('-inf'))"
    imputed = (
        f"transform({values}, x -> IF(abs(x) < double('inf'), x, {MISSING_VALUE}D))"
    )
    return f"IF({all_finite}, {values}, {imputed})"


def _repartition_for_training(fit_set: FitSet) -> DataFrame:
    """Return the label and feature vector, partitioned and sorted by the random-order `place`.

    Spark samples per partition. The partitioning depends only on the data, so the same rows and
    seed produce the same model on any cluster.
    """
    n_rows = fit_set.kept.total
    min_partitions = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), SMALL_FIT_TASKS)
    required_partitions = max(
        n_rows / MAX_ROWS_PER_TASK, n_rows * len(fit_set.inputs) / MAX_CELLS_PER_TASK
    )
    num_partitions = max(min_partitions, math.ceil(required_partitions))
    df = fit_set.rows.repartition(num_partitions, "place").sortWithinPartitions(
        "place", "segment"
    )
    return with_features(df, fit_set.inputs).select(LABEL, "features")
