"""Quality classifier using a support vector machine on Naive Bayes features (NBSVM).

Each n-gram's indicator is scaled by the log ratio of its counts in the two classes (Wang and
Manning, 2012). A linear model with hinge loss is fitted to these by dual coordinate descent (Hsieh
et al., 2008), and a sigmoid fitted to out-of-fold margins calibrates them into probabilities.

Features are n-grams of lower-cased words and of word shapes. A shape encodes the case, digits and
punctuation at a word's ends, and its number of consecutive repeats. Shapes let the model
generalise patterns of low-quality text to unseen words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.llm.labelled import (
    N_FEATURES,
    SampleLimit,
    to_count_matrix,
    distinct_pairs,
    compute_document_frequencies,
    to_feature_ids,
    sample_training_data,
    join_labels,
    run_on_executor,
    sigmoid,
)
from duecast.llm.words import (
    LOWER_CASE,
    TokenisedTexts,
    combine_hashes,
    to_list_array,
    mix64,
    apply_text_udf,
)
from duecast.sources.scratch import release_materialized

TRAINING_SAMPLE_LIMIT = SampleLimit(documents=10_000, text_bytes=24 << 20)
WORD_NGRAMS = 2
SHAPE_NGRAMS = 3
MIN_DOC_FREQUENCY = 3
_MAX_REPEATS = 4
_N_FOLDS = 3
_TOLERANCE = 0.05
_MAX_EPOCHS = 100

# Byte-to-shape lookup: letters and digits map to their character class, punctuation to itself.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Linear model that scores a text as sigmoid(`weights` @ L2-normalised features + `bias`)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, computed only from the document's full text.

        A null or empty text has no features and is scored by the bias alone. Identical texts get
        identical scores.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )

        def score_batch(texts: pa.Array) -> np.ndarray:
            ratios, weights, bias = broadcast_params.value
            text_indices, features = ngram_indicators(texts)
            values = ratios[features]
            norms = np.sqrt(np.bincount(text_indices, values**2, len(texts)))
            dot_products = np.bincount(
                text_indices, values * weights[features], len(texts)
            )
            return sigmoid(dot_products / np.where(norms > 0, norms, 1) + bias)

        return docs.withColumn(
            "score", apply_text_udf(score_batch, "double", col("text"))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in `labels`, joined on `doc_id`; see `join_labels`.

    Count ratios use all labelled documents, and weights are fitted on a sample bounded by
    `sample_limit`. `cost` is the hinge loss penalty. With a single class, every text scores close
    to that label; with no labels, every text scores 0.5.
    """
    labelled = join_labels(docs, labels, label_col)
    counts = compute_document_frequencies(labelled, ngram_indicators)
    sample = sample_training_data(
        labelled,
        apply_text_udf(_extract_ngram_features, "array<int>", col("text")),
        sample_limit,
    )
    model = QualityModel(
        *run_on_executor(partial(_fit_parameters, cost), blocks=counts, drawn=sample)
    )
    release_materialized(labelled)
    return model


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, hashed n-gram feature) pairs as two parallel arrays."""
    words = TokenisedTexts(texts, LOWER_CASE)
    hashes = words.hashes()
    text_indices = words.owners()
    remaining = words.remaining()
    all_text_indices, features = [], []
    for tokens, max_n in (
        (hashes, WORD_NGRAMS),
        (_hash_word_shapes(words, hashes, text_indices), SHAPE_NGRAMS),
    ):
        ngrams = tokens
        for n in range(1, max_n + 1):
            if n > 1:
                ngrams = combine_hashes(ngrams, np.roll(tokens, 1 - n))
            all_text_indices.append(text_indices[remaining >= n])
            features.append(to_feature_ids(ngrams[remaining >= n]))
    return distinct_pairs(np.concatenate(all_text_indices), np.concatenate(features))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log frequency ratio of class 1 to class 0; 0 below `MIN_DOC_FREQUENCY`.

    Each class is smoothed in proportion to its size, so rare features are not biased towards either.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 2 / totals.sum()
    return np.log(frequencies[1] / frequencies[0]) * (
        counts.sum(axis=0) >= MIN_DOC_FREQUENCY
    )


def fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimise (|w|^2 + b^2) / 2 + cost * hinge loss over sparse (indices, values) vectors.

    Each step solves the dual exactly for one example's multiplier, within [0, cost].
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    curvatures = [float(values @ values) + 1 for _, values in vectors]
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(vectors)):
            indices, values = vectors[row]
            gradient = signs[row] * (float(weights.take(indices) @ values) + bias) - 1
            new_multiplier = min(
                max(multipliers[row] - gradient / curvatures[row], 0.0), cost
            )
            if step := float((new_multiplier - multipliers[row]) * signs[row]):
                weights[indices] += step * values
                bias += step
                multipliers[row] = new_multiplier
                max_update = max(max_update, abs(step) * curvatures[row])
        if max_update < _TOLERANCE * min(cost, 1):
            break
    return weights, bias


def fit_platt_scaling(margins: np.ndarray, classes: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to log odds.

    A weak prior keeps the slope near 1 and the intercept near 0 when the labels are uninformative.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    class_sizes = np.bincount(classes, minlength=2)[classes]
    targets = (classes * class_sizes + 1) / (class_sizes + 2)
    params, prior_weight = np.zeros(2), 0.1
    for _ in range(50):
        predicted = sigmoid(inputs @ params)
        gradient = inputs.T @ (predicted - targets) + prior_weight * (params - prior)
        hessian = inputs.T * (
            predicted * (1 - predicted)
        ) @ inputs + prior_weight * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def _fit_parameters(
    cost: float, blocks: pa.Table, drawn: pa.Table
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the `QualityModel` fields from the counts (`blocks`) and the training sample (`drawn`)."""
    counts = to_count_matrix(blocks)
    order = np.argsort(drawn["doc_hash"].to_numpy())
    doc_features = [drawn["features"][row].values.to_numpy() for row in order]
    classes = drawn["label"].to_numpy()[order]

    def fit_fold(
        held_out: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        """Fit ratios, weights and bias without the held-out rows, and return those rows' margins."""
        train_counts = counts.astype(np.float32)
        for row in np.flatnonzero(held_out):
            train_counts[classes[row], doc_features[row]] -= 1
        ratios = log_count_ratios(train_counts)
        vectors = [_to_unit_vector(ratios, features) for features in doc_features]
        train_vectors = [vectors[row] for row in np.flatnonzero(~held_out)]
        weights, bias = fit_linear_svm(
            train_vectors, 2 * classes[~held_out] - 1, N_FEATURES, cost
        )
        held_out_vectors = [vectors[row] for row in np.flatnonzero(held_out)]
        return (
            ratios,
            weights,
            bias,
            [weights[indices] @ values + bias for indices, values in held_out_vectors],
        )

    folds = np.arange(len(doc_features)) % _N_FOLDS
    margins = np.zeros(len(doc_features))
    for fold in range(_N_FOLDS):
        margins[folds == fold] = fit_fold(folds == fold)[-1]
    slope, intercept = fit_platt_scaling(margins, classes)
    ratios, weights, bias, _ = fit_fold(np.zeros(len(doc_features), bool))
    return ratios, slope * weights, slope * bias + intercept


def _hash_word_shapes(
    words: TokenisedTexts, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    positions = np.arange(len(hashes))
    is_run_start = (hashes != np.roll(hashes, 1)) | (
        text_indices != np.roll(text_indices, 1)
    )
    repeats = np.minimum(
        positions - np.maximum.accumulate(positions * is_run_start), _MAX_REPEATS
    )
    raw = np.frombuffer(words.raw, np.uint8)
    shapes = repeats.astype(np.uint64)
    for byte_offsets in (words.starts, words.ends - 2, words.ends - 1):
        shapes = shapes << 8 | _BYTE_SHAPES[raw[byte_offsets]]
    return mix64(shapes)


def _extract_ngram_features(texts: pa.Array) -> pa.Array:
    text_indices, features = ngram_indicators(texts)
    return to_list_array(text_indices, len(texts), features.astype(np.int32))


def _to_unit_vector(
    ratios: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = ratios[features]
    return features, values / (np.linalg.norm(values) or 1)
