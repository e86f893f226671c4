"""Toxicity scoring by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model assigns each sentence a probability p, and the document probability is their
noisy-OR, 1 - product(1 - p). The model is fitted to the likelihood of document labels only, and the
sentence probabilities then locate the toxic content (Maron and Lozano-Perez, 1998).

A sentence ends at a line break, or at ".", "!" or "?" followed by whitespace. Its features are its
lower-cased words and their prefixes and suffixes, which generalise to unseen inflections.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecast.llm.documents import with_struct_fields
from duecast.llm.labelled import (
    N_FEATURES,
    SampleLimit,
    to_count_matrix,
    distinct_pairs,
    deduplicate_texts,
    compute_document_frequencies,
    to_feature_ids,
    sample_training_data,
    join_labels,
    run_on_executor,
    sigmoid,
)
from duecast.llm.words import (
    ALPHANUMERIC,
    SPACE,
    TokenisedTexts,
    hash_ranges,
    to_list_array,
    apply_text_udf,
    run_starts,
)
from duecast.sources.scratch import release_materialized

TRAINING_SAMPLE_LIMIT = SampleLimit(documents=50_000, text_bytes=128 << 20)
PREFIX_BYTES = range(3, 9)
SUFFIX_BYTES = 4
# Critical value of the G statistic at the 1% significance level.
_G_TEST_THRESHOLD = 6.63
_MIN_LIFT = 2.0
_N_ITERATIONS = 600
_MIN_BIAS = -14.0
_BAGS_DDL = "struct<n_sentences: long, sentences: array<array<int>>>"
_SENTENCES_DDL = "array<struct<start: long, sentence: string, score: double>>"
_RESULT_DDL = f"struct<score: double, n_sentences: long, offending: {_SENTENCES_DDL}>"


class _Sentences:
    """The sentences with at least one word in a batch of texts, indexed across the whole batch."""

    def __init__(self, texts: pa.Array):
        words = self.words = TokenisedTexts(texts, ALPHANUMERIC)
        raw = np.frombuffer(words.raw, np.uint8)
        punct_ends = (
            np.flatnonzero((raw == ord(".")) | (raw == ord("!")) | (raw == ord("?")))
            + 1
        )
        boundaries = [
            punct_ends[raw[punct_ends] <= SPACE],
            np.flatnonzero(raw == ord("\n")),
            words.origins - 1,
        ]
        boundaries = np.sort(np.concatenate(boundaries))
        word_counts = np.diff(np.searchsorted(words.starts, boundaries))
        non_empty = np.flatnonzero(word_counts)
        self.starts = boundaries[non_empty] + 1
        self.ends = boundaries[non_empty + 1]
        self.of_word = np.repeat(np.arange(len(non_empty)), word_counts[non_empty])
        self.owners = np.searchsorted(words.origins, self.starts, "right") - 1
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def having(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, index into sorted `features`) pairs that occur."""
        is_selected = np.zeros(N_FEATURES, bool)
        is_selected[features] = True
        feature_ids = _extract_word_features(self.words)
        type_idx, word_idx = np.nonzero(is_selected[feature_ids])
        return distinct_pairs(
            self.of_word[word_idx],
            np.searchsorted(features, feature_ids[type_idx, word_idx]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: a sentence's logit is `bias` plus the `weights` of its active `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, `n_sentences` and `offending` columns, computed only from the full text.

        `offending` lists the sentences scoring at least `threshold`, each with its zero-based
        character offset. If only the document's noisy-OR reaches the threshold, it lists the first
        top-scoring sentence. Null and empty texts have no sentences and score 0. Identical texts
        get identical scores.
        """
        score_batch = partial(self._judge, threshold)
        return with_struct_fields(
            docs, apply_text_udf(score_batch, _RESULT_DDL, col("text"))
        )

    def _judge(self, threshold: float, texts: pa.Array) -> list[tuple]:
        sentences = _Sentences(texts)
        doc_indices = sentences.owners
        raw = sentences.words.raw
        sentence_idx, feature_idx = sentences.having(self.features)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(doc_indices)
        )
        sentence_scores = sigmoid(logits)
        doc_scores = -np.expm1(
            -np.bincount(doc_indices, np.logaddexp(0, logits), len(texts)).astype(float)
        )

        is_offending = sentence_scores >= threshold
        candidates = np.flatnonzero(doc_scores[doc_indices] >= threshold)
        ranked = candidates[np.lexsort((-logits[candidates], doc_indices[candidates]))]
        is_offending[ranked[run_starts(doc_indices[ranked])]] = True
        offending: list[list[tuple]] = [[] for _ in range(len(texts))]
        byte_offsets = sentences.words.origins.tolist()
        char_offsets = [0] * len(texts)
        for i in np.flatnonzero(is_offending):
            row, end = doc_indices[i], sentences.ends[i]
            start = end - len(raw[sentences.starts[i] : end].lstrip())
            char_offsets[row] += len(
                raw[byte_offsets[row] : start].decode(errors="replace")
            )
            byte_offsets[row] = start
            sentence_text = raw[start:end].rstrip().decode(errors="replace")
            offending[row].append(
                (char_offsets[row], sentence_text, sentence_scores[i])
            )
        return list(zip(doc_scores, sentences.counts, offending))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    penalty: float = 0.03,
    sample: SampleLimit = TRAINING_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Fit a model on documents with a 0/1 label in `labels`, joined on `doc_id`; see `join_labels`.

    Identical texts with the same label are deduplicated, since duplicates add no evidence. Feature
    selection uses counts over all texts and keeps features significantly associated with toxicity.
    The weights are fitted on a `sample` with an L2 `penalty` and constrained to be non-negative, so
    polite words cannot offset an insult. Without toxic examples every text scores about 0.
    """
    with_duplicates = join_labels(docs, labels, label)
    labelled = deduplicate_texts(with_duplicates)
    release_materialized(with_duplicates)
    class_sizes = np.array(
        labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    doc_frequencies = compute_document_frequencies(labelled, _extract_text_features)
    features = run_on_executor(
        partial(_select_features, class_sizes), blocks=doc_frequencies
    )
    bags = apply_text_udf(
        partial(_build_sentence_bags, features), _BAGS_DDL, col("text")
    )
    training_sample = sample_training_data(labelled, bags, sample)
    weights, bias = run_on_executor(
        partial(_fit_parameters, len(features), penalty), drawn=training_sample
    )
    release_materialized(labelled)
    return ToxicityModel(features, weights, bias)


@dataclass(frozen=True)
class NoisyOr:
    """The noisy-OR likelihood of document labels. Sentences without features are only counted.

    Attributes:
        labels, n_sentences: The label and sentence count of each document.
        owners: The document index of each sentence that has features.
        sentence, feature: Parallel index arrays, with one entry per feature of each such sentence.
    """

    labels: np.ndarray
    n_sentences: np.ndarray
    owners: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the gradient of the negative log-likelihood: one entry per weight, then the bias."""
        n_docs = len(self.labels)
        n_featureless = self.n_sentences - np.bincount(self.owners, minlength=n_docs)
        logits = bias + np.bincount(
            self.sentence, weights[self.feature], len(self.owners)
        )
        hazards = np.logaddexp(0, logits)
        total_hazard = np.bincount(
            self.owners, hazards, n_docs
        ) + n_featureless * np.logaddexp(0, bias)
        grad_total = 1 + self.labels / np.expm1(-np.maximum(total_hazard, 1e-12))
        grad_logits = grad_total[self.owners] * -np.expm1(-hazards)
        grad_bias = grad_logits.sum() + grad_total @ n_featureless * sigmoid(bias)
        return np.append(
            np.bincount(self.feature, grad_logits[self.sentence], len(weights)),
            grad_bias,
        )

    def fit(self, n_features: int, penalty: float) -> tuple[np.ndarray, float]:
        """Fit the weights and bias using projected Adam with linear learning rate decay."""
        initial_bias = np.log((self.labels.sum() + 1e-9) / (self.n_sentences.sum() + 1))
        lower_bounds = np.append(np.zeros(n_features), _MIN_BIAS)
        penalties = np.append(np.full(n_features, penalty), 0)
        params = np.append(np.zeros(n_features), initial_bias)
        first_moment = 0.0
        second_moment = 0.0
        for step in range(_N_ITERATIONS):
            gradient = self.gradient(params[:-1], params[-1]) + penalties * params
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            update = (
                0.4
                * (1 - step / _N_ITERATIONS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
            params = np.maximum(params - update, lower_bounds)
        return params[:-1], float(params[-1])


def _fit_parameters(
    n_features: int, penalty: float, drawn: pa.Table
) -> tuple[np.ndarray, float]:
    drawn = drawn.sort_by("doc_hash")
    n_sentences, sentences = drawn["features"].combine_chunks().flatten()
    likelihood = NoisyOr(
        labels=drawn["label"].to_numpy(),
        n_sentences=n_sentences.to_numpy(),
        owners=sentences.value_parent_indices().to_numpy(),
        sentence=sentences.flatten().value_parent_indices().to_numpy(),
        feature=sentences.flatten().flatten().to_numpy(),
    )
    return likelihood.fit(n_features, penalty)


def _extract_word_features(words: TokenisedTexts) -> np.ndarray:
    """Return a matrix of feature ids with one row per feature type and one column per word."""
    data = words.data
    starts = words.starts
    ends = words.ends
    # Include the adjacent space so that prefixes and suffixes hash differently from whole words.
    spans = [(starts - 1, np.minimum(starts + n, ends)) for n in PREFIX_BYTES]
    spans += [(np.maximum(ends - SUFFIX_BYTES, starts), ends + 1), (starts, ends)]
    return np.stack([to_feature_ids(hash_ranges(data, *span)) for span in spans])


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenisedTexts(texts, ALPHANUMERIC)
    feature_ids = _extract_word_features(words)
    return distinct_pairs(
        np.tile(words.owners(), len(feature_ids)), feature_ids.ravel()
    )


def _select_features(sizes: np.ndarray, blocks: pa.Table) -> np.ndarray:
    """Return the sorted ids of features significantly more frequent in toxic documents (G-test).

    With many labels, even a weak association of a common word is significant, but such a word cannot
    make a sentence toxic. A feature's rate in toxic documents must therefore also exceed
    `_MIN_LIFT` times its rate in non-toxic ones.
    """
    counts = to_count_matrix(blocks)
    candidates = np.flatnonzero(
        counts[1] * float(sizes[0]) > counts[0] * _MIN_LIFT * sizes[1]
    )
    g_statistic = np.zeros(len(candidates))
    class_priors = sizes[:, None] / max(sizes.sum(), 1)
    for observed in (counts[:, candidates], sizes[:, None] - counts[:, candidates]):
        expected = observed.sum(axis=0) * class_priors
        g_statistic += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    return candidates[g_statistic > _G_TEST_THRESHOLD]


def _build_sentence_bags(features: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's sentence count and the feature indices of its sentences that have any."""
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.having(features)
    starts = run_starts(sentence_idx)
    sentence_features = pa.ListArray.from_arrays(
        np.append(starts, len(feature_idx)), feature_idx.astype(np.int32)
    )
    bags = to_list_array(
        sentences.owners[sentence_idx[starts]], len(texts), sentence_features
    )
    return pa.StructArray.from_arrays(
        [sentences.counts, bags], ["n_sentences", "sentences"]
    )
