"""Tests for the quality and toxicity classifiers. The insults and junk text are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from duecast.functions.expressions import create_small_dataframe
from duecast.llm.labelled import (
    SampleLimit,
    to_count_matrix,
    compute_document_frequencies,
    sample_training_data,
    join_labels,
)
from duecast.llm.quality import (
    fit_linear_svm,
    fit_quality,
    log_count_ratios,
    ngram_indicators,
)
from duecast.llm.queries import (
    quality_scores,
    read_table,
    toxicity_scores,
    read_training_labels,
)
from duecast.llm.toxicity import NoisyOr, fit_toxicity
from tests.llm.corpora import documents, generate_text, make_docs_df
from tests.support import index_by_key


def make_labels_df(spark, values, label_col):
    return create_small_dataframe(
        spark, enumerate(values), f"doc_id long, {label_col} int"
    )


def get_holdout_rows(spark, report_df, data_dir):
    return (
        report_df.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )


def compute_auc(scores, labels):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_training_labels_exclude_holdout(spark, small_corpus):
    all_labels = index_by_key(read_table(spark, small_corpus, "labels"), "doc_id")
    expected = {doc_id for doc_id in all_labels if zlib.crc32(b"%d" % doc_id) % 5}
    assert (
        set(index_by_key(read_training_labels(spark, small_corpus), "doc_id"))
        == expected
    )


def test_quality_accuracy_and_auc_on_holdout(spark, medium_corpus):
    rows = get_holdout_rows(spark, quality_scores(spark, medium_corpus), medium_corpus)
    assert (rows.predicted == (rows.score >= 0.3)).all()
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert compute_auc(rows.score, rows.quality) > 0.99


def test_toxicity_accuracy_and_auc_on_holdout(spark, medium_corpus):
    rows = get_holdout_rows(spark, toxicity_scores(spark, medium_corpus), medium_corpus)
    assert (rows.predicted == (rows.offending != "")).all()
    assert (rows.predicted == rows.toxic).mean() > 0.93
    assert compute_auc(rows.score, rows.toxic) > 0.85


def test_invalid_labels_are_ignored_and_limit_applies_only_to_training_sample(spark):
    docs = make_docs_df(
        spark,
        [
            *[(doc_id, "a b") for doc_id in (-70, 1, 1, 2, 3, 4, 5, 2**40, None)],
            (6, None),
        ],
    )
    label_rows = [
        (-70, 1),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (6, 1),
        (2**40, 1),
        (None, 1),
    ]
    labelled_df = join_labels(
        docs, create_small_dataframe(spark, label_rows, "doc_id long, good int"), "good"
    )
    assert sorted(row[1:] for row in labelled_df.collect()) == [
        ("", 1),
        ("a b", 0),
        *[("a b", 1)] * 2,
    ]
    counts = to_count_matrix(
        compute_document_frequencies(labelled_df, ngram_indicators).toArrow()
    )
    assert counts.max(axis=1).tolist() == [1, 2]
    assert (
        sample_training_data(labelled_df, col("text"), SampleLimit(2, 100)).count() == 2
    )
    byte_limited_rows = sample_training_data(
        labelled_df, col("text"), SampleLimit(9, 4)
    ).collect()
    assert "".join(row.features for row in byte_limited_rows) == "a b"


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    ratios = log_count_ratios(np.array([[90.0, 0, 10, 1], [0, 900, 100, 0]]))
    assert ratios[0] < -4 and ratios[1] > 4 and abs(ratios[2]) < 0.05 and ratios[3] == 0


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 2)).astype(np.float32)
    signs = np.sign(points @ [2, -1] + 0.5 + rng.normal(size=80))
    weights, bias = fit_linear_svm(
        [(np.arange(2), point) for point in points], signs, 2, cost=0.5
    )

    def objective(params):
        margins = signs * (params[:, :2] @ points.T + params[:, 2:])
        return (params**2).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), -1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] < 1.01 * objective(grid).min()


def test_quality_model_generalises_junk_pattern_to_unseen_words(spark):
    rng = random.Random(6)
    texts = [
        generate_text(rng, 40).replace(" ", " " if i % 3 else "$$$ ") for i in range(60)
    ]
    labels = make_labels_df(spark, [int(i % 3 > 0) for i in range(60)], "quality")
    model = fit_quality(documents(spark, texts), labels)
    unseen_docs = documents(
        spark, ["q11 q22 q33 q44 q55", "q11$$$ q22$$$ q33$$$ q44$$$ q55", None, ""]
    )
    rows = index_by_key(model.score(unseen_docs), "doc_id")
    assert (
        rows[0].score > 0.8 and rows[1].score < 0.2 and rows[2].score == rows[3].score
    )


@pytest.mark.parametrize(
    "values, low, high", [([], 0.5, 0.5), ([1] * 9, 0.8, 1), ([0] * 9, 0, 0.2)]
)
def test_quality_with_single_class_or_no_labels(spark, values, low, high):
    docs = documents(
        spark, [generate_text(random.Random(seed), 9) for seed in range(12)]
    )
    scored_df = fit_quality(docs, make_labels_df(spark, values, "quality")).score(docs)
    assert all(low <= row.score <= high for row in scored_df.collect())


def test_noisy_or_gradient_matches_finite_differences():
    bags = [[[0], [], [0, 1]], [[1], []], [[]]]
    labels = [1, 0, 1]

    def loss(params):
        total = 0.0
        for sentences, label in zip(bags, labels):
            p_clean = np.prod(
                [1 / (1 + np.exp(params[2] + params[s].sum())) for s in sentences]
            )
            total -= np.log(1 - p_clean if label else p_clean)
        return total

    theta = np.array([1.5, 0.4, -2.0])
    numeric_grad = [
        (loss(theta + step) - loss(theta - step)) / 2e-6 for step in np.eye(3) * 1e-6
    ]
    arrays = labels, [3, 2, 1], [0, 0, 1], [0, 1, 1, 2], [0, 0, 1, 1]
    assert NoisyOr(*map(np.array, arrays)).gradient(
        theta[:2], theta[2]
    ) == pytest.approx(numeric_grad)


def test_locates_offending_sentences_from_document_level_labels(spark):
    rng = random.Random(7)

    def make_text(insult):
        sentences = [generate_text(rng, 6, 300) for _ in range(8)]
        sentences[rng.randrange(8)] += insult
        return ". ".join(sentences)

    texts = [
        make_text("" if i % 4 else f" grobnik{rng.choice('aeiou')}") for i in range(160)
    ]
    labels = make_labels_df(spark, [int(i % 4 == 0) for i in range(160)], "toxic")
    model = fit_toxicity(documents(spark, texts), labels)
    unseen_texts = [
        "Été 3.5 w1!\n You GROBNIKS? w2. w3 grobnik",
        "fine words. " * 500,
        None,
        "...",
    ]
    rows = index_by_key(model.score(documents(spark, unseen_texts)), "doc_id")
    assert [sentence[:2] for sentence in rows[0].offending] == [
        (13, "You GROBNIKS?"),
        (31, "w3 grobnik"),
    ]
    assert rows[0].n_sentences == 4
    assert 1 - rows[0].score == pytest.approx(
        np.prod([1 - sentence.score for sentence in rows[0].offending]), 0.01
    )
    assert rows[1].score < 0.2 and rows[1].offending == []
    assert rows[2][2:] == rows[3][2:] == (0.0, 0, [])


def fit_with_more_toxic_texts(spark, extra_texts):
    """Fit a toxicity model on 400 short texts (20 toxic) plus `extra_texts`, all labelled toxic."""
    rng = random.Random(8)
    toxic_flags = [int(i % 20 == 0) for i in range(400)]
    texts = [
        f"{generate_text(rng, 12, 50)}. w1{' grobnik' * is_toxic}"
        for is_toxic in toxic_flags
    ]
    labels = make_labels_df(spark, toxic_flags + [1] * len(extra_texts), "toxic")
    return fit_toxicity(documents(spark, texts + extra_texts), labels)


def generate_long_text(n_words):
    rng = random.Random(9)
    return " ".join(
        "".join(rng.choices("acdefhjlmpqstuvxyz", k=10)) for _ in range(n_words)
    )


def test_duplicate_toxic_texts_count_once_in_training(spark):
    baseline_model, duplicates_model = (
        fit_with_more_toxic_texts(spark, [generate_long_text(4000)] * n)
        for n in (1, 200)
    )
    rows = index_by_key(
        duplicates_model.score(documents(spark, ["w2 grobnik", "w2 w3"])), "doc_id"
    )
    assert rows[0].score > 0.8 and rows[1].score < 0.2
    assert np.array_equal(duplicates_model.features, baseline_model.features)
    assert duplicates_model.weights == pytest.approx(baseline_model.weights, abs=1e-3)


def test_keeps_all_significant_features_regardless_of_rank(spark):
    model = fit_with_more_toxic_texts(
        spark, [f"{generate_long_text(4000)} {i}" for i in range(25)]
    )
    rows = index_by_key(
        model.score(documents(spark, ["w2 grobnik", "w2 w3"])), "doc_id"
    )
    assert rows[0].score > 0.8 and rows[1].score < 0.2
    assert len(model.features) > 25_000
