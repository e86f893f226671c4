import math
import random
import zlib
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from duecast.llm.franchise import SamplerConfig
from duecast.llm.language_model import score_documents
from duecast.llm.queries import language_model_scores
from duecast.llm.seating import MAX_EXACT_CUSTOMERS, sample_table_counts, log_stirling
from tests.llm.corpora import run_reference_query, documents, generate_text
from tests.support import assert_same_rows, index_by_key

SHORT_CHAIN_OPTIONS = {"burn_in": 0, "samples": 2}


@cache
def stirling(customers, tables, discount):
    if customers == 0 or tables == 0:
        return float(customers == tables)
    existing_table_term = (customers - 1 - discount * tables) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def fit_and_score(spark, train_texts, eval_texts, sampler, **options):
    """Fit a model on `train_texts` and return the probability of each text in `eval_texts`."""
    docs = documents(spark, [*eval_texts, *train_texts])
    rows = index_by_key(
        score_documents(docs, col("doc_id") >= len(eval_texts), sampler, **options),
        "doc_id",
    )
    return {text: 10 ** rows[doc_id].score for doc_id, text in enumerate(eval_texts)}


def test_query_matches_unigram_sql_and_outperforms_it_on_holdout(spark, small_corpus):
    report = language_model_scores(spark, small_corpus).toArrow()
    doc_ids = report["doc_id"].to_pylist()
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in doc_ids],
        }
    )
    expected = run_reference_query(small_corpus, "unigram_scores", folds=folds)
    assert_same_rows(report.drop_columns(["score", "perplexity"]), expected)
    holdout = report.to_pandas().query("held_out")
    assert (
        holdout.score.sum() - holdout.base_score.sum()
    ) / holdout.n_tokens.sum() > 0.3
    assert np.allclose(holdout.perplexity, 10 ** (-holdout.score / holdout.n_tokens))


@pytest.mark.parametrize(
    "customers, rate, discount", [(2, 0.3, 0.5), (7, 2.0, 0.8), (60, 9.0, 0.3)]
)
def test_table_counts_match_exact_distribution_for_few_customers(
    customers, rate, discount
):
    n = 100_000
    samples = sample_table_counts(
        np.full(n, customers), np.full(n, rate), discount, np.random.default_rng(1)
    )
    weights = np.array(
        [stirling(customers, t, discount) * rate**t for t in range(customers + 1)]
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / n
    assert np.abs(frequencies - weights / weights.sum()).max() < 0.006


@pytest.mark.parametrize("customers", [65, MAX_EXACT_CUSTOMERS + 1, 900])
@pytest.mark.parametrize("discount", [0.2, 0.6, 0.85])
def test_table_counts_approximate_exact_mean_and_std_for_many_customers(
    customers, discount
):
    n, tables = 20_000, np.arange(customers + 1)
    for rate in (1e-3, 1.0, 20.0, 200.0, 1e5):
        log_weights = log_stirling(customers, discount)[customers] + tables * np.log(
            rate
        )
        weights = np.exp(log_weights - log_weights.max())
        mean = np.average(tables, weights=weights)
        std = np.sqrt(np.average((tables - mean) ** 2, weights=weights))
        rng = np.random.default_rng(2)
        samples = sample_table_counts(
            np.full(n, customers), np.full(n, rate), discount, rng
        )
        assert samples.mean() == pytest.approx(mean, rel=0.04)
        assert samples.std() == pytest.approx(std, rel=0.2, abs=0.02)


def test_sample_average_approximates_exact_posterior_predictive(spark):
    """With one word and the end token, all Chinese restaurant franchise seatings are enumerable."""
    discount, strength = 0.5, 2.0
    bigram_counts = {("^", "a"): 12, ("a", "a"): 12, ("a", "$"): 12}

    def seating_prob(customers, tables):
        weight = math.prod(stirling(c, t, discount) for c, t in zip(customers, tables))
        weight *= math.prod(strength + discount * i for i in range(sum(tables)))
        return weight / math.prod(strength + i for i in range(sum(customers)))

    def predictive_prob(word_customers, word_tables, customers, tables, parent_prob):
        new_table_weight = strength + discount * tables
        return (
            word_customers - discount * word_tables + new_table_weight * parent_prob
        ) / (strength + customers)

    total_weight, weighted_sums = 0.0, np.zeros(2)
    for t_start, t_repeat, t_end in product(
        *[range(1, c + 1) for c in bigram_counts.values()]
    ):
        bigram_weight = seating_prob([12], [t_start]) * seating_prob(
            [12, 12], [t_repeat, t_end]
        )
        for t_root_a, t_root_end in product(
            range(1, t_start + t_repeat + 1), range(1, t_end + 1)
        ):
            weight = (
                bigram_weight
                * seating_prob([t_start + t_repeat, t_end], [t_root_a, t_root_end])
                / 3 ** (t_root_a + t_root_end)
            )
            root_args = t_start + t_repeat + t_end, t_root_a + t_root_end, 1 / 3
            p_start = predictive_prob(
                12,
                t_start,
                12,
                t_start,
                predictive_prob(t_start + t_repeat, t_root_a, *root_args),
            )
            p_end = predictive_prob(
                12,
                t_end,
                24,
                t_repeat + t_end,
                predictive_prob(t_end, t_root_end, *root_args),
            )
            total_weight = total_weight + weight
            weighted_sums = weighted_sums + weight * np.array([p_start, p_end])

    sampler = SamplerConfig((discount,) * 2, (strength,) * 2, burn_in=1, samples=12)
    actual = fit_and_score(spark, ["a a"] * 12, ["a"], sampler)["a"]
    assert actual == pytest.approx(np.prod(weighted_sums / total_weight), rel=0.06)


def test_trigram_probabilities_match_hand_computed_values(spark):
    """Each token (a, b, end) occurs once, so the only seating has one customer per table."""
    sampler = SamplerConfig((0.5,) * 3, (1.0,) * 3, burn_in=0, samples=1)
    actual = fit_and_score(spark, ["a B"], ["A b", "z", None], sampler)
    p_unigram = (0.5 + 2.5 / 4) / 4
    p_oov = 2.5 / 4 / 4
    p_trigram = (0.5 + 1.5 * (0.5 + 1.5 * p_unigram) / 2) / 2
    expected = {
        "A b": p_trigram**3,
        "z": 0.75**2 * p_oov * p_unigram,
        None: 0.75**2 * p_unigram,
    }
    assert actual == pytest.approx(expected, rel=1e-6)


def test_sharded_scores_match_single_shard_with_skewed_word(spark, spread_out):
    rng = random.Random(4)
    train_texts = [generate_text(rng, 30, 12).replace(" ", " the ") for _ in range(150)]
    eval_texts = [*train_texts[:3], "the " * 20, generate_text(rng, 30, 14)]
    single_shard = fit_and_score(
        spark, train_texts, eval_texts, SamplerConfig(**SHORT_CHAIN_OPTIONS)
    )
    sharded = fit_and_score(
        spark,
        train_texts,
        eval_texts,
        SamplerConfig(**SHORT_CHAIN_OPTIONS),
        shard_tokens=1000,
    )
    assert np.log([*sharded.values()]) == pytest.approx(
        np.log([*single_shard.values()]), rel=0.04
    )


def test_scores_are_independent_of_partitioning_and_routing(spark):
    docs = documents(
        spark, [generate_text(random.Random(seed), 40, 20) for seed in range(200)]
    )
    sampler = SamplerConfig(burn_in=0, samples=1)
    expected_df = score_documents(docs.coalesce(1), None, sampler, shard_tokens=1000)
    assert_same_rows(
        score_documents(docs.repartition(4), None, sampler, 1000, fan_out=4),
        expected_df,
    )
