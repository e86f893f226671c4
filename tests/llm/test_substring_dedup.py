import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm.fm_index import FMIndex
from duecast.llm.queries import repeated_passages
from duecast.llm.substring_dedup import remove_repeated_passages
from duecast.llm.wavelet_tree import WaveletTree
from duecast.llm.words import counts_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    documents,
    generate_text,
    make_docs_df,
    split_words,
)
from tests.support import assert_same_rows, index_by_key, get_physical_plan


def symbol_texts_strategy(max_symbol):
    return st.lists(
        st.lists(st.integers(1, max_symbol), max_size=25), min_size=1, max_size=6
    )


def flatten_texts(texts):
    return np.array(sum(texts, []), np.int64), counts_to_offsets(
        [len(text) for text in texts]
    )


def reference_substring_dedup(texts, window):
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_positions]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=140))
def test_wavelet_tree_ranks_match_linear_scan(sequence):
    symbols = np.arange(max(sequence) + 1)
    positions = np.repeat(np.arange(len(sequence) + 1)[:, None], len(symbols), axis=1)
    expected = [
        [
            sum(s < symbol for s in sequence) + sequence[:position].count(symbol)
            for symbol in symbols
        ]
        for position in positions[:, 0]
    ]
    assert (
        WaveletTree(np.array(sequence)).sorted_places(symbols, positions).tolist()
        == expected
    )


def test_wavelet_tree_compresses_low_entropy_input():
    rng = np.random.default_rng(0)
    uniform = rng.integers(0, 1024, 50_000)
    skewed = rng.geometric(0.5, 50_000) - 1
    skewed[:1024] = np.arange(1024)
    assert WaveletTree(skewed).bit_bytes < 0.4 * WaveletTree(uniform).bit_bytes


@settings(deadline=None, database=None)
@given(symbol_texts_strategy(3), symbol_texts_strategy(4), st.integers(1, 3))
def test_matching_statistics_match_brute_force(indexed_texts, queries, min_count):
    counts = Counter(
        tuple(t[start:end])
        for t in indexed_texts
        for end in range(len(t) + 1)
        for start in range(end)
    )
    expected = [
        sum(
            counts[tuple(query[start : end + 1])] >= min_count
            for end in range(start, len(query))
        )
        for query in queries
        for start in range(len(query))
    ]
    actual = FMIndex(*flatten_texts(indexed_texts)).matching_statistics(
        *flatten_texts(queries), np.full(6, min_count)
    )
    assert actual.tolist() == expected


def test_repeated_passages_match_reference_sql(spark, small_corpus):
    report_df = repeated_passages(spark, small_corpus)
    assert get_physical_plan(report_df).count(") ArrowEvalPython") == 1
    assert_same_rows(report_df, run_reference_query(small_corpus, "repeated_passages"))


@pytest.mark.parametrize(
    "window, vocabulary, shard_words", [(9, 3, 600), (35, 900, 2000)]
)
def test_dedup_matches_brute_force_with_many_shards_and_hot_anchors(
    spark, spread_out, window, vocabulary, shard_words
):
    rng = random.Random(window)
    common_passage = generate_text(rng, window + 3, 10**6)
    short_passage = generate_text(rng, window - 1, 10**6)

    def pad_with_random_text(passage):
        return "\n".join(
            [
                generate_text(rng, rng.randint(0, 50), vocabulary),
                passage,
                generate_text(rng, 9),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *[pad_with_random_text(common_passage) for _ in range(40)],
        pad_with_random_text(short_passage),
        pad_with_random_text(short_passage),
    ]
    texts += [
        "ha " * window,
        "ho " * (window + 1),
        "a b c " * 70,
        texts[9],
        common_passage.upper(),
    ]
    rows = index_by_key(
        remove_repeated_passages(documents(spark, texts), window, shard_words), "doc_id"
    )
    assert [split_words(rows[i].text) for i in range(len(texts))] == list(
        reference_substring_dedup(texts, window)
    )


def test_preserves_remaining_text_and_does_not_count_duplicate_rows_as_repeats(spark):
    docs_df = make_docs_df(
        spark, [(1, "É\ta b c\n\nz"), (2, "a  b c"), (3, "p q r s"), (3, "p q r s")]
    )
    assert sorted(
        map(tuple, remove_repeated_passages(docs_df, window=3).collect())
    ) == [
        (1, "É\t\n\nz", 5, [(1, 3)]),
        (2, "", 3, [(0, 3)]),
        *[(3, "p q r s", 4, [])] * 2,
    ]
