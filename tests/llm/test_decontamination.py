import random
import re

import numpy as np
import pytest

from duecast.functions.expressions import create_small_dataframe
from duecast.llm.decontamination import decontaminate, find_contamination
from duecast.llm.queries import benchmark_contamination
from duecast.llm.words import RollingHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key, get_physical_plan


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_contamination(text, items, window):
    def tokenise(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        width = min(window, len(item))
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if width
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def extract_contamination_result(row):
    matched_positions = [
        pos for start, length in row.spans for pos in range(start, start + length)
    ]
    return row.n_words, matched_positions, row.item_ids


def test_query_matches_reference_sql(spark, small_corpus):
    expected = run_reference_query(small_corpus, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, small_corpus), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 900])
def test_matches_brute_force_with_single_or_multiple_broadcasts(spark, broadcast_bytes):
    rng = random.Random(3)
    items = [
        (item_id, generate_text(rng, rng.randint(2, 9), 5)) for item_id in range(5, 14)
    ]
    items += [items[0], (20, None), (21, "?!"), (None, "w9 w9"), (5, "É, ß")]
    texts = [
        *EDGE_CASE_TEXTS,
        "W9...w9",
        *[generate_text(rng, rng.randint(1, 60), 5) for _ in range(40)],
    ]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), 4, broadcast_bytes
    )
    rows = index_by_key(result_df, "doc_id")
    assert [extract_contamination_result(rows[i]) for i in range(len(texts))] == [
        brute_force_contamination(t, items, 4) for t in texts
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        RollingHash, "hashes", lambda self, starts, _: np.zeros(len(starts), np.uint64)
    )
    docs = documents(spark, ["a b c", "b a"])
    benchmark = make_benchmark_df(spark, [(1, "b c"), (2, "c d")])
    rows = index_by_key(find_contamination(docs, benchmark), "doc_id")
    assert [
        extract_contamination_result(rows[0]),
        extract_contamination_result(rows[1]),
    ] == [(3, [1, 2], ["1"]), (2, [], [])]


def test_removes_documents_or_spans_without_shuffle(spark):
    docs = documents(spark, ["Voilà: Who WROTE\nit? Fin.", "who", "wrote it", None])
    benchmark = make_benchmark_df(spark, [(1, "who wrote it")])
    clean_df = decontaminate(docs, benchmark)
    assert sorted(index_by_key(clean_df, "doc_id")) == [1, 2, 3]
    assert "Exchange" not in get_physical_plan(clean_df)
    cleaned_texts = dict(decontaminate(docs, benchmark, remove="spans").collect())
    assert cleaned_texts == {0: "Voilà: ? Fin.", 1: "who", 2: "wrote it", 3: None}


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert_same_rows(decontaminate(docs, make_benchmark_df(spark, [])), docs)
