import random
import re

from duecast.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    compute_text_keys,
)
from duecast.llm.queries import exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    documents,
    make_docs_df,
)
from tests.support import assert_same_rows, index_by_key


def test_query_matches_reference_sql(spark, small_corpus):
    assert_same_rows(
        exact_duplicates(spark, small_corpus),
        run_reference_query(small_corpus, "exact_duplicates"),
    )


def test_matches_brute_force_with_small_blocks_and_skewed_group(spark, spread_out):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé \n", k=rng.randint(0, 7))) for _ in range(900)]
    texts += [*EDGE_CASE_TEXTS[:-1], *["the same"] * 450]
    rng.shuffle(texts)
    normalised_texts = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    rows = index_by_key(
        mark_exact_duplicates(documents(spark, texts), block_bytes=3), "doc_id"
    )
    for doc_id, text in enumerate(normalised_texts):
        first_id = normalised_texts.index(text)
        assert rows[doc_id][2:] == (
            first_id,
            normalised_texts.count(text),
            first_id == doc_id,
        )


def test_each_level_halves_key_count_and_padding_does_not_collide(spark):
    texts = ["ab", "abab", "ababab", "abababab", "ababababa"]
    rows = index_by_key(
        compute_text_keys(documents(spark, texts), block_bytes=2), "doc_id"
    )
    assert [rows[doc_id].level for doc_id in range(5)] == [0, 1, 2, 2, 3]
    assert rows[2].name != rows[3].name


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark):
    docs = make_docs_df(
        spark, [(None, "a b"), (7, "a\tb"), (7, "a\tb"), (7, "c"), (None, "d")]
    )
    deduplicated_rows = drop_exact_duplicates(docs).collect()
    assert sorted(map(tuple, deduplicated_rows), key=str) == [
        (7, "a\tb"),
        (7, "c"),
        (None, "d"),
    ]
