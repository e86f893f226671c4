import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from duecast.functions.expressions import create_small_dataframe
from duecast.llm.components import connected_components
from duecast.llm.pigeonring import PigeonringConfig, find_spanning_edges
from duecast.llm.queries import near_duplicates, read_table
from duecast.llm.simhash import drop_near_duplicates, fingerprint
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import index_by_key


def reference_simhash(text):
    words = [word.lower() for word in split_words(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints: dict) -> dict:
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= 4 and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_near_duplicates_match_brute_force(spark, small_corpus):
    texts = dict(
        read_table(spark, small_corpus, "documents").select("doc_id", "text").collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = {
        i: (i, f"{fingerprints[i]:016x}", min_id)
        for i, min_id in reference_connected_components(fingerprints).items()
    }
    assert index_by_key(near_duplicates(spark, small_corpus), "doc_id") == expected


def test_fingerprint_handles_edge_cases_short_texts_and_ties(spark):
    texts = [*EDGE_CASE_TEXTS, "One", "a B\n c d", "a b c d e", "a a a a a a b"]
    fingerprints = dict(
        documents(spark, texts).select("doc_id", fingerprint(col("text"))).collect()
    )
    assert [fingerprints[i] % 2**64 for i in range(len(texts))] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(4, 5, 3),
        PigeonringConfig(4, 10, 8),
        PigeonringConfig(3, 6, 6),
        PigeonringConfig(0, 1, 1),
    ],
)
def test_key_and_chain_filters_have_no_false_negatives(ring):
    flipped_bits = [
        bits
        for distance in range(ring.max_distance + 1)
        for bits in combinations(range(0, 64, 2), distance)
    ]
    xor_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    assert ring.has_chain(xor_masks).all()
    assert (
        (xor_masks[:, None] & np.array(ring.keys(), np.uint64) == 0).any(axis=1).all()
    )


def test_chain_filter_prunes_most_false_positive_candidates():
    ring = PigeonringConfig()
    rng = np.random.default_rng(0)
    xor_masks = rng.integers(0, 2**64, 70, np.uint64) & ~np.array(
        ring.keys(), np.uint64
    )
    assert ring.has_chain(xor_masks).mean() < 0.05


def test_bucket_slicing_preserves_connectivity_of_dense_clusters_and_paths(
    spark, spread_out
):
    rng = random.Random(8)

    def flip_random_bits(value, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(63), rng.randint(1, max_flips))
        )

    fingerprints = [flip_random_bits(-12345, 6) for _ in range(250)] + [
        rng.getrandbits(63)
    ]
    for _ in range(80):
        fingerprints.append(flip_random_bits(fingerprints[-1], 5))
    fingerprints = set(fingerprints)
    edges_df = find_spanning_edges(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"),
        PigeonringConfig(),
        slice_size=8,
    )
    components = dict(connected_components(edges_df).collect())
    assert {
        v: components.get(v, v) for v in fingerprints
    } == reference_connected_components({v: v for v in fingerprints})


def test_drop_near_duplicates_keeps_lowest_doc_id_per_cluster(spark):
    base_text = generate_text(random.Random(1), 3000)
    other_text = generate_text(random.Random(2), 3000)
    docs_df = documents(
        spark, [other_text, base_text + " coda", base_text.upper(), base_text, None, ""]
    )
    assert sorted(
        index_by_key(drop_near_duplicates(docs_df.union(docs_df)), "doc_id")
    ) == [0, 1, 4]
