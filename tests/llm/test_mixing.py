import math
from collections import Counter

import pytest

from duecast.functions.expressions import create_small_dataframe
from duecast.llm import mixing
from duecast.llm.queries import read_table, source_mix
from duecast.operators import joins
from tests.llm.corpora import split_words
from tests.support import index_by_key, get_physical_plan

SOURCES_DDL = "source string, n_rows long, source_size long"


def reference_mixing_targets(sizes, weights, total):
    """Compute weighted targets, capping each at twice its source size and redistributing the excess."""
    total_weight = sum(weights[name] for name in sizes)
    shares = {name: total * weights[name] / total_weight for name in sizes}
    capped = {name: 2 * size for name, size in sizes.items() if shares[name] > 2 * size}
    if not capped:
        return shares
    uncapped = {name: size for name, size in sizes.items() if name not in capped}
    return capped | reference_mixing_targets(
        uncapped, weights, total - sum(capped.values())
    )


def test_source_mix_matches_reference(spark, medium_corpus):
    docs = read_table(spark, medium_corpus, "documents").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    targets = reference_mixing_targets(sizes, weights, 1.5 * sizes.total())
    rows = index_by_key(source_mix(spark, medium_corpus), "doc_id")
    for doc in docs:
        row = rows[doc.doc_id]
        rate = targets[doc.source] / sizes[doc.source]
        assert (row.size, row.source_size) == (
            len(split_words(doc.text)),
            sizes[doc.source],
        )
        assert row.target == pytest.approx(targets[doc.source])
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "B", "a", "￿", "🙂", None]
    sources_df = create_small_dataframe(
        spark, [(name, 1, 1) for name in reversed(names)], SOURCES_DDL
    )
    rows = index_by_key(mixing.with_cyclic_weights(sources_df, (5, 2, 1)), "source")
    assert [rows[name].weight for name in names] == [5, 2, 1, 5, 2, 1]


@pytest.mark.parametrize(
    "volume, expected",
    [(1.0, [20, 200, 880, 0, 0]), (9.0, [20, 200, 1780, 0, 0]), (0.0, [0, 0, 0, 0, 0])],
)
def test_excess_is_redistributed_until_no_source_exceeds_cap(spark, volume, expected):
    sizes = {"tiny": 10, "small": 100, None: 890, "unwanted": 100, "blank": 0}
    sources_df = create_small_dataframe(
        spark, [(name, 1, size) for name, size in sizes.items()], SOURCES_DDL
    )
    weighted_df = mixing.with_weights(
        sources_df, {"tiny": 20, "small": 2, None: 1, "blank": 4}
    )
    plan = index_by_key(mixing.plan_mix(weighted_df, volume, max_repeats=2), "source")
    assert [plan[name].target for name in sizes] == pytest.approx(expected)


def test_mix_meets_targets_deterministically_without_shuffle(spark, monkeypatch):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7)) AS text",
        "nullif(string(id % 3), '2') AS source",
    )
    sources_df = mixing.with_weights(
        mixing.compute_source_sizes(docs_df), {"0": 1, "1": 4, None: 7}
    )
    plan_df = mixing.plan_mix(sources_df, volume=1.5)
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    sampled_sizes = {
        row.source: row.source_size
        for row in mixing.compute_source_sizes(mixed_df).collect()
    }
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in plan_df.collect()}, rel=0.04
    )

    sampled_keys = set(index_by_key(mixed_df, "doc_id", "copy_no"))
    assert (
        set(
            index_by_key(
                mixing.apply_mix(docs_df, plan_df, seed=1), "doc_id", "copy_no"
            )
        )
        != sampled_keys
    )
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 2)
    assert (
        set(
            index_by_key(
                mixing.apply_mix(docs_df.repartition(5), plan_df), "doc_id", "copy_no"
            )
        )
        == sampled_keys
    )
