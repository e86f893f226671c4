"""Test ranking, sampling, holdout splits and folds against brute-force results and invariants."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from duecast.functions.expressions import create_small_dataframe
from duecast.operators.ranking import running_totals
from duecast.operators.sampling import (
    with_random_order,
    sample_exact,
    split_by_loan,
    with_undersampling_flag,
    with_folds,
    with_holdout_split,
)
from duecast.operators.segments import (
    PROVISIONS_SEGMENT,
    STATIC_SEGMENT,
    VARIABLE_SEGMENT,
)
from tests.books import FEBRUARY, JANUARY, MARCH
from tests.support import session_conf

SAMPLE_COLUMNS = ["label_month", "loanid", "segment", "pay_status"]


def labelled_rows(spark, class_counts):
    """Build a DataFrame with the given (payer, default) counts per segment, three months per loan."""
    labels = [
        (segment, label)
        for segment, counts in class_counts.items()
        for label, count in enumerate(counts)
        for _ in range(count)
    ]
    rows = [
        ((JANUARY, FEBRUARY, MARCH)[i % 3], f"{i // 3:024x}", *segment_label)
        for i, segment_label in enumerate(labels)
    ]
    schema = "label_month date, loanid string, segment string, pay_status int"
    return create_small_dataframe(spark, rows, schema)


def collect_split_assignments(df, seed=42, test_percent=30):
    assigned_df = with_folds(
        with_undersampling_flag(
            with_holdout_split(with_random_order(df, seed), test_percent)
        ),
        5,
    )
    return sorted(
        assigned_df.select(*SAMPLE_COLUMNS, "split", "is_kept", "fold").collect()
    )


def assert_representative(sample, population):
    """Assert that month and label proportions are within five standard errors of the population's."""
    for column in ("label_month", "pay_status"):
        for value, count in Counter(row[column] for row in population).items():
            expected = count / len(population)
            actual = sum(row[column] == value for row in sample) / len(sample)
            assert abs(actual - expected) <= 5 * math.sqrt(
                expected * (1 - expected) / len(sample)
            )


def assert_holdout_invariants(rows):
    for segment in {row.segment for row in rows}:
        segment_rows = [row for row in rows if row.segment == segment]
        test_rows = [row for row in segment_rows if row.split == "test"]
        assert len(test_rows) == -(-3 * len(segment_rows) // 10)
        assert_representative(test_rows, segment_rows)


def assert_undersampling_invariants(rows):
    assert not any(row.is_kept for row in rows if row.split == "test")
    train_counts = Counter(
        (row.segment, row.pay_status) for row in rows if row.split == "train"
    )
    sampled_counts = Counter(
        (row.segment, row.pay_status) for row in rows if row.is_kept
    )
    for (segment, label), count in train_counts.items():
        minority_count = min(train_counts[segment, 0], train_counts[segment, 1])
        quota = {
            PROVISIONS_SEGMENT: count,
            VARIABLE_SEGMENT: minority_count,
            STATIC_SEGMENT: 10 * minority_count,
        }[segment] or count
        assert sampled_counts[segment, label] == min(count, quota)


def assert_fold_invariants(rows):
    counts = Counter((row.segment, row.pay_status, row.fold) for row in rows)
    assert {fold for _, _, fold in counts} <= set(range(5))
    for segment, label, _ in counts:
        fold_sizes = [counts[segment, label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_running_totals_are_exact_when_group_spans_partitions(spark):
    rng = random.Random(1)
    desks = [
        rng.choice(["hot", "hot", None, f"desk {rng.randrange(40)}"])
        for _ in range(4000)
    ]
    rows = [(desk, rng.choice([0.5, rng.random()]), i) for i, desk in enumerate(desks)]
    df = create_small_dataframe(spark, rows, "desk string, score double, id long")
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = running_totals(
            df, ["desk"], [desc("score"), "id"], {"ids": "id"}
        ).collect()

    assert len(result) == len(rows)
    for desk in {row[0] for row in rows}:
        desk_rows = sorted(
            (row for row in result if row.desk == desk), key=lambda r: (-r.score, r.id)
        )
        assert [row.ids for row in desk_rows] == list(
            accumulate(row.id for row in desk_rows)
        )
        assert {row.ids_total for row in desk_rows} == {desk_rows[-1].ids}


@pytest.mark.parametrize(
    "classes",
    [
        {
            PROVISIONS_SEGMENT: (700, 301),
            VARIABLE_SEGMENT: (900, 100),
            STATIC_SEGMENT: (3000, 60),
        },
        {
            PROVISIONS_SEGMENT: (1, 0),
            VARIABLE_SEGMENT: (10, 200),
            STATIC_SEGMENT: (50, 20),
        },
        {VARIABLE_SEGMENT: (40, 0), STATIC_SEGMENT: (0, 2)},
    ],
    ids=["typical", "defaults in the majority", "a class is absent"],
)
def test_holdout_undersampling_and_folds_have_exact_sizes(spark, classes):
    rows = collect_split_assignments(labelled_rows(spark, classes))
    assert len(rows) == sum(map(sum, classes.values()))
    assert_holdout_invariants(rows)
    assert_undersampling_invariants(rows)
    assert_fold_invariants(rows)
    assert_fold_invariants([row for row in rows if row.is_kept])


def test_split_assignments_depend_on_seed_not_partitioning(spark):
    df = labelled_rows(spark, {VARIABLE_SEGMENT: (900, 100), STATIC_SEGMENT: (500, 20)})
    baseline = collect_split_assignments(df)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_split_assignments(df.orderBy(desc("loanid")).repartition(7))
            == baseline
        )
    assert collect_split_assignments(df, seed=43) != baseline


def test_sample_has_exact_size_and_contains_smaller_samples(spark):
    df = labelled_rows(spark, {VARIABLE_SEGMENT: (5000, 1000)})
    small, large, population = (
        sample_exact(df, n, 42).collect() for n in (10, 1000, 9000)
    )
    assert [len(small), len(large), len(population)] == [10, 1000, 6000]
    assert set(small) < set(large) < set(population)
    assert_representative(large, population)


def test_split_by_loan_is_stable_when_rows_are_added(spark):
    def collect_loan_splits(n_rows):
        split_df = split_by_loan(
            labelled_rows(spark, {STATIC_SEGMENT: (n_rows, 0)}), 30, seed=42
        )
        return set(split_df.select("loanid", "split").collect())

    loan_splits = collect_loan_splits(9000)
    assert len(loan_splits) == 3000
    assert abs(
        sum(row.split == "test" for row in loan_splits) - 900
    ) <= 2.5 * math.sqrt(3000)
    assert collect_loan_splits(100) < loan_splits
