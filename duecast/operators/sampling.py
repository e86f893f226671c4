"""Deterministic samples, holdout splits and cross-validation folds of exact sizes.

Random values come from a seeded hash of each row's key. Results are therefore independent of
partitioning, and a task retried after an executor failure selects the same rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from duecast.functions.expressions import with_columns
from duecast.functions.label_calendar import KEY
from duecast.operators.labels import LABEL
from duecast.operators.ranking import running_totals
from duecast.operators.segments import UNDERSAMPLING_RATIOS
from duecast.sources.scratch import materialize

SLICES_PER_PARTITION = 8


def uniform(seed: int, *columns: str) -> Column:
    """Return a uniform value from 0 to 1 that depends only on the seed and `columns`."""
    return xxhash64(lit(seed), *columns) / 2.0**64 + 0.5


def sample_exact(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer, with the sampling order as `place`.

    Any prefix of a sample is itself a smaller sample. To limit the shuffle, rows are pre-filtered
    by a threshold on their random value, which is doubled until enough rows pass.
    """
    # The constant puts all rows in one group and salts the hash, so that the sample is independent
    # of a later `with_random_order`.
    salted = df.withColumn("purpose", lit("sample"))
    random_value = uniform(seed, "purpose", *KEY)
    threshold = (1.1 * size + 100) / max(df.count(), 1)
    while threshold < 1 and salted.filter(random_value <= threshold).count() < size:
        threshold *= 2
    ranked = _shuffle_within_groups(
        salted.filter(random_value <= threshold),
        ["purpose"],
        random_value,
        {"place": "1"},
    )
    return ranked.filter(col("place") <= size).drop("purpose", "place_total")


def split_by_loan(df: DataFrame, test_percent: int, seed: int) -> DataFrame:
    """Add a train/test `split` that holds out whole loans, based on a seeded hash of `loanid`."""
    is_held_out = uniform(seed, "loanid") < test_percent / 100
    return df.withColumn("split", when(is_held_out, "test").otherwise("train"))


def with_random_order(df: DataFrame, seed: int) -> DataFrame:
    """Rank each segment's rows randomly, as the basis for holdout, undersampling and folds.

    Adds `place` (row number in the segment), `place_total` (segment size), `defaults` (running
    count of defaults) and `class_place` (row number among the segment's rows with the same label).
    """
    ranked = _shuffle_within_groups(
        df, ["segment"], uniform(seed, *KEY), {"place": "1", "defaults": LABEL}
    )
    return with_columns(
        ranked, class_place=f"IF({LABEL} = 1, defaults, place - defaults)"
    )


def with_holdout_split(ranked: DataFrame, test_percent: int) -> DataFrame:
    """Add `split`: the last `test_percent` of each segment, rounded up, are its test rows."""
    n_train = f"place_total * {100 - test_percent} DIV 100"
    return with_columns(
        ranked, n_train=n_train, split=f"IF(place <= {n_train}, 'train', 'test')"
    )


def with_undersampling_flag(split_df: DataFrame) -> DataFrame:
    """Add `is_kept`: the training rows retained after undersampling each segment's majority class.

    The input is materialized first, partitioned by segment, so that its rows are ranked only once.
    """
    materialized = materialize(split_df, partition_by="segment")
    # The running totals on a segment's last training row give its training class counts.
    minority_counts = materialized.filter("place = n_train").selectExpr(
        "segment", "least(defaults, place - defaults)"
    )
    is_kept = "split = 'train'"
    for segment, n_minority in minority_counts.collect():
        if max_per_class := n_minority * (UNDERSAMPLING_RATIOS[segment] or 0):
            is_kept += (
                f" AND (segment != '{segment}' OR class_place <= {max_per_class})"
            )
    return with_columns(materialized, is_kept=is_kept)


def with_folds(ranked: DataFrame, num_folds: int) -> DataFrame:
    """Add `fold`, assigned round-robin per class so that undersampled rows are also stratified."""
    return with_columns(ranked, fold=f"int((class_place - 1) % {num_folds})")


def _shuffle_within_groups(
    df: DataFrame, by: Sequence[str], random_value: Column, weights: Mapping[str, str]
) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_no = floor(col("draw") * (SLICES_PER_PARTITION * num_partitions))
    randomized = df.withColumn("draw", random_value)
    return running_totals(randomized, by, ["draw", *KEY], weights, slice_no).drop(
        "draw"
    )
