"""Correlations between model inputs, and detection of redundant features.

Pairwise products are computed only for numeric inputs. An indicator is 1 on the rows of one
category, so its correlations can be derived from per-category counts and means.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, try_divide

from duecast.functions.expressions import with_columns, named_columns, union_by_name
from duecast.operators.encoding import Encoder, is_tier_indicator
from duecast.sources.scratch import materialize

# Correlations below this threshold are treated as floating-point noise.
EPSILON = 1e-8
PAIR_KEY = ["segment", "feature_no_a", "feature_no_b"]
# Sentinel `mark` for the segment-level rows in the per-indicator statistics.
_ALL_ROWS_MARK = 0

_STAT_COLUMNS = ("n", "total", "centre", "squares", "low", "high")
_STATS_SCHEMA = "segment string, mark int, no int, " + ", ".join(
    f"{name} double" for name in _STAT_COLUMNS
)
_MOMENTS_SCHEMA = """
    segment string, feature_no_a int, feature_no_b int, n double, products double,
    mean_a double, squares_a double, low_a double, high_a double,
    mean_b double, squares_b double, low_b double, high_b double"""


def compute_correlations(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute the absolute Pearson correlation of each input pair per `segment` of encoded rows.

    Each pair has `feature_no_a` < `feature_no_b` and uses the rows where both inputs are non-null.
    `abs_corr` is null if either input is constant over those rows.
    """
    stats_df = _compute_indicator_stats(rows)
    pairs_df = with_columns(
        _explode_inputs_by_segment(stats_df, encoder), feature_no_b="feature_no"
    ).selectExpr(
        "segment", "explode(sequence(1, feature_no_b)) AS feature_no_a", "feature_no_b"
    )
    pairs_df = pairs_df.filter("feature_no_a < feature_no_b")
    return pairs_df.join(
        _compute_pair_correlations(rows, stats_df, pairs_df, encoder), PAIR_KEY, "left"
    )


def find_redundant_features(
    rows: DataFrame, encoder: Encoder, limit: float
) -> DataFrame:
    """Find, per `segment` and input, the first earlier input with `abs_corr` above `limit`.

    An input with such a `partner_no` is flagged `is_dropped`, even if the partner is dropped too.
    Tier indicators are never dropped.

    The absolute correlation of two mutually exclusive indicators is the geometric mean of their
    odds. Besides co-occurring pairs, it is therefore enough to check pairs in which one indicator
    has odds of at least `limit`. A categorical feature has at most 1 + 1 / `limit` such categories.
    """
    stats_df = _compute_indicator_stats(rows)
    counts = _get_indicator_counts(stats_df)
    frequent_df = counts.filter(f"n >= {limit}D * (n_all - n)").selectExpr(
        "segment", "mark AS common"
    )
    candidates_df = counts.join(broadcast(frequent_df), "segment").filter(
        "mark != common"
    )
    pairs_df = candidates_df.selectExpr(
        "segment", "least(mark, common)", "greatest(mark, common)"
    ).toDF(*PAIR_KEY)
    partners_df = (
        _compute_pair_correlations(rows, stats_df, pairs_df, encoder)
        .filter(col("abs_corr") > limit)
        .groupBy("segment", col("feature_no_b").alias("feature_no"))
        .agg(*named_columns(partner_no="min(feature_no_a)"))
    )
    is_dropped = (col("partner_no").isNotNull() & ~is_tier_indicator()).alias(
        "is_dropped"
    )
    result_df = _explode_inputs_by_segment(stats_df, encoder).join(
        partners_df, ["segment", "feature_no"], "left"
    )
    return result_df.select(
        "segment", "feature_no", "feature", "partner_no", is_dropped
    )


def _compute_indicator_stats(rows: DataFrame) -> DataFrame:
    """Materialize statistics of each numeric input per segment and `mark`; input 0 counts rows.

    Values are shifted by those of one row to avoid losing precision when the mean is large and the
    variance small. A segment's variance is its within-batch plus its between-batch variance.
    """
    sample_values = [
        value for row in rows.select("inputs").take(1) for value in row.inputs
    ]
    origin = np.nan_to_num(np.array(sample_values, float), posinf=0, neginf=0)
    batch_stats_df = rows.select("segment", "marks", "inputs").mapInArrow(
        _make_stats_aggregator(origin), _STATS_SCHEMA
    )
    group_keys = ["segment", "mark", "no"]
    # Only segment-level rows have a `centre`, so per-indicator sums are combined before the shuffle.
    partials_df = batch_stats_df.groupBy(*group_keys, "centre").agg(
        *named_columns(n="sum(n)", total="sum(total)", squares="sum(squares)"),
        *named_columns(low="min(low)", high="max(high)"),
    )
    mean = try_divide(
        *[F.sum(name).over(Window.partitionBy(*group_keys)) for name in ("total", "n")]
    )
    variance_expr = (
        "IF(min(low) < max(high), sum(squares + n * offset * offset) / sum(n), NULL)"
    )
    aggregates = named_columns(
        n="sum(n)", mean="try_divide(sum(total), sum(n))", variance=variance_expr
    )
    partials_df = partials_df.withColumn("offset", col("centre") - mean)
    return materialize(partials_df.groupBy(*group_keys).agg(*aggregates))


def _make_stats_aggregator(
    origin: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function reducing each batch to one row per segment, mark and input."""
    width = len(origin) + 1

    def build_stats_batch(
        segment: str, marks: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        size = len(marks) * width
        return pa.record_batch(
            {
                "segment": pa.repeat(segment, size),
                "mark": np.repeat(marks, width).astype(np.int32),
                "no": np.tile(np.arange(width, dtype=np.int32), len(marks)),
                **dict.fromkeys(_STAT_COLUMNS, pa.nulls(size, pa.float64())),
                **{name: values.ravel() for name, values in columns.items()},
            }
        )

    def aggregate_segment(
        segment: str, values: np.ndarray, is_valid: np.ndarray
    ) -> pa.RecordBatch:
        n = is_valid.sum(axis=0, dtype=float)
        total = values.sum(axis=0)
        batch_mean = total / np.maximum(n, 1)
        return build_stats_batch(
            segment,
            np.array([_ALL_ROWS_MARK]),
            n=n,
            total=total,
            centre=batch_mean,
            squares=np.square(values - batch_mean).sum(axis=0, where=is_valid),
            low=values.min(axis=0, where=is_valid, initial=np.inf),
            high=values.max(axis=0, where=is_valid, initial=-np.inf),
        )

    def aggregate_by_indicator(
        segment: str, values: np.ndarray, is_valid: np.ndarray, marks: pa.ListArray
    ) -> pa.RecordBatch:
        flat_marks = marks.flatten().to_numpy()
        unique_marks, counts = np.unique(flat_marks, return_counts=True)
        row_indices = marks.value_parent_indices().to_numpy()[
            np.argsort(flat_marks, kind="stable")
        ]
        n, total = np.empty((2, len(unique_marks), width))
        for i, group_indices in enumerate(np.split(row_indices, counts.cumsum())[:-1]):
            n[i], total[i] = is_valid[group_indices].sum(axis=0), values[
                group_indices
            ].sum(axis=0)
        return build_stats_batch(segment, unique_marks, n=n, total=total)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = batch["segment"].dictionary_encode()
            for code, segment in enumerate(segments.dictionary.to_pylist()):
                segment_batch = batch.filter(segments.indices.to_numpy() == code)
                flat_inputs = segment_batch["inputs"].flatten()
                shape = (len(segment_batch), len(origin))
                values = np.zeros((len(segment_batch), width))
                is_valid = np.ones((len(segment_batch), width), bool)
                is_valid[:, 1:] = (
                    flat_inputs.is_valid().to_numpy(zero_copy_only=False).reshape(shape)
                )
                values[:, 1:] = (
                    flat_inputs.to_numpy(zero_copy_only=False).reshape(shape) - origin
                )
                values[~is_valid] = 0
                yield aggregate_segment(segment, values, is_valid)
                yield aggregate_by_indicator(
                    segment, values, is_valid, segment_batch["marks"]
                )

    return aggregate_batches


def _join_segment_stats(stats_df: DataFrame) -> DataFrame:
    """Join each indicator's statistics to its segment's, which have one row per numeric input."""
    segment_stats_df = stats_df.filter(col("mark") == _ALL_ROWS_MARK).selectExpr(
        "segment", "no", "n AS n_all", "mean AS mean_all", "variance AS variance_all"
    )
    return stats_df.filter(col("mark") != _ALL_ROWS_MARK).join(
        broadcast(segment_stats_df), ["segment", "no"]
    )


def _get_indicator_counts(stats_df: DataFrame) -> DataFrame:
    return _join_segment_stats(stats_df.filter("no = 0")).select(
        "segment", "mark", "n", "n_all"
    )


def _explode_inputs_by_segment(stats_df: DataFrame, encoder: Encoder) -> DataFrame:
    segments = (
        stats_df.filter(f"mark = {_ALL_ROWS_MARK} AND no = 0")
        .select("segment")
        .collect()
    )
    segment_names = lit([row.segment for row in segments]).cast("array<string>")
    return encoder.inputs.withColumn("segment", explode(segment_names))


def _compute_pair_correlations(
    rows: DataFrame, stats_df: DataFrame, pairs_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Compute `abs_corr` for pairs with a numeric input, co-occurring indicators and `pairs_df`."""
    mixed_df = _join_segment_stats(stats_df.filter("no > 0")).selectExpr(
        "segment",
        "no AS feature_no_a",
        "mark AS feature_no_b",
        "abs(mean - mean_all) * sqrt(try_divide(n, (n_all - n) * variance_all)) AS strength",
    )
    numeric_df = _compute_numeric_correlations(rows, len(encoder.numeric))
    return with_columns(
        union_by_name(
            [
                numeric_df,
                mixed_df,
                _compute_indicator_correlations(
                    rows, _get_indicator_counts(stats_df), pairs_df
                ),
            ]
        ),
        abs_corr=f"""
            CASE WHEN isnan(strength) THEN NULL
                 WHEN strength < {EPSILON} THEN 0
                 WHEN strength > 1 THEN 1
                 ELSE strength END""",
    ).select(*PAIR_KEY, "abs_corr")


def _compute_indicator_correlations(
    rows: DataFrame, counts: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    cooccurrence_df = with_columns(
        rows.select("segment", "marks"), feature_no_a="explode(marks)", both="1D"
    )
    cooccurrence_df = with_columns(
        cooccurrence_df, feature_no_b="explode(marks)"
    ).filter("feature_no_a < feature_no_b")
    joint_df = union_by_name(
        [cooccurrence_df.drop("marks"), with_columns(pairs_df, both="0D")]
    )
    joint_df = joint_df.groupBy(*PAIR_KEY).agg(*named_columns(both="sum(both)"))
    for side in "ab":
        marginal_df = counts.toDF(
            "segment", f"feature_no_{side}", f"n_{side}", f"all_{side}"
        )
        joint_df = joint_df.join(marginal_df, ["segment", f"feature_no_{side}"])
    denominator = "sqrt(n_a * (all_a - n_a)) * sqrt(n_b * (all_b - n_b))"
    return joint_df.select(
        *PAIR_KEY,
        *named_columns(
            strength=f"try_divide(abs(all_a * both - n_a * n_b), {denominator})"
        ),
    )


def _compute_numeric_correlations(rows: DataFrame, width: int) -> DataFrame:
    """Correlate numeric inputs from per-partition moments, so the input rows are not shuffled."""
    moments_df = rows.select("segment", "inputs").mapInArrow(
        _make_moments_aggregator(width), _MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy(*PAIR_KEY)
    offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    abs_corr_expr = """
        IF(min(low_a) < max(high_a) AND min(low_b) < max(high_b),
           abs(try_divide(sum(products + n * offset_a * offset_b),
                          sqrt(sum(squares_a + n * offset_a * offset_a))
                          * sqrt(sum(squares_b + n * offset_b * offset_b)))),
           NULL)"""
    return (
        moments_df.withColumns(offsets)
        .groupBy(*PAIR_KEY)
        .agg(*named_columns(strength=abs_corr_expr))
    )


def _make_moments_aggregator(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function reducing each partition to moments per segment and pair.

    The function is a closure, so this package does not have to be installed on the executors.
    In every matrix, entry [a, b] describes column a over the rows where b is also non-null. Values
    are shifted by a value from the data to avoid losing precision when the mean is large and the
    variance small.
    """

    class Moments:
        def __init__(self, values: np.ndarray):
            self.origin = np.nan_to_num(np.fmin.reduce(values))
            self.n, self.sums, self.squares, self.products = np.zeros((4, width, width))
            self.low, self.high = np.full_like(self.n, np.inf), np.full_like(
                self.n, -np.inf
            )

        def add(self, values: np.ndarray) -> None:
            is_valid = ~np.isnan(values)
            shifted = np.where(is_valid, values - self.origin, 0.0)
            weights = is_valid.astype(float)
            self.n += weights.T @ weights
            self.sums += shifted.T @ weights
            self.squares += np.square(shifted).T @ weights
            self.products += shifted.T @ shifted
            has_missing = ~is_valid.all(axis=0)
            self.widen(values, ~has_missing)
            for column in np.flatnonzero(has_missing & is_valid.any(axis=0)):
                self.widen(values[is_valid[:, column]], [column])

        def widen(self, values: np.ndarray, paired_columns: Sequence[int]) -> None:
            min_values = np.fmin.reduce(values)
            max_values = np.fmax.reduce(values)
            self.low[:, paired_columns] = np.fmin(
                self.low[:, paired_columns], min_values[:, None]
            )
            self.high[:, paired_columns] = np.fmax(
                self.high[:, paired_columns], max_values[:, None]
            )

        def by_pair(self, segment: str) -> pa.RecordBatch:
            a, b = np.triu_indices(width, 1)
            means = self.sums / np.maximum(self.n, 1)
            column_stats = {
                "mean": means + self.origin[:, None],
                "squares": self.squares - self.sums * means,
                "low": self.low,
                "high": self.high,
            }
            return pa.record_batch(
                {
                    "segment": pa.repeat(segment, len(a)),
                    "feature_no_a": (a + 1).astype(np.int32),
                    "feature_no_b": (b + 1).astype(np.int32),
                    "n": self.n[a, b],
                    "products": (self.products - self.sums * means.T)[a, b],
                    **{
                        f"{name}_a": matrix[a, b]
                        for name, matrix in column_stats.items()
                    },
                    **{
                        f"{name}_b": matrix[b, a]
                        for name, matrix in column_stats.items()
                    },
                }
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_segment: dict[str, Moments] = {}
        for batch in batches:
            segments = batch["segment"].dictionary_encode()
            input_matrix = batch["inputs"].flatten().to_numpy(zero_copy_only=False)
            input_matrix = input_matrix.reshape(len(batch), width)
            for code, segment in enumerate(segments.dictionary.to_pylist()):
                values = input_matrix[segments.indices.to_numpy() == code]
                if segment not in moments_by_segment:
                    moments_by_segment[segment] = Moments(values)
                moments_by_segment[segment].add(values)
        for segment, moments in moments_by_segment.items():
            yield moments.by_pair(segment)

    return aggregate_partition
