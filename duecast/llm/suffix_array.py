"""Distributed suffix array construction and repeat detection over sequences of line ids.

The input has one row per line: `DOC_KEY`, `line_no` and `line_id`. Line numbers may have gaps. A
*stretch* is a run of consecutive lines with no gap, and each suffix ends at the end of its stretch.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.functions.expressions import with_columns, union_by_name
from duecast.llm.documents import DOC_KEY, DOC_KEY_DDL
from duecast.llm.tables import materialise
from duecast.operators.joins import skew_aware_join

POSITION_KEY = [*DOC_KEY, "line_no"]
SOURCE_KEY = ["source_no", "source_hash", "source_line"]
_NO_LINE = -1
_BATCH_ROWS = 10_000
_PAIRS_DDL = (
    f"{DOC_KEY_DDL}, line_no int, path array<long>, length int, before long, "
    "source_no long, source_hash long, source_line int, at_least int, at_most int"
)


class _Suffix(NamedTuple):
    """A suffix array row. Rows compare by corpus position, as its fields come first and are unique."""

    doc_no: int
    doc_hash: int
    line_no: int
    path: list[int]
    length: int
    before: int


def with_rank(df: DataFrame, key: Sequence[str], fewest_rows: int = 1) -> DataFrame:
    """Replace the `key` columns of a materialised DataFrame with an order-preserving `rank`.

    Only distinct keys are sorted. Keys with fewer than `fewest_rows` rows are filtered out.
    """
    key_counts = df.groupBy(*key).agg(F.count("*").alias("n_rows"))
    sorted_keys = key_counts.where(col("n_rows") >= fewest_rows).orderBy(*key)
    ranks = materialise(
        sorted_keys.withColumn("new_rank", monotonically_increasing_id())
    )
    return (
        skew_aware_join(df, ranks, key).drop(*key).withColumnRenamed("new_rank", "rank")
    )


def build_suffix_array(lines: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling (Manber and Myers), breaking ties by position.

    Each iteration ranks a suffix's first 2n lines from the ranks of its first n and next n lines. A
    stretch leaves the loop once n reaches its length, so one long document does not force extra
    iterations on the others.

    Each row has the suffix's `POSITION_KEY`, its `length`, the id of the preceding line (`before`)
    and its `path`: the ranks of its first 1, 2, 4, ... lines, until the whole suffix is covered.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("line_no")
    stretch_window = Window.partitionBy(*DOC_KEY, "stretch_no")
    suffixes = lines.withColumn(
        "stretch_no", col("line_no") - row_number().over(doc_window)
    )
    suffixes = suffixes.select(
        *POSITION_KEY,
        col("line_id").alias("rank"),
        array("line_id").alias("path"),
        (F.max("line_no").over(stretch_window) - col("line_no") + 1).alias("length"),
        lag("line_id", 1, _NO_LINE)
        .over(stretch_window.orderBy("line_no"))
        .alias("before"),
        F.count("*").over(stretch_window).alias("stretch"),
    )
    finished = []
    for prefix_len in (1 << step for step in count()):
        next_rank = when(
            col("length") > prefix_len, lead("rank", prefix_len).over(doc_window)
        )
        rank_pairs = materialise(
            suffixes.withColumn("next_rank", next_rank.otherwise(_NO_LINE))
        )
        finished.append(
            rank_pairs.where(col("stretch") <= prefix_len).select(*_Suffix._fields)
        )
        unfinished = rank_pairs.where(col("stretch") > prefix_len)
        if unfinished.isEmpty():
            return union_by_name(finished).orderBy(
                col("path")[0], "path", *POSITION_KEY
            )
        reranked = with_rank(unfinished, ["rank", "next_rank"])
        suffixes = with_columns(
            reranked, path=f"if(length > {prefix_len}, array_append(path, rank), path)"
        )


def find_earlier_repeats(lines: DataFrame) -> DataFrame:
    """Find runs of `n_lines` lines at `POSITION_KEY` that also start at an earlier `SOURCE_KEY`.

    `lines` must be materialised. The result includes every maximal run. Each suffix lies in nested
    longest-common-prefix (LCP) intervals: ranges of the array that share progressively shorter
    prefixes with it. The innermost interval containing an earlier suffix gives its longest repeat.
    That interval contains the nearest earlier suffix on the left or right, and its depth is the
    LCP length of the pair.

    Suffixes are first paired within each partition of the array. The few whose search crosses a
    partition boundary are then paired with each other in a second pass.
    """
    local_pairs = materialise(_build_candidate_pairs(build_suffix_array(lines)))
    unpaired = local_pairs.where("source_no IS NULL").select(*_Suffix._fields)
    boundary_pairs = _build_candidate_pairs(
        unpaired.repartition(col("path")[0]).sortWithinPartitions("path", *POSITION_KEY)
    )
    pairs = local_pairs.unionByName(materialise(boundary_pairs)).where(
        "source_no IS NOT NULL"
    )
    return _compute_lcp_lengths(pairs, lines)


def _compute_lcp_lengths(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each pair's `n_lines`, comparing only the lines between its lower and upper bounds."""
    resolved = pairs.where("at_least = at_most").selectExpr(
        *POSITION_KEY, *SOURCE_KEY, "at_most AS n_lines"
    )
    probes = pairs.where("at_least < at_most").selectExpr(
        *POSITION_KEY,
        *SOURCE_KEY,
        "at_most",
        "explode(sequence(at_least, at_most - 1)) AS step",
    )
    for id_col, (*doc_cols, line_col) in (
        ("own_id", POSITION_KEY),
        ("source_id", SOURCE_KEY),
    ):
        line_ids = lines.select(*POSITION_KEY, "line_id").toDF(
            *doc_cols, "probed", id_col
        )
        probes = with_columns(probes, probed=f"{line_col} + step").join(
            line_ids, [*doc_cols, "probed"]
        )
    first_mismatch = expr("min(if(own_id = source_id, at_most, step)) AS n_lines")
    return resolved.unionByName(
        probes.groupBy(*POSITION_KEY, *SOURCE_KEY).agg(first_mismatch)
    )


def _build_candidate_pairs(sorted_suffixes: DataFrame) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_PAIRS_DDL)))

    def pair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        pairs = _filter_left_maximal(_find_nearest_earlier(map(_Suffix._make, rows)))
        while chunk := list(islice(pairs, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return sorted_suffixes.mapInArrow(pair_partition, _PAIRS_DDL)


def _find_nearest_earlier(
    sorted_suffixes: Iterable[_Suffix],
) -> Iterator[tuple[_Suffix, _Suffix | None]]:
    """Pair each suffix with the nearest earlier one on each side, and once with None if any is missing.

    Uses a monotonic stack. A suffix equal to an earlier one is not pushed: it needs no other match
    and is never a better match for another suffix.
    """
    stack: list[_Suffix] = []
    for suffix in sorted_suffixes:
        while stack and stack[-1] > suffix:
            later = stack.pop()
            yield later, suffix
            if not stack:
                yield later, None
        if stack:
            yield suffix, stack[-1]
        if not stack or stack[-1].path != suffix.path:
            stack.append(suffix)
    yield from ((suffix, None) for suffix in stack)


def _filter_left_maximal(
    pairs: Iterable[tuple[_Suffix, _Suffix | None]],
) -> Iterator[tuple]:
    """Yield `_PAIRS_DDL` rows, dropping pairs whose match is empty or extends to the previous line."""
    for suffix, source in pairs:
        if source is None:
            yield (*suffix, None, None, None, None, None)
        elif suffix.before == _NO_LINE or suffix.before != source.before:
            if n_shared := sum(a == b for a, b in zip(suffix.path, source.path)):
                max_lcp = min(suffix.length, source.length)
                yield (
                    *suffix,
                    *source[:3],
                    min(2 ** (n_shared - 1), max_lcp),
                    min(2**n_shared - 1, max_lcp),
                )
