"""Exact ranks and running totals for large or skewed groups.

A window partitioned by group would process a whole segment, or all of a high-volume officer's
loans, in a single task. Instead, each group is split into ordered slices. The window runs within
each slice, and the totals of the preceding slices are added as an offset.
"""

import math
from collections.abc import Mapping, Sequence
from operator import add
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    nvl,
    spark_partition_id,
    struct,
)

from duecast.sources.scratch import materialize, release_materialized

# Approximate maximum rows sorted per task, regardless of the session's shuffle partition count.
ROWS_PER_TASK = 250_000


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, str],
    slice_no: Column | None = None,
    combine: Literal["sum", "max"] = "sum",
) -> DataFrame:
    """Add each weight's inclusive running sum as `<name>` and its group total as `<name>_total`.

    Args:
        rows: The input DataFrame.
        by: The grouping columns. Null is treated as a regular key value.
        order: The sort order within a group. It should have no ties.
        weights: A SQL expression per output column. A weight of 1 gives row numbers.
        slice_no: An optional slice number, evenly distributed and non-decreasing along `order`.
            If omitted, the rows are range-partitioned and materialized to keep the slices stable.
        combine: The aggregate to apply. "max" computes a running maximum, ignoring nulls.
    """
    if slice_no is None:
        sliced, num_partitions = _range_partition(rows, [*by, *order])
    else:
        sliced, num_partitions = rows.withColumn("slice_no", slice_no), None
    sliced = sliced.withColumn("slice_group", struct(*by))
    slice_key = ["slice_group", "slice_no"]

    group_window = Window.partitionBy("slice_group")
    preceding_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_fn, merge_fn, identity = {
        "sum": (F.sum, add, 0),
        "max": (F.max, greatest, None),
    }[combine]
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(*[agg_fn(expr(weight)).alias(name) for name, weight in weights.items()])
        .select(
            *slice_key,
            *[
                nvl(agg_fn(n).over(preceding_window), lit(identity)).alias(
                    f"{n}_before"
                )
                for n in weights
            ],
            *[agg_fn(n).over(group_window).alias(f"{n}_total") for n in weights],
        )
    )
    if num_partitions:
        sliced, offsets = (
            df.repartition(num_partitions, *slice_key) for df in (sliced, offsets)
        )
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_totals = {
        f"{n}_within": agg_fn(expr(weight)).over(slice_window)
        for n, weight in weights.items()
    }
    totals = {
        name: merge_fn(col(f"{name}_before"), col(f"{name}_within")) for name in weights
    }
    temp_columns = [*slice_key, *slice_totals, *[f"{name}_before" for name in weights]]
    # Apply the window before the join so that the join can reuse its sort order.
    return (
        sliced.withColumns(slice_totals)
        .join(offsets, slice_key)
        .withColumns(totals)
        .drop(*temp_columns)
    )


def small_group_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weights: Mapping[str, str],
    combine: Literal["sum", "max"] = "sum",
) -> DataFrame:
    """Compute `running_totals` with a plain window, for groups known to fit in a single task."""
    window = Window.partitionBy(*by).orderBy(*order)
    agg_fn = {"sum": F.sum, "max": F.max}[combine]
    return rows.withColumns(
        {
            name
            + suffix: agg_fn(expr(weight)).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for suffix, end in (
                ("_total", Window.unboundedFollowing),
                ("", Window.currentRow),
            )
            for name, weight in weights.items()
        }
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based row number within the group, and `place_total`, the group size."""
    return running_totals(rows, by, order, {"place": "1"})


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for sorting `n_rows` rows; None leaves small inputs to Spark."""
    if n_rows <= ROWS_PER_TASK:
        return None
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int | None]:
    """Range-partition and materialize the rows, using the partition ID as `slice_no`.

    Returns the rows and the result of `choose_num_partitions`. The input is materialized first,
    because it is counted and sampled before being partitioned.
    """
    materialized = materialize(rows)
    num_partitions = choose_num_partitions(rows.sparkSession, materialized.count())
    partitioned = materialized.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order
    )
    sliced = materialize(partitioned.withColumn("slice_no", spark_partition_id()))
    release_materialized(materialized)
    return sliced, num_partitions
