"""DataFrame helpers for `name=<Spark SQL expression>` columns, unions and literal tables."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def named_columns(**exprs: str) -> list[Column]:
    """Return one aliased column per SQL expression, for use in `select` or `agg`."""
    return [expr(f"{sql} AS {name}") for name, sql in exprs.items()]


def with_columns(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input columns of `rows`."""
    return rows.withColumns({name: expr(sql) for name, sql in exprs.items()})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
