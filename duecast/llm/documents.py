"""Document keys and helpers for joining results back to documents.

Every operator follows these rules:

- A null text is treated as an empty string.
- Rows with the same `doc_id` and `text` are duplicates of one document and get the same result.
  Rows with the same `doc_id` but different text are distinct documents.
- Documents are ordered by `doc_id` (nulls last), then by a hash of the text.
- Other columns pass through, unless overwritten by a result column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, xxhash64

DOC_KEY = ["doc_no", "doc_hash"]
DOC_KEY_DDL = "doc_no long, doc_hash long"
_MAX_LONG = 2**63 - 1


def doc_key_columns(names: list[str] = DOC_KEY) -> list[Column]:
    """Return the two non-null long columns that identify and order documents."""
    doc_no = coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    return [doc_no.alias(names[0]), xxhash64("doc_id", "text").alias(names[1])]


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    transform: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Left-join `results`, which must have at most one row per `DOC_KEY`, onto the documents.

    If given, `transform` receives the result columns as a struct (null for unmatched documents)
    and returns another struct whose fields are added instead.
    """
    keyed_docs, key_cols = _with_doc_key(docs)
    temp_col = temp_column_name()
    struct_df = results.select(
        *DOC_KEY, F.struct(*results.drop(*DOC_KEY).columns)
    ).toDF(*key_cols, temp_col)
    result_struct = transform(col(temp_col)) if transform else col(temp_col)
    return with_struct_fields(
        keyed_docs.join(struct_df, key_cols, "left"), result_struct
    ).drop(*key_cols, temp_col)


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate the documents and anti-join them against `excluded` on `DOC_KEY`."""
    keyed_docs, key_cols = _with_doc_key(docs)
    return (
        deduplicate_by_key(keyed_docs, key_cols)
        .join(excluded.select(*DOC_KEY).toDF(*key_cols), key_cols, "left_anti")
        .drop(*key_cols)
    )


def deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per key, leaving the result partitioned for a join on `key_cols`.

    Rows are partially deduplicated map-side, before the shuffle.
    """
    row_number_col = temp_column_name()
    numbered = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    )
    return numbered.filter(col(row_number_col) == 1).drop(row_number_col)


def _with_doc_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_cols = [temp_column_name() for _ in DOC_KEY]
    return docs.select("*", *doc_key_columns(key_cols)), key_cols
