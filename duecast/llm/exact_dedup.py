"""Exact deduplication by deterministic block naming, using only built-in Spark SQL functions.

Each text is split into fixed-size byte blocks, which are sorted to assign each distinct block a
unique integer ID (its `name`). Adjacent pairs of IDs are then encoded the same way, level by
level, until one ID remains. Two texts are equal if and only if they finish at the same level with
the same ID. Hashes are only used for bucketing, so collisions cannot cause false matches.

The text is shuffled once, and each subsequent level processes half as many IDs as the previous one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    lit,
    pmod,
    regexp_replace,
    row_number,
    shiftleft,
    struct,
    when,
)

from duecast.functions.expressions import named_columns, union_by_name
from duecast.llm.documents import DOC_KEY, join_results, doc_key_columns, text, without
from duecast.llm.tables import materialise
from duecast.operators.joins import skew_aware_join

BLOCK_BYTES = 1024
_MAX_HOT_VALUES = 4096
_SAMPLE_EVERY = 32
_MIN_SAMPLE_COUNT = 4
_DOC_ID_COLUMNS = [*DOC_KEY, "doc_id"]


def normalise_whitespace() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return regexp_replace(text(), r"\s+", " ")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, comparing texts after `normalise_whitespace`.

    Each group keeps the document with the smallest `doc_id` (nulls last). Null and empty texts
    form one group. `group_size` counts all rows, including duplicate rows, which share the same
    `kept` value. Longer texts only require more levels.
    """
    return join_results(docs, _resolve_duplicates(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep one row per `mark_exact_duplicates` group, with its columns unchanged."""
    return without(docs, _resolve_duplicates(docs, block_bytes).filter("NOT kept"))


def compute_text_keys(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's text key (`level`, `name`) and its row count (`copies`)."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    content = normalise_whitespace().cast("binary").alias("content")
    texts = docs.select(*doc_key_columns(), "doc_id", lit(1).alias("copies"), content)
    blocks = _explode_blocks(
        texts,
        last=f"greatest(length(content) - 1, 0) div {block_bytes}",
        value=f"substring(content, place * {block_bytes} + 1, {block_bytes})",
    )
    resolved_dfs = []
    for level in count():
        sequences = materialise(_encode_sequences(blocks))
        key_exprs = named_columns(level=str(level), name="names[0]")
        resolved_dfs.append(
            sequences.filter("size(names) = 1").select(
                *_DOC_ID_COLUMNS, "copies", *key_exprs
            )
        )
        unresolved = sequences.filter("size(names) > 1")
        if unresolved.isEmpty():
            return union_by_name(resolved_dfs)
        blocks = _explode_blocks(
            unresolved,
            last="(size(names) - 1) div 2",
            value="struct(names[2 * place], coalesce(get(names, 2 * place + 1), 0))",
        )


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    text_keys = compute_text_keys(docs, block_bytes)
    groups = text_keys.groupBy("level", "name").agg(
        F.min(struct(*_DOC_ID_COLUMNS)).alias("first"),
        *named_columns(n_rows="count(*)", group_size="sum(copies)"),
    )
    return skew_aware_join(text_keys, materialise(groups), ["level", "name"]).select(
        *DOC_KEY,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        expr("first.doc_no = doc_no AND first.doc_hash = doc_hash").alias("kept"),
    )


def _explode_blocks(df: DataFrame, last: str, value: str) -> DataFrame:
    """Explode each row by block index (`place`, 0 to `last` inclusive) and evaluate `value`."""
    exploded = df.withColumn("place", explode(expr(f"sequence(0, int({last}))")))
    return exploded.select(
        *_DOC_ID_COLUMNS, "copies", "place", expr(value).alias("value")
    )


def _encode_sequences(blocks: DataFrame) -> DataFrame:
    """Encode each document's block values as an ordered array of IDs (`names`).

    Values are hashed into 2^31 buckets and sorted within each. An ID combines the bucket with the
    value's rank in it; 0 is reserved for padding the last pair. Hot values have preassigned IDs,
    so they are nulled out before the shuffle and salted across buckets.
    """
    is_hot = col("hot_name").isNotNull()
    bucket = when(is_hot, F.hash(*DOC_KEY, "place")).otherwise(F.hash("value"))
    bucketed = blocks.join(
        broadcast(_assign_hot_value_ids(blocks)), "value", "left"
    ).withColumns(
        {
            "bucket": bucket.bitwiseAND(0x7FFFFFFF).cast("long"),
            "value": when(~is_hot, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    return (
        bucketed.withColumn(
            "name", coalesce("hot_name", shiftleft("bucket", 31) + rank)
        )
        .groupBy(*_DOC_ID_COLUMNS)
        .agg(
            *named_columns(
                copies="sum(copies) FILTER (WHERE place = 0)",
                names="sort_array(collect_set(struct(place, name))).name",
            )
        )
    )


def _assign_hot_value_ids(blocks: DataFrame) -> DataFrame:
    """Assign negative IDs to values frequent enough to skew the sort.

    A hot value accounts for more than 1/`_MAX_HOT_VALUES` of the values in a deterministic sample
    of the documents, so there are fewer than `_MAX_HOT_VALUES` of them. The choice of hot values
    does not affect which texts compare equal.
    """
    sample = blocks.filter(pmod("doc_hash", lit(_SAMPLE_EVERY)) == 0)
    counts = sample.groupBy("value").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    hot_values = counts.filter(
        (col("n") >= _MIN_SAMPLE_COUNT) & (col("n") * _MAX_HOT_VALUES > total)
    )
    return hot_values.select(
        "value", (-row_number().over(Window.orderBy("value"))).alias("hot_name")
    )
