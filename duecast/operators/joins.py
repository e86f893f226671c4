"""Helpers for joining to a lookup table on a skewed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    when,
)

BROADCAST_KEYS = 10_000
MIN_HOT_KEY_ROWS = 100
DIGEST_BYTES = 64


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    n_keys: int | None = None,
) -> DataFrame:
    """Join `rows` to a narrow, materialized `lookup_df` with unique keys, without shuffling hot keys.

    The `n_rows` column of `lookup_df` estimates how many of `rows` have each key and is dropped
    from the result. Keys with over 1/`BROADCAST_KEYS` of the rows, of which there are at most
    `BROADCAST_KEYS`, use a broadcast join. Only the rows with other keys are shuffled.
    `how` is "inner" or "left". Passing `n_keys`, the lookup table's row count, may avoid a count.
    """
    key = list(key)
    values_df = lookup_df.drop("n_rows")
    if n_keys is None or n_keys > BROADCAST_KEYS:
        n_keys, total_rows, max_key_rows = lookup_df.agg(
            count("*"), F.sum("n_rows"), F.max("n_rows")
        ).first()
    if n_keys <= BROADCAST_KEYS:
        return rows.join(broadcast(values_df), key, how)
    hot_key_threshold = max(total_rows // BROADCAST_KEYS, MIN_HOT_KEY_ROWS)
    if max_key_rows <= hot_key_threshold:
        return rows.join(values_df, key, how)
    hot_keys_df = broadcast(
        lookup_df.filter(col("n_rows") > hot_key_threshold).drop("n_rows")
    )
    return rows.join(hot_keys_df, key).unionByName(
        rows.join(hot_keys_df, key, "left_anti").join(values_df, key, how)
    )


def text_key(column: str) -> Column:
    """Build a null-safe join key of bounded length from a string of any length.

    Only long strings are hashed. Shorter ones get a prefix so that they cannot collide with a digest.
    """
    text = col(column).cast("string")
    short_key = when(octet_length(text) < DIGEST_BYTES, concat(lit("="), text))
    return coalesce(short_key, sha2(text, 256), lit("")).alias("text_key")
