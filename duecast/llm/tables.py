"""Helpers that limit the disk usage of multi-step operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast

from duecast.functions.expressions import named_columns
from duecast.llm.housekeeping import release_driver_memory
from duecast.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BITMAP_WORDS = 1 << 20


def materialise(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to shared scratch storage and have Spark clean up its upstream shuffle files.

    A multi-step operator's peak disk usage is then that of its largest step, not the sum of all.
    """
    release_driver_memory(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, partition_by)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of `df` whose integer `key` may occur in `keys_df`, ahead of an exact join.

    The keys are broadcast as a fixed-size bitmap, so most unmatched rows are dropped before the
    join's shuffle. More keys than bits means more false positives, but never false negatives.
    """
    word, bit = named_columns(
        word=f"pmod({key} >> 6, {BITMAP_WORDS})", bit=f"1L << int({key} & 63)"
    )
    bitmap = keys_df.select(word, bit).groupBy("word").agg(bit_or("bit").alias("bits"))
    joined = df.select("*", word, bit).join(broadcast(bitmap), "word")
    return joined.filter("bit & bits != 0").select(*df.columns)
