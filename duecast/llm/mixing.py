"""Mix sources to target weights by upsampling and downsampling their documents.

    sources = with_weights(compute_source_sizes(docs), {"books": 3, "web": 1})
    mixed = apply_mix(docs, plan_mix(sources, volume=1.5, max_repeats=2))

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more if a hash of its id falls below the fractional part of the rate. Texts are
shuffled only if there are too many sources to broadcast, and never for large sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from duecast.functions.expressions import with_columns, create_small_dataframe
from duecast.llm.documents import temp_column_name, text, with_struct_fields
from duecast.llm.tables import materialise
from duecast.operators.joins import skew_aware_join, text_key
from duecast.operators.ranking import with_row_number

SEED = 42


def word_count() -> Column:
    """Count the words separated by ASCII whitespace; 0 for a null text."""
    return regexp_count(text(), lit(r"\S+")).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return `source`, `n_rows` and `source_size`, the sum of `size` (word count by default).

    A null source forms its own group, and duplicate rows are all counted.
    """
    total = coalesce(F.sum(word_count() if size is None else size), lit(0))
    return materialise(
        docs.groupBy("source").agg(
            count("*").alias("n_rows"), total.alias("source_size")
        )
    )


def with_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add `weight` by looking up the source name in `weights`, falling back to `default`."""
    rows = [(name, float(weight)) for name, weight in weights.items()]
    lookup = create_small_dataframe(
        sources.sparkSession, rows, "named string, given double"
    )
    joined = sources.join(lookup, col("source").eqNullSafe(col("named")), "left")
    return joined.withColumn("weight", coalesce("given", lit(default))).drop(
        *lookup.columns
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to sources in code point order, nulls last."""
    order = [col("source").asc_nulls_last()]
    ranked = with_row_number(sources.withColumn("corpus", lit(0)), ["corpus"], order)
    weight = lit([float(w) for w in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return materialise(ranked.select(*sources.columns, weight.alias("weight")))


def plan_mix(
    sources: DataFrame, volume: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Add each source's `target` size and sampling `rate`.

    A budget of `volume` times the corpus size is allocated in proportion to `weight`. Each target
    is capped at `max_repeats` times its source's size, and the excess is redistributed among the
    other sources. A source with zero size or zero weight has target and rate 0.
    """
    cap = col("source_size") * float(max_repeats)
    total, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if min(volume, max_repeats, min_weight or 0) < 0:
        raise ValueError("volume, max_repeats and weights must not be negative")
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (volume * total - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    planned = sources.withColumn("target", least(cap, col("weight") * scale))
    return with_columns(planned, rate="coalesce(try_divide(target, source_size), 0D)")


def with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate`, and the document's number of `copies`.

    Sampling depends only on `seed` and `doc_id` (or the text if the id is null), so it is
    deterministic across reruns, task retries and duplicate rows. Sources missing from the plan get
    no copies.
    """
    join_key = temp_column_name()
    plan_col = temp_column_name()
    digest = text_key("source").alias(join_key)
    rates = plan.select(
        digest, "n_rows", struct("source_size", "target", "rate").alias(plan_col)
    )
    joined = skew_aware_join(docs.select("*", digest), rates, [join_key], "left")

    hashed = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    uniform = shiftrightunsigned(hashed, 11) / float(1 << 53)
    rate = coalesce(col(plan_col)["rate"], lit(0.0))
    copies = floor(rate) + (uniform < rate - floor(rate)).cast("long")
    return with_struct_fields(joined, col(plan_col).withField("copies", copies)).drop(
        join_key, plan_col
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Replicate each row by its count from `with_copy_counts`, adding a 1-based `copy_no`."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    sampled = with_copy_counts(packed, plan, seed).filter("copies > 0")
    copy_no = temp_column_name()
    copies = sampled.select("row.*", explode(sequence(lit(1), "copies")).alias(copy_no))
    return copies.withColumn("copy_no", col(copy_no)).drop(copy_no)
