"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Shingles are word n-grams, split on ASCII whitespace, with A-Z lower-cased and words joined by one
space. A text shorter than n words is a single shingle. A fingerprint bit is set if it is set in the
XXH64 of more than half of the shingles. Documents with close fingerprints are linked, and each
connected component is a duplicate group. Fingerprints are deduplicated before the search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from duecast.functions.expressions import named_columns
from duecast.llm.components import connected_components
from duecast.llm.documents import DOC_KEY, join_results, doc_key_columns, without
from duecast.llm.pigeonring import PigeonringConfig, find_spanning_edges
from duecast.llm.tables import materialise
from duecast.llm.words import (
    LOWER_CASE,
    TokenisedTexts,
    counts_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from duecast.operators.joins import skew_aware_join

SHINGLE_WORDS = 4
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long; 0 for a text without words."""
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Add `fingerprint`, `component_id` and `kept`.

    Each group keeps the document with the smallest `doc_id` (nulls last) and uses that id as its
    `component_id`. Null and empty texts have fingerprint 0 and are linked like any other. Texts are
    never truncated before hashing, and duplicate rows get the same result.
    """
    return join_results(docs, _resolve_duplicates(docs, shingle_words, ring))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep one row per group found by `mark_near_duplicates`, preserving the input columns."""
    return without(
        docs, _resolve_duplicates(docs, shingle_words, ring).filter("NOT kept")
    )


def _resolve_duplicates(
    docs: DataFrame, shingle_words: int, ring: PigeonringConfig
) -> DataFrame:
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialise(
        docs.select(*doc_key_columns(), "doc_id", fingerprint_col)
    )
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first"), count("*").alias("n_rows")
        )
    )
    components = connected_components(find_spanning_edges(distinct, ring))
    members = materialise(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        *named_columns(first="min(first)", n_rows="sum(n_rows)")
    )
    doc_components = skew_aware_join(
        fingerprints, members.drop("first"), ["fingerprint"]
    )
    result_cols = named_columns(
        component_id="first.doc_id",
        kept="first.doc_no = doc_no AND first.doc_hash = doc_hash",
    )
    joined = skew_aware_join(doc_components, materialise(groups), ["component"])
    return joined.select(*DOC_KEY, "fingerprint", *result_cols).dropDuplicates(DOC_KEY)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    words = TokenisedTexts(texts, LOWER_CASE)
    normalised, byte_offsets = words.spaced()
    non_empty = np.flatnonzero(words.counts)
    width = np.minimum(words.counts[non_empty], shingle_words)
    n_shingles = words.counts[non_empty] - width + 1
    first_words = concat_ranges(words.offsets[non_empty], n_shingles)
    bounds = zip(
        byte_offsets[first_words].tolist(),
        (byte_offsets[first_words + np.repeat(width, n_shingles)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(normalised[start:end], HASH_SEED) for start, end in bounds],
        np.uint64,
    )

    starts = counts_to_offsets(n_shingles)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(32):
        # Count two bits per sum: this bit in the lower 32 bits and bit + 32 in the upper 32 bits.
        sums = np.add.reduceat((hashes >> bit) & np.uint64(1 << 32 | 1), starts)
        for position, bit_counts in (
            (bit, sums & np.uint64(0xFFFFFFFF)),
            (bit + 32, sums >> 32),
        ):
            fingerprints[non_empty] |= (2 * bit_counts > n_shingles).astype(
                np.uint64
            ) << position
    return fingerprints.view(np.int64)
