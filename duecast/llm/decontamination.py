"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised n-grams are broadcast as a hash index. A single scan slides a window
over each document's words, looks up each window's hash and verifies matches against the n-gram
text. The corpus is not shuffled unless the benchmark is too large for a single broadcast.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    nvl,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from duecast.functions.expressions import union_by_name
from duecast.llm.documents import (
    DOC_KEY,
    join_results,
    temp_column_name,
    doc_key_columns,
    with_struct_fields,
)
from duecast.llm.spans import SPANS_DDL, as_pairs, merge_spans, remove_spans_expr
from duecast.llm.tables import materialise
from duecast.llm.words import (
    ALPHANUMERIC,
    RollingHash,
    TokenisedTexts,
    apply_text_udf,
    concat_ranges,
)

WINDOW = 10
BROADCAST_BYTES = 64 << 20
_CONTAMINATION_DDL = (
    f"struct<n_words: long, spans: {SPANS_DDL}, item_ids: array<string>>"
)
_NGRAMS_DDL = "array<struct<ngram: binary, length: int, hash: long>>"
_NGRAM_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, the word `spans` that match benchmark n-grams, and the matching `item_ids`.

    Args:
        docs: Input documents. A null or empty text has no words and no spans. Texts are never
            truncated, and duplicate rows get the same result.
        benchmark: Benchmark items with `item_id` and `text`. An item with no words never matches.
            IDs are returned as distinct, sorted strings; an item with a null ID still produces
            spans but is omitted from `item_ids`.
        window: Words per n-gram. A shorter item is treated as a single n-gram.
        broadcast_bytes: Maximum size of a single broadcast. A larger benchmark is split into
            partitions, each requiring its own corpus scan; the result is the same.
    """
    result_col = temp_column_name()
    scanned = _with_contamination(docs, benchmark, window, broadcast_bytes, result_col)
    return with_struct_fields(scanned, col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, or remove only the matching spans."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    result_col = temp_column_name()
    scanned = _with_contamination(docs, benchmark, window, broadcast_bytes, result_col)
    spans = col(result_col)["spans"]
    if remove == "documents":
        return scanned.filter(size(spans) == 0).drop(result_col)
    return scanned.withColumn(
        "text", remove_spans_expr(col("text"), spans, ALPHANUMERIC)
    ).drop(result_col)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    broadcast_bytes: int,
    result_col: str,
) -> DataFrame:
    """Add the scan result as a struct column `result_col` with schema `_CONTAMINATION_DDL`."""
    item_ngrams = apply_text_udf(
        partial(_extract_ngrams, window), _NGRAMS_DDL, col("text")
    )
    ngrams = materialise(
        benchmark.select(col("item_id").cast("string"), inline(item_ngrams)).distinct()
    )

    def build_scan_expr(partition: DataFrame, prior_result: Column) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(partition.toArrow())
        )
        prior_columns = (prior_result["spans"], prior_result["item_ids"])
        return apply_text_udf(
            partial(_scan_texts, broadcast_index),
            _CONTAMINATION_DDL,
            col("text"),
            *prior_columns,
        )

    null_result = lit(None).cast(_CONTAMINATION_DDL)
    *other_partitions, last_partition = _partition_ngrams(ngrams, broadcast_bytes)
    if not other_partitions:
        return docs.withColumn(result_col, build_scan_expr(last_partition, null_result))
    partial_results = union_by_name(
        materialise(
            docs.select(
                *doc_key_columns(),
                build_scan_expr(partition, null_result).alias("found"),
            )
        )
        for partition in other_partitions
    )
    agg_exprs = [
        flatten(collect_list(f"found.{c}")).alias(c) for c in ("spans", "item_ids")
    ]
    prior_matches = (
        partial_results.filter("size(found.spans) > 0")
        .groupBy(*DOC_KEY)
        .agg(*agg_exprs)
    )
    return join_results(
        docs,
        prior_matches,
        lambda prior: struct(build_scan_expr(last_partition, prior).alias(result_col)),
    )


def _partition_ngrams(ngrams: DataFrame, broadcast_bytes: int) -> list[DataFrame]:
    """Hash-partition the n-grams so each partition's measured size fits in `broadcast_bytes`."""
    row_bytes = (
        octet_length("ngram")
        + nvl(octet_length("item_id"), lit(0))
        + _NGRAM_OVERHEAD_BYTES
    )
    n_partitions = 1
    while True:
        partition_id = pmod(xxhash64("ngram", "item_id"), lit(n_partitions))
        sizes = ngrams.groupBy(partition_id).agg(
            F.sum(row_bytes).alias("bytes"), count("*").alias("rows")
        )
        max_bytes = sizes.filter("rows > 1").agg(F.max("bytes")).first()[0] or 0
        if max_bytes <= broadcast_bytes:
            return [ngrams.filter(partition_id == i) for i in range(n_partitions)]
        n_partitions = n_partitions * max_bytes // broadcast_bytes + 1


def _extract_ngrams(window: int, texts: pa.Array) -> list[list[tuple]]:
    words = TokenisedTexts(texts, ALPHANUMERIC)
    lengths = np.minimum(words.counts, window)[words.owners()]
    starts = np.flatnonzero(words.remaining() >= lengths)
    hashes = RollingHash(words.hashes()).hashes(starts, lengths[starts]).view(np.int64)
    joined_words, byte_offsets = words.spaced()
    ngrams_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, start, length, ngram_hash in zip(
        words.owners()[starts], starts, lengths[starts], hashes
    ):
        ngrams_by_row[row].append(
            (
                joined_words[byte_offsets[start] : byte_offsets[start + length]],
                length,
                ngram_hash,
            )
        )
    return ngrams_by_row


def _build_ngram_index(ngrams: pa.Table) -> dict:
    """Sort the n-grams by hash and build a bitmap prefilter that rejects most non-matches."""
    ngrams = ngrams.sort_by("hash").combine_chunks()
    hashes = ngrams["hash"].to_numpy()
    slots = np.zeros(1 << (16 * len(hashes)).bit_length(), bool)
    slots[hashes & (len(slots) - 1)] = True
    lengths = ngrams["length"].unique().to_pylist()
    return {"ngrams": ngrams, "hashes": hashes, "slots": slots, "lengths": lengths}


def _scan_texts(
    broadcast: Broadcast, texts: pa.Array, known_spans: pa.Array, known_items: pa.Array
) -> list[tuple]:
    """Match texts against one benchmark partition and merge in the other partitions' matches."""
    ngram_index = broadcast.value
    spans = [set(as_pairs(row_spans)) for row_spans in known_spans.to_pylist()]
    item_ids = [set(row_ids or []) for row_ids in known_items.to_pylist()]
    words = TokenisedTexts(texts, ALPHANUMERIC)
    rolling_hash = RollingHash(words.hashes())
    remaining = words.remaining()
    row_indices = words.owners()
    joined_words, byte_offsets = words.spaced()
    for length in ngram_index["lengths"]:
        starts = np.flatnonzero(remaining >= length)
        hashes = rolling_hash.hashes(starts, length).view(np.int64)
        is_candidate = ngram_index["slots"][hashes & (len(ngram_index["slots"]) - 1)]
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        range_starts = np.searchsorted(ngram_index["hashes"], hashes)
        range_lengths = (
            np.searchsorted(ngram_index["hashes"], hashes, "right") - range_starts
        )
        has_hash_match = range_lengths > 0
        ids_by_ngram = _items_by_ngram(
            ngram_index["ngrams"],
            range_starts[has_hash_match],
            range_lengths[has_hash_match],
        )
        for start in starts[has_hash_match].tolist():
            if matched_ids := ids_by_ngram.get(
                joined_words[byte_offsets[start] : byte_offsets[start + length]]
            ):
                row = row_indices[start]
                spans[row].add((start - words.offsets[row], length))
                item_ids[row] |= matched_ids
    return [
        (n_words, merge_spans(row_spans), sorted(row_ids - {None}))
        for n_words, row_spans, row_ids in zip(words.counts, spans, item_ids)
    ]


def _items_by_ngram(
    ngrams: pa.Table, starts: np.ndarray, lengths: np.ndarray
) -> dict[bytes, set]:
    """Map each n-gram in the given row ranges to its item IDs. Duplicate ranges are read once."""
    starts, unique_indices = np.unique(starts, return_index=True)
    rows = ngrams.take(concat_ranges(starts, lengths[unique_indices]))
    ids_by_ngram: dict[bytes, set] = {}
    for ngram, item_id in zip(rows["ngram"].to_pylist(), rows["item_id"].to_pylist()):
        ids_by_ngram.setdefault(ngram, set()).add(item_id)
    return ids_by_ngram
