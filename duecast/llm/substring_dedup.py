"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by
content. A window's *anchor* is its minimizer: the word n-gram in it with the smallest hash. Equal
windows have equal anchors, so each document is split into overlapping *pieces* whose windows share
one anchor, and a piece only has to be queried against the index of its anchor's shard. Its matching
statistics in that shard give the spans of at least one window's length that occur elsewhere.

Three steps keep shards small without losing matches. Pieces whose anchor occurs only once are
dropped, as they cannot match. Duplicate pieces, identified by two 64-bit hashes, are indexed and
searched once. Pieces of a hot anchor (one too frequent for a shard) are split into single windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from duecast.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    join_results,
    doc_key_columns,
    deduplicate_by_key,
)
from duecast.llm.fm_index import FMIndex
from duecast.llm.spans import SPANS_DDL, as_pairs, remove_spans, merge_spans
from duecast.llm.tables import materialise, prefilter_by_bitmap
from duecast.llm.words import (
    CASE_SENSITIVE,
    RollingHash,
    TokenisedTexts,
    to_list_array,
    counts_to_offsets,
    apply_text_udf,
    concat_ranges,
    slice_by_bytes,
)
from duecast.operators.joins import skew_aware_join
from duecast.sources.scratch import release_materialized

WINDOW = 35
SHARD_WORDS = 300_000
_PIECE_KEY = ["anchor", "content"]
_PIECES_DDL = f"{DOC_KEY_DDL}, first_word int, n_words int, anchor long, content long"
_TEXTS_DDL = "anchor long, content long, n_rows long, copied boolean, words binary"
_MATCHES_DDL = f"anchor long, content long, n_rows long, spans {SPANS_DDL}"
_RESULT_DDL = f"struct<text: string, n_words: long, spans: {SPANS_DDL}>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs at another position.

    All occurrences are removed, including the first and repeats within one document. Words are
    split on ASCII whitespace and compared case-sensitively. Adds the original word count `n_words`
    and the removed word `spans`. Null texts stay null; null and empty texts have zero words. Texts
    are never truncated. Duplicate rows count as one document and do not match each other.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    pieces = _find_candidate_pieces(docs, window)
    distinct_pieces = _deduplicate_pieces(pieces)
    load_aggs = F.sum("n_words").alias("load"), F.sum("n_rows").alias("n_rows")
    hot_anchors = materialise(
        distinct_pieces.groupBy("anchor")
        .agg(*load_aggs)
        .filter(col("load") > shard_words // 2)
    )
    if not hot_anchors.isEmpty():
        pieces_with_load = skew_aware_join(pieces, hot_anchors, ["anchor"], "left")
        docs_to_split = _join_texts(docs, pieces_with_load.filter("load IS NOT NULL"))
        windows = docs_to_split.mapInArrow(
            partial(_split_into_windows, window), _PIECES_DDL
        )
        pieces = materialise(
            pieces_with_load.filter("load IS NULL").drop("load").unionByName(windows)
        )
        distinct_pieces = _deduplicate_pieces(pieces)

    n_shards = (
        distinct_pieces.agg(F.sum("n_words")).first()[0] or 0
    ) // shard_words + 1
    matches = materialise(
        _join_texts(docs, distinct_pieces)
        .mapInArrow(_extract_piece_texts, _TEXTS_DDL)
        .groupBy(pmod(xxhash64("anchor"), lit(n_shards)))
        .applyInArrow(lambda shard: _search_shard(window, shard), _MATCHES_DDL)
    )
    span_expr = (
        "struct(first_word + span.first_word AS first_word, span.n_words AS n_words)"
    )
    spans_by_doc = (
        skew_aware_join(pieces, matches, _PIECE_KEY)
        .withColumn("span", explode("spans"))
        .groupBy(*DOC_KEY)
        .agg(expr(f"collect_list({span_expr}) AS spans"))
    )

    def remove_matched_spans(result: Column) -> Column:
        return apply_text_udf(
            _remove_matches, _RESULT_DDL, col("text"), result["spans"]
        )

    return join_results(docs, spans_by_doc, remove_matched_spans)


def _find_candidate_pieces(docs: DataFrame, window: int) -> DataFrame:
    """Return the pieces whose anchor occurs at more than one position."""
    texts = docs.select(*doc_key_columns(), "text")
    pieces = materialise(
        texts.mapInArrow(
            partial(_split_into_pieces, window), f"{_PIECES_DDL}, anchors int"
        )
    )
    anchor_counts = pieces.groupBy("anchor").agg(F.sum("anchors").alias("n_rows"))
    repeated_anchors = materialise(anchor_counts.filter("n_rows > 1"))
    candidates = materialise(
        skew_aware_join(pieces.drop("anchors"), repeated_anchors, ["anchor"])
    )
    release_materialized(pieces, repeated_anchors)
    return candidates


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the first occurrence of each piece, setting `copied` if it also occurs elsewhere."""
    position = struct(*DOC_KEY, "first_word")
    grouped = pieces.groupBy(*_PIECE_KEY, "n_words").agg(
        F.min(position).alias("first"),
        (F.min(position) != F.max(position)).alias("copied"),
        count("*").alias("n_rows"),
    )
    return materialise(
        grouped.select("first.*", "n_words", *_PIECE_KEY, "n_rows", "copied")
    )


def _join_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return `DOC_KEY`, `text` and a `pieces` array for each document that has pieces."""
    pieces_agg = collect_list(struct(*pieces.drop(*DOC_KEY).columns)).alias("pieces")
    texts = prefilter_by_bitmap(
        docs.select(*doc_key_columns(), "text"), pieces, "doc_no"
    )
    return deduplicate_by_key(texts, DOC_KEY).join(
        pieces.groupBy(*DOC_KEY).agg(pieces_agg), DOC_KEY
    )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenisedTexts]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], TokenisedTexts(
                batch["text"][row_slice], CASE_SENSITIVE
            )


def _build_piece_batch(
    docs: pa.RecordBatch,
    words: TokenisedTexts,
    starts: np.ndarray,
    lengths: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices) for name in DOC_KEY},
            "first_word": (starts - words.offsets[doc_indices]).astype(np.int32),
            "n_words": lengths.astype(np.int32),
            **extra_columns,
        }
    )


def _split_into_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each window to exactly one piece. `anchors` counts the anchor's positions in a piece."""
    anchor_words = max(1, window // 4)
    ngrams_per_window = window - anchor_words + 1
    for docs, words in _tokenise_batches(batches):
        window_starts = np.flatnonzero(words.remaining() >= window)
        if not len(window_starts):
            continue
        rolling_hash = RollingHash(words.hashes())
        ngram_hashes = rolling_hash.hashes(
            np.arange(window_starts[-1] + ngrams_per_window), anchor_words
        )
        anchor_positions = _sliding_argmin(ngram_hashes, ngrams_per_window)[
            window_starts
        ]
        anchors = ngram_hashes[anchor_positions]

        is_run_start = np.append(
            True,
            (np.diff(anchors) != 0) | (np.diff(words.owners()[window_starts]) != 0),
        )
        offset_in_run = window_starts - np.maximum.accumulate(
            window_starts * is_run_start
        )
        boundaries = np.flatnonzero(offset_in_run % ngrams_per_window == 0)
        starts = window_starts[boundaries]
        lengths = np.diff(boundaries, append=len(window_starts)) + window - 1
        is_new_position = np.append(True, np.diff(anchor_positions) != 0)
        is_new_position[boundaries] = True
        yield _build_piece_batch(
            docs,
            words,
            starts,
            lengths,
            anchor=anchors[boundaries].view(np.int64),
            content=rolling_hash.hashes(starts, lengths).view(np.int64),
            anchors=np.add.reduceat(is_new_position, boundaries, dtype=np.int32),
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, by upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32).astype(np.int64)


def _flatten_pieces(
    docs: pa.RecordBatch, words: TokenisedTexts
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Flatten the pieces from `_join_texts` and return them with their starts in `words` and lengths."""
    pieces = pa.RecordBatch.from_struct_array(docs["pieces"].flatten())
    doc_offsets = np.repeat(
        words.offsets[:-1], docs["pieces"].value_lengths().to_numpy()
    )
    return (
        pieces,
        doc_offsets + pieces["first_word"].to_numpy(),
        pieces["n_words"].to_numpy(),
    )


def _split_into_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split pieces into single-window pieces, each with its content hash as its anchor."""
    for docs, words in _tokenise_batches(batches):
        _, piece_starts, lengths = _flatten_pieces(docs, words)
        starts = concat_ranges(piece_starts, lengths - window + 1)
        hashes = RollingHash(words.hashes()).hashes(starts, window).view(np.int64)
        window_lengths = np.full(len(starts), window)
        yield _build_piece_batch(
            docs, words, starts, window_lengths, anchor=hashes, content=hashes
        )


def _extract_piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, words in _tokenise_batches(batches):
        pieces, starts, lengths = _flatten_pieces(docs, words)
        buffer, offsets = words.spaced()
        texts = [
            buffer[start:end]
            for start, end in zip(
                offsets[starts].tolist(), (offsets[starts + lengths] - 1).tolist()
            )
        ]
        metadata = pieces.select([*_PIECE_KEY, "n_rows", "copied"])
        yield metadata.append_column("words", pa.array(texts, pa.binary()))


def _search_shard(window: int, pieces: pa.Table) -> pa.Table:
    """Index the shard, query it with its own pieces and return matches of at least `window` words."""
    tokens = pc.split_pattern(pieces["words"].combine_chunks(), " ")
    offsets = counts_to_offsets(tokens.value_lengths().to_numpy())
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    symbols = 1 + np.argsort(np.argsort(-np.bincount(word_ids)))[word_ids]

    # A piece always matches itself, which only counts as a repeat if the piece has duplicates.
    min_occurrences = np.where(pieces["copied"].to_numpy(), 1, 2)
    match_lengths = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, min_occurrences
    )

    starts = np.flatnonzero(
        (match_lengths >= window) & (match_lengths >= np.append(0, match_lengths[:-1]))
    )
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = pa.record_batch(
        {
            "first_word": starts - offsets[piece_indices],
            "n_words": match_lengths[starts],
        }
    )
    span_lists = to_list_array(piece_indices, len(pieces), spans.to_struct_array())
    return (
        pieces.select([*_PIECE_KEY, "n_rows"])
        .append_column("spans", span_lists)
        .take(np.unique(piece_indices))
    )


def _remove_matches(texts: pa.Array, found: pa.Array) -> list[tuple]:
    words = TokenisedTexts(texts, CASE_SENSITIVE)
    spans = [merge_spans(as_pairs(doc_spans)) for doc_spans in found.to_pylist()]
    return list(zip(remove_spans(texts, words, spans), words.counts, spans))
