"""Utilities for merging word spans and removing them from text."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from duecast.llm.words import TokenisedTexts, apply_text_udf

SPANS_DDL = "array<struct<first_word: long, n_words: long>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (first, count) ranges and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for first, count in sorted(spans):
        if merged and first <= sum(merged[-1]):
            start, length = merged[-1]
            merged[-1] = (start, max(length, first + count - start))
        else:
            merged.append((first, count))
    return merged


def as_pairs(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Convert a value of type `SPANS_DDL` to (first, count) ranges."""
    return [(span["first_word"], span["n_words"]) for span in spans or []]


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by `spans`, which must be disjoint."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )


def remove_spans(
    texts: pa.Array, words: TokenisedTexts, spans: list[list[tuple[int, int]]]
) -> pa.Array:
    """Remove sorted, disjoint spans from each text, preserving all other bytes."""
    cleaned = texts.cast(pa.binary()).to_pylist()
    for row, row_spans in enumerate(spans):
        if row_spans:
            word_offset, byte_offset = words.offsets[row], words.origins[row]
            starts = [
                words.starts[word_offset + first] - byte_offset
                for first, _ in row_spans
            ]
            ends = [
                words.ends[word_offset + first + count - 1] - byte_offset
                for first, count in row_spans
            ]
            cleaned[row] = b"".join(
                cleaned[row][a:b] for a, b in zip([0, *ends], [*starts, None])
            )
    return pa.array(cleaned, pa.binary()).view(pa.string())


def remove_spans_expr(text: Column, spans: Column, translation: bytes) -> Column:
    """Apply `remove_spans` as a column expression, tokenising with the `translation` byte table."""

    def remove_from_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return remove_spans(
            texts,
            TokenisedTexts(texts, translation),
            list(map(as_pairs, batch_spans.to_pylist())),
        )

    return apply_text_udf(remove_from_batch, "string", text, spans)
