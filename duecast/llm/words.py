"""Vectorised tokenisation and hashing of Arrow text batches, with no Python object per word."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duecast.llm.housekeeping import release_worker_memory

SLICE_BYTES = 1 << 20
SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def make_translation_table(
    separators: bytes = string.whitespace.encode(), lower: bool = False
) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and, if `lower`, A-Z to a-z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(SPACE if byte in separators else table[byte] for byte in range(256))


CASE_SENSITIVE = make_translation_table()
LOWER_CASE = make_translation_table(lower=True)
# Treats ASCII letters, digits and all non-ASCII bytes as word characters.
ALPHANUMERIC = make_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)


class TokenisedTexts:
    """The words of a batch of texts, stored as byte ranges in a single buffer.

    Attributes:
        raw: The concatenated UTF-8 bytes of all texts, each preceded by a space.
        data: `raw` with the translation table applied.
        origins: The byte offset of each text in `data`.
        starts, ends: The byte range of each word in `data`.
        offsets: Text `i` contains the words from `offsets[i]` up to `offsets[i + 1]`.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array, translation: bytes):
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.raw = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = np.frombuffer(self.raw.translate(translation), np.uint8)
        self.origins = counts_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their byte offsets plus the end offset."""
        is_word_byte = self.data != SPACE
        normalised = self.data[1:][is_word_byte[1:] | is_word_byte[:-1]]
        return normalised.tobytes(), counts_to_offsets(self.ends - self.starts + 1)


def counts_to_offsets(counts) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of uint64 values."""
    return mix64(mix64(first + np.uint64(_HASH_MULTIPLIER)) + second)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. `data` must extend 8 bytes past the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    hashes = mix64(
        seeds ^ (uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


class RollingHash:
    """Constant-time hashing of short word n-grams using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * compute_powers(_HASH_MULTIPLIER), out=self._sums[1:])
        self._undo = compute_powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]
        )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about `target_bytes` of text each, to bound memory usage."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [*run_starts(byte_offsets // target_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    func: Callable[..., pa.Array | list], return_type: str, *columns: Column
) -> Column:
    """Apply `func` to slices of `columns` (text column first) as a scalar Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        chunks = [
            func(*[array[row_slice] for array in arrays])
            for row_slice in slice_by_bytes(arrays[0])
        ]
        chunks = [pa.array(chunk, arrow_type) for chunk in chunks]
        release_worker_memory()
        return pa.concat_arrays(chunks)

    return apply_to_slices(*columns)
