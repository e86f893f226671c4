"""Shared classifier utilities: label joins, document frequencies and training data sampling."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, xxhash64

from duecast.functions.expressions import with_columns, named_columns, union_by_name
from duecast.llm.documents import text
from duecast.llm.housekeeping import release_worker_memory
from duecast.llm.tables import materialise, prefilter_by_bitmap
from duecast.llm.words import slice_by_bytes, sorted_unique

FEATURE_BITS = 21
N_FEATURES = 1 << FEATURE_BITS
_COUNT_BLOCKS = 64
_BLOCK_SIZE = 2 * N_FEATURES // _COUNT_BLOCKS

FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Result = TypeVar("Result")


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and total text bytes used to fit a model's weights."""

    documents: int
    text_bytes: int


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def distinct_pairs(
    doc_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature) pairs in sorted order."""
    pairs = sorted_unique(doc_indices << FEATURE_BITS | features)
    return pairs >> FEATURE_BITS, pairs & (N_FEATURES - 1)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join documents to their 0/1 labels and materialise `doc_hash`, `text` and `label`.

    Other label values, null ids and ids with conflicting labels are ignored. Duplicate document
    rows count once.
    """
    valid_labels_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(label="min(label)", highest="max(label)"))
        .filter("label = highest")
    )
    candidates_df = prefilter_by_bitmap(
        docs.select("doc_id", "text"), valid_labels_df, "doc_id"
    )
    # Repartition by id so that deduplication and the label join share one shuffle.
    texts_df = candidates_df.repartition("doc_id").distinct()
    doc_hash = xxhash64("doc_id", "text").alias("doc_hash")
    return materialise(
        texts_df.join(valid_labels_df, "doc_id").select(
            doc_hash, text().alias("text"), "label"
        )
    )


def deduplicate_texts(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate the output of `join_labels` by text and label across ids, and materialise it."""
    grouped = labelled_df.groupBy(sha2("text", 256), "label")
    min_hashes_df = grouped.agg(F.min("doc_hash").alias("doc_hash")).select("doc_hash")
    return materialise(labelled_df.join(min_hashes_df, "doc_hash", "left_semi"))


def compute_document_frequencies(
    labelled_df: DataFrame, extract_features: FeatureExtractor
) -> DataFrame:
    """Count the texts containing each feature, per label, as blocks for `to_count_matrix`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * N_FEATURES, np.int32)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                doc_indices, features = extract_features(batch["text"][rows])
                labels = batch["label"][rows].to_numpy()
                np.add.at(counts, 2 * features + labels[doc_indices], np.int32(1))
        blocks = [
            pa.compress(block, "zstd", True)
            for block in counts.reshape(-1, _BLOCK_SIZE)
        ]
        yield pa.record_batch({"block": range(_COUNT_BLOCKS), "counts": blocks})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = totals.setdefault(row["block"], np.zeros(_BLOCK_SIZE, np.int64))
            total += np.frombuffer(
                pa.decompress(row["counts"], 4 * _BLOCK_SIZE, "zstd"), np.int32
            )
        for block, total in totals.items():
            yield pa.record_batch(
                {"block": [block], "counts": [pa.compress(total, "zstd", True)]}
            )

    schema = "block long, counts binary"
    return (
        labelled_df.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )


def to_count_matrix(blocks: pa.Table) -> np.ndarray:
    """Convert the output of `compute_document_frequencies` to a label-by-feature matrix."""
    counts = np.zeros((_COUNT_BLOCKS, _BLOCK_SIZE), np.int64)
    for block, total in zip(blocks["block"].to_pylist(), blocks["counts"]):
        counts[block] = np.frombuffer(
            pa.decompress(total.as_py(), 8 * _BLOCK_SIZE, "zstd"), "i8"
        )
    return counts.reshape(-1, 2).T


def sample_training_data(
    labelled_df: DataFrame, features: Column, limit: SampleLimit
) -> DataFrame:
    """Sample texts in hash order up to `limit`, returning `doc_hash`, `label` and `features`."""
    sized_df = labelled_df.withColumn("size", octet_length("text"))
    eligible_df = sized_df.filter(col("size") <= limit.text_bytes)
    candidates_df = (
        eligible_df.select("doc_hash", "size")
        .orderBy("doc_hash")
        .limit(limit.documents)
    )
    cumulative_df = with_columns(
        candidates_df, so_far="sum(size) OVER (ORDER BY doc_hash)"
    )
    cutoff_hash = (
        cumulative_df.filter(col("so_far") <= limit.text_bytes)
        .agg(F.max("doc_hash"))
        .first()[0]
    )
    sample_df = eligible_df.filter(col("doc_hash") <= cutoff_hash)
    return sample_df.select("doc_hash", "label", features.alias("features"))


def run_on_executor(func: Callable[..., Result], **tables: DataFrame) -> Result:
    """Call `func` on one executor with `tables` as Arrow tables, and return its result.

    The tables must be bounded in size. The driver often has the least memory of any process, so it
    holds only the model.
    """
    names = list(tables)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_batches: dict[str, list[pa.RecordBatch]] = {name: [] for name in names}
        for batch in batches:
            for name in names:
                table_batches[name].append(
                    pa.RecordBatch.from_struct_array(batch[name].drop_null())
                )
        result = func(
            **{name: pa.Table.from_batches(table_batches.pop(name)) for name in names}
        )
        release_worker_memory()
        yield pa.record_batch({"result": [pickle.dumps(result)]})

    tagged_dfs = [df.select(struct("*").alias(name)) for name, df in tables.items()]
    non_empty_df = union_by_name(
        [*tagged_dfs, tagged_dfs[0].sparkSession.range(0, 1, numPartitions=1)]
    )
    return pickle.loads(
        non_empty_df.repartition(1)
        .mapInArrow(run_partition, "result binary")
        .collect()[0][0]
    )
