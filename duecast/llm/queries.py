"""Queries that run each operator with its production settings on the tables in a corpus folder.

The folder contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, quality,
toxic) and `benchmark.parquet` (item_id, text). Every report has one row per row of `documents`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    trim,
)

from duecast.llm import mixing
from duecast.llm.decontamination import find_contamination
from duecast.llm.documents import text
from duecast.llm.exact_dedup import mark_exact_duplicates, normalise_whitespace
from duecast.llm.language_model import score_documents
from duecast.llm.licences import scan_licences
from duecast.llm.line_dedup import remove_repeated_lines
from duecast.llm.quality import QualityModel, fit_quality
from duecast.llm.simhash import mark_near_duplicates
from duecast.llm.spans import count_covered_words
from duecast.llm.substring_dedup import remove_repeated_passages
from duecast.llm.toxicity import fit_toxicity

LABEL_FOLDS = 5
TEXT_FOLDS = 10
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_REPEATS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag about one in `n_folds` documents as held out from training, based on a hash of the id."""
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return coalesce(fold == 0, lit(True)).alias("held_out")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out(LABEL_FOLDS))


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the production quality classifier on `docs`."""
    return fit_quality(docs, read_training_labels(docs.sparkSession, folder))


def plan_standard_mix(sources: DataFrame) -> DataFrame:
    """Build the production mixing plan from the output of `compute_source_sizes`."""
    weighted = mixing.with_cyclic_weights(sources, MIX_WEIGHTS)
    return mixing.plan_mix(weighted, MIX_VOLUME, MIX_MAX_REPEATS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which items match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        count_covered_words(col("spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality probability and whether it meets `QUALITY_THRESHOLD`."""
    docs = read_table(spark, folder, "documents")
    return (
        train_quality_model(docs, folder)
        .score(docs)
        .select(*_prediction_columns(QUALITY_THRESHOLD))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability and perplexity, with a unigram baseline score."""
    scored = score_documents(
        read_table(spark, folder, "documents"), ~held_out(TEXT_FOLDS)
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    score_cols = ("base_score", "score", "perplexity")
    return scored.select("doc_id", held_out(TEXT_FOLDS), *count_cols, *score_cols)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licence each document matches, and all it matches or mentions, comma-separated."""
    return scan_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "licence",
        size("notices").cast("long").alias("n_notices"),
        array_join("licences", ",").alias("licences"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text without later copies of repeated lines, plus removal counts."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    n_runs = size("runs").cast("long").alias("n_runs")
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", n_runs, text().alias("text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the production mix, including repeats."""
    docs = read_table(spark, folder, "documents").withColumn(
        "size", mixing.word_count()
    )
    mixed = mixing.with_copy_counts(
        docs, plan_standard_mix(mixing.compute_source_sizes(docs, col("size")))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    marked = mark_near_duplicates(read_table(spark, folder, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return marked.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in repeated passages and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        count_covered_words(col("spans")).alias("n_removed"),
        sha2(trim(normalise_whitespace()), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity probability and its offending sentences, one per line."""
    docs = read_table(spark, folder, "documents")
    scored = fit_toxicity(docs, read_training_labels(spark, folder)).score(
        docs, TOXICITY_THRESHOLD
    )
    offending = array_join("offending.sentence", "\n").alias("offending")
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "n_sentences", offending
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group and a digest of its normalised text."""
    docs = read_table(spark, folder, "documents")
    marked = mark_exact_duplicates(
        docs.withColumn("text_sha256", sha2(normalise_whitespace(), 256))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out(LABEL_FOLDS), "score", predicted]
