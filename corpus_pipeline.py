"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is a corpus directory as described in `duecast.llm.queries`. Stages preserve their input
columns and handle nulls, duplicate rows and empty tables the same way as the underlying operators
(see `duecast.llm.documents`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, struct, when

from duecast.llm import mixing
from duecast.llm.decontamination import decontaminate
from duecast.llm.line_dedup import remove_repeated_lines
from duecast.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    read_table,
    plan_standard_mix,
)
from duecast.llm.simhash import drop_near_duplicates
from duecast.llm.tables import materialise
from duecast.sources.scratch import release_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring documents."""
    scored = train_quality_model(docs, sf_dir).score(
        docs.select("text", struct("*").alias("row"))
    )
    return scored.filter(col("score") >= QUALITY_THRESHOLD).select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars`.

    Documents left blank by this step contained only duplicate lines and are dropped.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_changed = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    # Filter via explode: predicate pushdown would evaluate the operator's last step twice.
    should_keep = ~is_changed | col("text").rlike(r"\S")
    return cleaned.select(
        row.alias("row"), explode(when(should_keep, lit([1])))
    ).select("row.*")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size and add `copy_no`."""
    return mixing.apply_mix(docs, plan_standard_mix(mixing.compute_source_sizes(docs)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            release_materialized(previous_docs)
    return docs
