"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from duecast.sources.files import TemporaryFolder

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="duecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    return TemporaryFolder(spark, shared_folder(spark)).path


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back, so it is computed only once.

    The result survives executor loss. Parquet also enables column and partition pruning in
    downstream steps and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark))
    df.write.parquet(f"{folder.path}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Do not read them afterwards."""
    for df in materialized_dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def release_partition(materialized_df: DataFrame, column: str, value: str) -> None:
    """Delete the `column=value` partition of a materialized DataFrame. Both must be identifiers."""
    if not (column.isidentifier() and value.isidentifier()):
        raise ValueError(f"{column}={value} does not name a partition")
    _MATERIALIZED_FOLDERS[materialized_df].remove(f"rows/{column}={value}")
