"""Read input tables as streams and upsert streaming results into stored tables."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duecast.sources.book import table_path
from duecast.sources.files import Folder
from duecast.sources.published import PublishedTable
from duecast.sources.schemas import enforce_schema, get_schema_ddl
from duecast.sources.scratch import materialize, release_materialized

# A backlog is processed in micro-batches of about this size, each of which is checkpointed.
BYTES_PER_BATCH = 256 * 2**30
# After this many batches, the change log is compacted into a single directory of current rows.
BATCHES_BEFORE_FOLDING = 16
NO_BATCH_ID = -1

# Without watermarks, state never expires, so it must be stored on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's files as a stream, enforcing its declared schema."""
    path = table_path(data_dir, table)
    folder = Folder(spark, path)
    if not folder.exists() or folder.names():
        # A stream would read a missing column as null, so validate the existing files first.
        enforce_schema(spark.read.parquet(path), table)
    if not folder.exists():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return enforce_schema(reader.parquet(path), table)


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only its changed rows, and reads return the latest row per key. The batch
    number is committed with the rows, so a batch that is replayed after a restart is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._log = PublishedTable(spark, f"{path}/table")

    def exists(self) -> bool:
        return self._log.exists()

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist yet."""
        if not self.exists():
            self.upsert(rows, NO_BATCH_ID)

    def read(self) -> DataFrame:
        rows = self._log.read()
        is_compacted = len(self._log.manifest()["folders"]) <= 1
        return (rows if is_compacted else self._newest(rows)).drop("batch_no")

    def upsert(self, changed: DataFrame, batch_no: int) -> None:
        """Upsert one batch, which must contain at most one row per key."""
        rows = changed.withColumn("batch_no", lit(batch_no).cast("long"))
        manifest = self._log.manifest() if self.exists() else None
        if manifest and batch_no <= manifest["batch_no"]:
            # Spark commits a batch's state only as its rows are consumed, so consume replays too.
            changed.write.format("noop").mode("append").save()
        elif manifest and len(manifest["folders"]) >= BATCHES_BEFORE_FOLDING:
            self._log.replace(
                self._newest(self._log.read().unionByName(rows)), batch_no=batch_no
            )
        else:
            self._log.append(rows, batch_no=batch_no)

    def follow(
        self,
        updates_df: DataFrame,
        poll_seconds: int | None,
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate, resuming from its checkpoint, and return the current rows.

        Args:
            updates_df: Streaming aggregate, grouped by this table's key.
            poll_seconds: Trigger interval; the query runs until it is stopped. If None, process
                the available files and stop.
            complete: Transforms each micro-batch of changed aggregates into table rows.
        """

        def write_batch(changed: DataFrame, batch_no: int) -> None:
            if complete is None:
                self.upsert(changed, batch_no)
                return
            # A join may stop reading one side early, so materialize the batch to consume it fully.
            batch_df = materialize(changed)
            try:
                self.upsert(complete(batch_df), batch_no)
            finally:
                release_materialized(batch_df)

        writer = (
            updates_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(write_batch)
        )
        if poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
        query = _start_query(self.spark, writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.exists():
            write_batch(self.spark.createDataFrame([], updates_df.schema), NO_BATCH_ID)
        return self.read()

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self.key]
        return rows.groupBy(*self.key).agg(
            *[max_by(c, "batch_no").alias(c) for c in value_cols]
        )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with `ROCKSDB_STATE_CONF`, without overriding keys already set on the session.

    A query copies the session config when it starts, so the config can be restored immediately.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_CONF[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
