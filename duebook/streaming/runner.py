"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.schemas import SOURCE_SCHEMAS, to_ddl
from duebook.session import default_settings, is_local_mode
from duebook.sources.folders import Folder
from duebook.sources.scratch import scratch_scope
from duebook.sources.warehouse import Warehouse

# By default, the file source skips new files over a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "365000d"
# A running stream deletes the table versions it wrote, retaining this many before the current one.
NUM_VERSIONS_TO_RETAIN = 3

# Ledger rows can arrive months late and must still be counted, so these streams have no watermark.
# State therefore grows with the data and is kept on disk rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream from the Parquet files that arrive under ``path``."""
    reader = spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


@dataclass(frozen=True)
class BatchSink:
    """Idempotent ``foreachBatch`` sink for the stream ``name``.

    ``store`` receives each micro-batch and its 1-based batch number, which it uses as the load or
    version number of its output. ``last_stored`` returns the number of the last fully committed
    batch. After a failure, Spark replays a batch under the same number, so committed output is
    left unchanged.
    """

    warehouse: Warehouse
    name: str
    store: Callable[[DataFrame, int], object]
    last_stored: Callable[[], int]

    def checkpoint(self) -> Folder:
        """Return the checkpoint folder, where Spark stores the stream's progress and state."""
        return self.warehouse.folder / "_checkpoints" / self.name

    def start(self, df: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        """Start a stream that runs every ``trigger_interval``, or until caught up if it is None."""
        return self._start(df, "append", trigger_interval)

    def start_stateful(
        self, df: DataFrame, output_mode: str, trigger_interval: str | None
    ) -> StreamingQuery:
        """Start a stateful stream, such as an aggregation or a stream-stream join.

        Spark commits a batch's state as the batch is evaluated, so ``store`` must read it once.
        """
        with default_settings(
            df.sparkSession, _get_state_store_conf(df.sparkSession, output_mode)
        ):
            return self._start(df, output_mode, trigger_interval)

    def _start(
        self, df: DataFrame, output_mode: str, trigger_interval: str | None
    ) -> StreamingQuery:
        checkpoint = self.checkpoint()
        if self.last_stored() and not checkpoint.exists():
            # Batch numbers would restart, so new batches would be mistaken for replays.
            raise RuntimeError(
                f"The tables hold batches, but {checkpoint.path} is missing"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(self._take)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if batch_number > self.last_stored():
            with scratch_scope():
                self.store(batch_df, batch_number)
            if batch_number > NUM_VERSIONS_TO_RETAIN + 1:
                self.warehouse.free(self.warehouse.superseded(NUM_VERSIONS_TO_RETAIN))
        else:
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()


def _get_state_store_conf(spark: SparkSession, output_mode: str) -> dict[str, str]:
    # Complete mode outputs the entire state after every batch, so it is small enough for the heap.
    conf = {} if output_mode == "complete" else dict(STATE_STORE_CONF)
    if is_local_mode(spark):
        # Stateful partitions are never coalesced, and each of the default 200 writes its own files.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf
