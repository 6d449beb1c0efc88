"""Base class for streaming jobs that write to a snapshot store with exactly-once semantics.

Spark replays an interrupted micro-batch from its checkpoint with the same rows and batch ID. Each
batch is committed as one snapshot together with that ID, so a replay of a committed batch is
detected and skipped.

Late financial data must never be dropped, and a duplicate can arrive months later. The jobs
therefore set no watermark, and keep their deduplication state in RocksDB rather than on the heap.
"""

from __future__ import annotations

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import (
    estimated_bytes,
    map_concurrently,
    passing_scratch,
    scratch_path,
    session_conf,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.files import Folder
from tallyhouse.sources.snapshots import Attempt, SnapshotStore

# Caps the micro-batch size, and so the input of any one task. Remaining files go to later batches.
MAX_BATCH_BYTES = 16 << 30
# Bytes of history per state store partition in a backfill, with at least one partition per core.
HISTORY_BYTES_PER_PARTITION = 1 << 30

# Applied unless already set on the session.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Ensures only one thread at a time temporarily overrides the session config.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Streams Parquet files from ``<landing>/<table>/`` and publishes snapshots to ``target``.

    The checkpoint is also stored in ``target``, so a restart needs only the same two directories.
    """

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, landing: str, target: str):
        self.spark = spark
        self.landing = Folder(spark, landing)
        self.store = SnapshotStore(spark, target)

    @abstractmethod
    def new_rows(self, *streams: DataFrame) -> DataFrame:
        """Return a deduplicated stream of new rows, given one stream per input table."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, snapshot: Attempt) -> None:
        """Update the stored tables with one micro-batch of new rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result from the latest published snapshot."""

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep polling with e.g. ``interval="1 minute"``.

        The first run fixes the number of state store ``partitions``, which defaults to the number
        of shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query copies the session config on start, so the overrides are only needed until then.
        with _QUERY_START_LOCK, session_conf(self.spark, self._query_conf(partitions)):
            return (
                self.new_rows(*map(self._arrivals, self.inputs))
                .writeStream.foreachBatch(self.commit)
                .option("checkpointLocation", self.store.folder.path("progress"))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, partitions: int | None = None) -> None:
        self.start(partitions=partitions).awaitTermination()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and publish one micro-batch, skipping it if it is already committed."""
        batch_df.persist()
        try:
            # Even a skipped batch must be fully consumed, or its keys won't reach the state store.
            batch_df.count()
            snapshot = self.store.update()
            if snapshot.notes.get("batch_id", -1) < batch_id:
                with passing_scratch(self.spark):
                    self.apply(batch_df, snapshot)
                snapshot.publish(batch_id=batch_id)
        finally:
            batch_df.unpersist()

    def backfill(self, history: Extracts, deliveries: int = 3) -> DataFrame:
        """Replay historical data through the job in ``deliveries`` chunks and return the result.

        The job stops after each chunk and resumes from its checkpoint.
        """
        run_id = f"backfill-{uuid.uuid4().hex}"

        def stage_chunks(table: str) -> None:
            chunk_col = F.monotonically_increasing_id() % deliveries
            chunked_df = history[table].withColumn("instalment", chunk_col)
            chunked_df.write.partitionBy("instalment").parquet(
                self.landing.path(f"{run_id}/{table}")
            )

        def land_chunk(table: str, chunk_id: int) -> None:
            staging_path = f"{run_id}/{table}/instalment={chunk_id}"
            landing_path = f"{table}/{run_id}-{chunk_id}"
            self.landing.make(table)
            if self.landing.exists(staging_path):
                self.landing.rename(staging_path, landing_path)
            else:
                history[table].limit(0).write.parquet(self.landing.path(landing_path))

        # With a concurrent writer per chunk, a task can write its rows without sorting them first.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
        with _QUERY_START_LOCK, session_conf(self.spark, writer_conf):
            map_concurrently(self.spark, stage_chunks, self.inputs)
        history_bytes = sum(estimated_bytes(history[table]) for table in self.inputs)
        cores = self.spark.sparkContext.defaultParallelism
        for chunk_id in range(deliveries):
            for table in self.inputs:
                land_chunk(table, chunk_id)
            self.catch_up(max(cores, history_bytes // HISTORY_BYTES_PER_PARTITION))
        return self.result()

    def _query_conf(self, partitions: int | None) -> dict[str, str]:
        current_conf = self.spark.conf.getAll
        conf = {
            key: current_conf.get(key, value)
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            conf["spark.sql.shuffle.partitions"] = str(partitions)
        return conf

    def _arrivals(self, table: str) -> DataFrame:
        self.landing.make(table)
        return (
            self.spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES)
            # By default, Spark ignores files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(self.landing.path(table))
        )


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row per key over the stream's lifetime.

    Unlike a batch ``distinct``, streaming deduplication shuffles every duplicate of a row to one
    task. Each Arrow batch is therefore deduplicated before the shuffle, to limit skew if a source
    sends many copies of a row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def create_scratch_folders(spark: SparkSession) -> tuple[str, str]:
    """Return new landing and target paths in the shared scratch directory."""
    return scratch_path(spark, "landing"), scratch_path(spark, "stream")
