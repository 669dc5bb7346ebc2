"""Parquet file streaming sources, and helpers for starting streaming queries."""

import posixpath
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tunelake.runtime import files
from tunelake.runtime.session import session_settings
from tunelake.runtime.sizing import (
    get_shuffle_partitions,
    small_split_conf,
    choose_partition_count,
)
from tunelake.sinks.lake import Lake
from tunelake.sources.tables import SCHEMAS, resolve_table_path

_BATCH_BYTES_PER_CORE = 256 * 2**20
# By default Spark ignores files over a week older than the newest one, which could skip files moved in by a backfill.
_MAX_FILE_AGE = "36500d"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files arriving at or under `path`.

    A backlog is processed in micro-batches sized to the cluster, or limited to `files_per_batch` files if set.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int | None = None

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, table_name: str) -> "Feed":
        """Create a feed from an input table."""
        return cls(
            spark, resolve_table_path(spark, data_dir, table_name), SCHEMAS[table_name]
        )

    def stream(self) -> DataFrame:
        """Return the feed as a streaming DataFrame, including files of any age."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader.option(
                "maxBytesPerTrigger",
                _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism,
            )
        # The file source accepts a single file only if its path is a glob pattern.
        parent, name = posixpath.split(files.qualify_path(self.spark, self.path))
        return reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)

    def split_stream(self) -> DataFrame:
        """Return `stream` with small input splits, for jobs whose first-stage tasks buffer all the rows they read.

        On every micro-batch, a file source takes its split size from the session that created it. The source is
        therefore created in a dedicated session and shared with this one through a global temp view.
        """
        source_session = self.spark.newSession()
        view_name = f"feed_{uuid.uuid4().hex}"
        for key, value in (
            self.spark.conf.getAll | small_split_conf(self.spark)
        ).items() - source_session.conf.getAll.items():
            source_session.conf.set(key, value)
        replace(self, spark=source_session).stream().createGlobalTempView(view_name)
        try:
            return self.spark.readStream.table(
                f"{source_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            source_session.catalog.dropGlobalTempView(view_name)

    def landed(self) -> DataFrame:
        """Return the rows that have arrived so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def state_width(self) -> int:
        """Return the number of state partitions needed to aggregate the feed's current rows in memory."""
        return choose_partition_count(self.landed(), held=True)


def start(
    writer: DataStreamWriter, lake: Lake, query_name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query. It triggers every `interval`, or stops once caught up if that is None."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", lake.progress_path(query_name))
        .trigger(**trigger)
        .start()
    )


def start_stateful_stream(
    writer: DataStreamWriter,
    lake: Lake,
    query_name: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start or resume a keyed aggregation in update mode, emitting the keys updated by each micro-batch.

    Late rows are always accepted, so there is no watermark, and RocksDB keeps the growing state off-heap. Spark fixes
    the state partition count on first start: `state_partitions`, or else the session's shuffle partition count.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or get_shuffle_partitions(lake.spark)
        ),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # All state stores on an executor share one memory limit, regardless of how many partitions it hosts.
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    }
    with session_settings(lake.spark, settings):
        return start(writer.outputMode("update"), lake, query_name, interval)
