"""Parquet catalog tables partitioned by month or day, with per-partition overwrites or appends."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tunelake.runtime import files
from tunelake.schemas import INTEGER, build_schema
from tunelake.sinks.catalog import add_partitions, register_partitioned_table
from tunelake.sinks.datasets import empty_dataframe

log = logging.getLogger(__name__)

MONTH_COLUMN = "snapshot_month"
BATCH_ID_COLUMN = "batch_id"

# With the default committer, the next write would also commit output left by the completed tasks of a killed write.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class MonthlyTable:
    """A history table partitioned by month, in which any month can be reloaded without affecting the others."""

    spark: SparkSession
    name: str
    path: str
    schema: StructType

    def replace_months(self, df: DataFrame, months: Sequence[datetime.date]) -> None:
        """Overwrite the partitions for `months` with `df`. A month with no rows in `df` is truncated."""
        register_partitioned_table(
            self.spark, self.name, self.path, self.schema, [MONTH_COLUMN]
        )
        partition_dirs = [f"{self.path}/{MONTH_COLUMN}={month}" for month in months]
        files_before = {
            partition_dir: files.list_names(self.spark, partition_dir)
            for partition_dir in partition_dirs
        }
        df = df.select(*self.schema.names)
        # Rebalance by month, or every task would write a file to every partition.
        output_df = df.hint("rebalance", MONTH_COLUMN) if len(months) > 1 else df
        # Use zstd: within a month, most bytes are unique random IDs, which Snappy can't compress.
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", compression="zstd"
        )
        writer.parquet(self.path, "overwrite", partitionBy=MONTH_COLUMN)

        # Dynamic partition overwrite skips months with no new rows. Detect them by their unchanged file names.
        for partition_dir, file_names in files_before.items():
            if file_names and file_names == files.list_names(self.spark, partition_dir):
                empty_dataframe(self.spark, self.schema).drop(
                    MONTH_COLUMN
                ).write.parquet(partition_dir, "overwrite")
        add_partitions(
            self.spark, self.name, [{MONTH_COLUMN: month} for month in months]
        )
        self.spark.catalog.refreshTable(self.name)
        log.info("replaced %d months of %s", len(months), self.name)

    def read(self) -> DataFrame:
        """Read the table. Filtering on `snapshot_month` prunes partitions."""
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only streaming sink, partitioned by the date column `partition_by`. Each row has its `batch_id`."""

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    partition_by: str = MONTH_COLUMN

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *build_schema(**{BATCH_ID_COLUMN: INTEGER})])

    def _dates(self) -> set[str]:
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch with exactly-once semantics.

        A marker file records the last batch started. Replaying it appends only rows the earlier attempt didn't write.
        """
        register_partitioned_table(
            self.spark, self.name, self.path, self._stored_schema, [self.partition_by]
        )
        batch_df = df.select(
            *self.schema.names, lit(batch_id).cast(INTEGER).alias(BATCH_ID_COLUMN)
        )
        known_dates, marker_path = self._dates(), f"{self.path}/_begun"
        # A marker truncated by an interrupted write has no trailing newline.
        last_batch_id, is_marker_complete, _ = (
            files.read_text(self.spark, marker_path) or ""
        ).partition("\n")
        if known_dates and not (is_marker_complete and int(last_batch_id) < batch_id):
            batch_df, known_dates = (
                batch_df.exceptAll(
                    self.read().filter(col(BATCH_ID_COLUMN) == batch_id)
                ),
                set(),
            )
        files.write_text(self.spark, marker_path, f"{batch_id}\n")
        batch_df.write.options(**_TASK_COMMIT_OPTIONS).parquet(
            self.path, "append", partitionBy=self.partition_by
        )
        add_partitions(
            self.spark,
            self.name,
            [{self.partition_by: date} for date in self._dates() - known_dates],
        )
        self.spark.catalog.refreshTable(self.name)
        log.info("appended batch %d to %s", batch_id, self.name)

    def read(self, dates: Sequence[datetime.date] | None = None) -> DataFrame:
        """Read the partitions for `dates` (default: all) with `batch_id`, without listing files in other partitions."""
        schema = self._stored_schema
        stored_dates = self._dates()
        selected_dates = (
            stored_dates
            if dates is None
            else stored_dates.intersection(map(str, dates))
        )
        if not selected_dates:
            return empty_dataframe(self.spark, schema)
        paths = [
            f"{self.path}/{self.partition_by}={date}" for date in sorted(selected_dates)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )
