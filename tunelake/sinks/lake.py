"""A data lake: a root directory on shared storage and the catalog database its tables are registered in."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake import __version__
from tunelake.runtime import files
from tunelake.runtime.scratch import new_scratch_path
from tunelake.sinks.catalog import register_external_table
from tunelake.sinks.datasets import ParquetDataset, write_csv
from tunelake.sinks.partitioned import MONTH_COLUMN, BatchLog, MonthlyTable
from tunelake.sinks.tables import DoubleBufferedTable, UpsertTable

_MARKER_FILE = "_lake.json"
_SUBFOLDERS = frozenset({"data", "tables", "progress"})


def _validate_name(name: str) -> str:
    """Validate a name used in paths and SQL identifiers, to prevent path traversal and SQL injection."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name


class Lake:
    """A data lake whose jobs write only to `data/<name>`, `tables/<name>` and `progress/<name>` under its root.

    Jobs overwrite these paths, so a root that has any of these subdirectories but no lake marker file is rejected.
    """

    def __init__(self, spark: SparkSession, root_dir: str, database: str = "default"):
        self.spark = spark
        self.folder = files.qualify_path(spark, root_dir)
        self.database = _validate_name(database)
        self._claim_folder()
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            args={"name": database, "path": f"{self.folder}/tables"},
        )

    def _claim_folder(self) -> None:
        entries = files.list_names(self.spark, self.folder)
        if _MARKER_FILE in entries:
            return
        if conflicts := sorted(_SUBFOLDERS.intersection(entries)):
            raise FileExistsError(
                f"{self.folder} is not a lake, but holds {', '.join(conflicts)}; choose another folder"
            )
        files.write_json_atomic(
            self.spark,
            f"{self.folder}/{_MARKER_FILE}",
            {"created_by": f"tunelake {__version__}"},
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the shared checkpoint directory for a single job run."""
        return cls(spark, new_scratch_path(spark, "lake"), f"lake_{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        """Return the fixed path of a dataset, export or model."""
        return f"{self.folder}/data/{_validate_name(name)}"

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.folder}/progress/{_validate_name(name)}"

    def table_name(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_name(name)}"

    def _table_path(self, name: str) -> str:
        return f"{self.folder}/tables/{_validate_name(name)}"

    def dataset(self, name: str) -> ParquetDataset:
        """Return a Parquet dataset at a fixed path that each load fully overwrites."""
        return ParquetDataset(self.spark, self.path(name))

    def table(self, name: str) -> DoubleBufferedTable:
        """Return a catalog table that is replaced atomically."""
        return DoubleBufferedTable(
            self.spark, self.table_name(name), self._table_path(name)
        )

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        """Return a catalog table that supports upserts on `keys`."""
        return UpsertTable(
            self.spark, self.table_name(name), self._table_path(name), keys
        )

    def monthly_table(self, name: str, schema: StructType) -> MonthlyTable:
        """Return a catalog table whose monthly partitions are overwritten independently."""
        return MonthlyTable(self.spark, self.table_name(name), self.path(name), schema)

    def batch_log(
        self, name: str, schema: StructType, partition_by: str = MONTH_COLUMN
    ) -> BatchLog:
        """Return an append-only catalog table for streaming micro-batches."""
        return BatchLog(
            self.spark, self.table_name(name), self.path(name), schema, partition_by
        )

    def export_csv(self, name: str, df: DataFrame, *, header: bool = False) -> str:
        """Export `df` as CSV, overwriting any previous export with the same name, and return the output path."""
        write_csv(df, self.path(name), header=header)
        return self.path(name)

    def register(
        self,
        name: str,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Register the files at `path` as an external table without copying them, and return the table."""
        table = self.table_name(name)
        register_external_table(
            self.spark,
            table,
            files.qualify_path(self.spark, path),
            schema,
            file_format,
            **options,
        )
        return self.spark.table(table)

    def create_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as a new table. Raise without writing if the table already exists in the catalog or in storage."""
        if (
            self.spark.catalog.tableExists(self.table_name(name))
            or self.table(name).receipt()
        ):
            raise FileExistsError(f"table {self.table_name(name)} exists already")
        return self.table(name).replace(df)

    def scan(self, name: str) -> DataFrame:
        """Read a table or Parquet dataset from this lake, or any other table by its qualified name."""
        if "." in name:
            return self.spark.table(name)
        if self.table(name).receipt():
            self.table(name).register()
        elif keys := self.upsert_table(name, ()).stored_keys():
            return self.upsert_table(name, keys).read()
        elif not self.spark.catalog.tableExists(self.table_name(name)) and files.exists(
            self.spark, self.path(name)
        ):
            month_partitions = files.glob_paths(
                self.spark, f"{self.path(name)}/{MONTH_COLUMN}=*"
            )
            return (
                self.spark.read.parquet(self.path(name))
                if month_partitions
                else self.dataset(name).read()
            )
        return self.spark.table(self.table_name(name))
