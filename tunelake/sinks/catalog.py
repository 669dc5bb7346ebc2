"""Register files as tables in the Spark catalog. All operations are metadata-only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tunelake.runtime import files


def _has_external_table(spark: SparkSession, name: str) -> bool:
    """Return whether `name` exists. Raise if it isn't external, since dropping a managed table deletes its data."""
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return True


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Register `name` as an external table at `path`, replacing any existing definition.

    If `schema` is None, Spark infers it from the files.
    """
    if _has_external_table(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path, file_format, schema, **options)


def set_table_location(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Point the Parquet table `name` at `path`. An existing table is dropped and recreated only on a schema change."""
    if (
        _has_external_table(spark, name)
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            args={"name": name, "path": path},
        )
        spark.catalog.refreshTable(name)
    else:
        register_external_table(spark, name, path, schema)


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Register a partitioned Parquet table and recover its existing partitions. No-op if `name` already exists."""
    if _has_external_table(spark, name):
        return
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
        f" PARTITIONED BY ({', '.join(partition_by)}) LOCATION :path",
        args={"name": name, "path": path},
    )
    if files.list_names(spark, path):
        spark.catalog.recoverPartitions(name)


def add_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, object]]
) -> None:
    """Register written partitions in the catalog. Partition values must be dates or numbers."""
    specs = {
        ", ".join(f"{column} = '{value}'" for column, value in partition.items())
        for partition in partitions
    }
    if specs:
        clauses = " ".join(f"PARTITION ({spec})" for spec in sorted(specs))
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}",
            args={"name": name},
        )
