"""Readers for the catalog's input tables, which share one data directory, such as a lake's `data` directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelake import schemas
from tunelake.runtime import files

SCHEMAS = {
    "tracks": schemas.TRACKS,
    "artists": schemas.ARTISTS,
    "track_snapshots": schemas.TRACK_SNAPSHOTS,
    "artist_snapshots": schemas.ARTIST_SNAPSHOTS,
    "catalog_archives": schemas.ARCHIVES,
    "track_csv_lines": schemas.CSV_LINES,
    "artist_csv_lines": schemas.CSV_LINES,
    "related_artist_files": schemas.RELATED_ARTIST_FILES,
}


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a table's path: the file or directory `<table_name>.parquet`, or else the directory `<table_name>`."""
    for path in (f"{data_dir}/{table_name}.parquet", f"{data_dir}/{table_name}"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds no table {table_name}")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        resolve_table_path(spark, data_dir, table_name)
    )
    # Restore the declared column order, since Spark puts a lake table's partition columns last.
    return (
        df.select(*SCHEMAS[table_name].names)
        if "snapshot_month" in SCHEMAS[table_name].names
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
