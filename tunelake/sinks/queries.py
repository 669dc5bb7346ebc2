"""Round-trip queries that write or register a data directory's tables through each sink and read them back."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.wide import wide_table
from tunelake.schemas import TRACKS, WIDE
from tunelake.sinks.datasets import CSV_EXPORT_OPTIONS
from tunelake.sinks.lake import Lake
from tunelake.sinks.layout import cluster_by_range
from tunelake.sources.tables import read_table, read_tables, resolve_table_path


def lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tracks to their fixed lake path."""
    return (
        Lake.fresh(spark)
        .dataset("tracks")
        .publish(read_table(spark, data_dir, "tracks"))
    )


def external_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the track files in place as an external table with an inferred schema."""
    return Lake.fresh(spark).register(
        "tracks_external", resolve_table_path(spark, data_dir, "tracks")
    )


def table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the artists as a new table."""
    return Lake.fresh(spark).create_table(
        "artists_data", read_table(spark, data_dir, "artists")
    )


def clustered_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the tracks table, clustered by popularity."""
    tracks_df = cluster_by_range(
        read_table(spark, data_dir, "tracks"), "popularity", "id"
    )
    return Lake.fresh(spark).table("tracks_data").replace(tracks_df)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tracks as headerless CSV."""
    path = Lake.fresh(spark).export_csv(
        "tracks_csv", read_table(spark, data_dir, "tracks")
    )
    return spark.read.options(**CSV_EXPORT_OPTIONS).csv(path, TRACKS)


def external_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table as headerless CSV and register an external table that maps its 23 columns by position."""
    lake = Lake.fresh(spark)
    path = lake.export_csv(
        "wide_csv", wide_table(*read_tables(spark, data_dir, "tracks", "artists"))
    )
    return lake.register("wide_external", path, WIDE, "csv", **CSV_EXPORT_OPTIONS)
