"""Queries that read archives directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources import archives
from tunelake.sources.tables import read_table


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track records of every valid archive, each with its `archive_id`."""
    valid_blocks = archives.extract_valid_blocks(
        read_table(spark, data_dir, "catalog_archives")
    )
    return archives.read_records(valid_blocks, "tracks", "archive_id")


def rejected_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths to download again because their latest archive can't be loaded, with the rejection reason."""
    latest_archives = archives.latest_downloads(
        read_table(spark, data_dir, "catalog_archives")
    )
    return archives.rejected_archives(archives.extract_csv_blocks(latest_archives))
