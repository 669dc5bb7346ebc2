"""Entry points that run the data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.catalog import union_datasets, run_per_dataset
from tunelake.quality import credits, deliveries, duplicates, profiles, validation
from tunelake.schemas import ARTISTS, DATASETS, TRACKS
from tunelake.sinks.lake import Lake
from tunelake.sources.archives import (
    extract_valid_blocks,
    latest_downloads,
    read_records,
)
from tunelake.sources.tables import read_table, read_tables


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wide table's missing values per column, before and after filling followers.

    Null and NaN count as missing; empty strings do not. Each of the 23 rows also includes the table's row count.
    """
    return profiles.missing_profile(*read_tables(spark, data_dir, "tracks", "artists"))


def credit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw tables and the wide table.

    Returns one row of counts. Null lists and empty or unknown ids drop rows, while multiple credits and duplicate
    artist rows add them.
    """
    return credits.credit_reconciliation(
        *read_tables(spark, data_dir, "tracks", "artists")
    )


def unmatched_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits with no matching artist and artists with no credits.

    The join silently drops both. `problem` is 'unknown' or 'uncredited', and `row_count` is the number of affected
    rows.
    """
    return credits.unmatched_artist_ids(
        *read_tables(spark, data_dir, "tracks", "artists")
    )


def credit_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names on tracks that differ from the artist table.

    A track's names and ids are paired by position. The comparison is case- and whitespace-sensitive, and each
    spelling is reported with its occurrence count.
    """
    return credits.credit_name_mismatches(
        *read_tables(spark, data_dir, "tracks", "artists")
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid lines in each delivered CSV file.

    Every line after the header is counted under exactly one status: skipped (invalid header), empty, malformed, bad
    number or valid.
    """
    return union_datasets(
        deliveries.csv_load_report(
            read_table(spark, data_dir, "track_csv_lines"), TRACKS
        ),
        deliveries.csv_load_report(
            read_table(spark, data_dir, "artist_csv_lines"), ARTISTS
        ),
    )


def snapshot_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and timeliness of each monthly snapshot.

    A row is late if it arrives on or after the fourth day of the following month, and unusable if its id or
    popularity is null. An id counts as corrected if it was delivered with different popularity values.
    """
    feeds = read_tables(spark, data_dir, "track_snapshots", "artist_snapshots")
    return run_per_dataset(deliveries.snapshot_delivery_report, *feeds)


def export_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks and artists added, removed and changed in each monthly export.

    Only archives that a refresh would load are counted, so a large number of removed ids suggests missing or rejected
    downloads.
    """
    valid_blocks_df = extract_valid_blocks(
        latest_downloads(read_table(spark, data_dir, "catalog_archives"))
    )
    exports = [
        read_records(valid_blocks_df, dataset, "snapshot_month") for dataset in DATASETS
    ]
    return run_per_dataset(deliveries.export_turnover, *exports)


def track_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split track rows into valid and invalid, and return the rule violations.

    The rules require an id, a name, an artist, a valid release date and values within their documented ranges. A row
    appears once for each rule it violates.
    """
    return validation.validate_tracks(
        read_table(spark, data_dir, "tracks"), Lake.fresh(spark)
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate track and artist ids and their conflicting columns.

    Duplicate ids cause join fan-out. `version_count` is 1 for exact duplicates; otherwise `differing_columns` lists
    the columns that conflict.
    """
    return run_per_dataset(
        duplicates.duplicate_ids, *read_tables(spark, data_dir, "tracks", "artists")
    )


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group re-releases under the most popular id of their recording.

    Tracks belong to the same recording if they have the same title and artists and their durations are within two
    seconds of each other, directly or transitively. Tracks with no duplicates are omitted.
    """
    return duplicates.duplicate_recordings(read_table(spark, data_dir, "tracks"))
