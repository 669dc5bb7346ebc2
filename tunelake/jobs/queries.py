"""Batch job entry points. Each runs against a data directory, writes to a new lake and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs import (
    deliveries,
    export_history,
    exports,
    history,
    ingest,
    merges,
    publish,
    scoring,
)
from tunelake.jobs.ingest import TableNames
from tunelake.plans.catalog import union_datasets
from tunelake.plans.readings import is_late_arrival, collect_snapshot_months
from tunelake.plans.wide import filter_by_artist_popularity, wide_table
from tunelake.quality.profiles import column_types
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import ARTISTS, TRACKS, WIDE
from tunelake.sinks.datasets import empty_dataframe
from tunelake.sinks.lake import Lake
from tunelake.sources.tables import read_table, read_tables, resolve_table_path


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest month's archives and return the union of both raw tables.

    Only the latest download of each path is read, and an invalid one is skipped entirely. Records are stored as
    delivered, with empty fields as null. The `dataset` column distinguishes tracks from artists.
    """
    archives = read_table(spark, data_dir, "catalog_archives")
    lake = Lake.fresh(spark)
    months = collect_snapshot_months(archives)
    if not months:
        return union_datasets(
            empty_dataframe(spark, TRACKS), empty_dataframe(spark, ARTISTS)
        )
    ingest.ingest_month(archives, months[-1], lake)
    return union_datasets(lake.scan(TableNames.tracks), lake.scan(TableNames.artists))


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every archive into the lake and return the manifest of its members.

    This is the raw record of what was received, so superseded downloads are included and no member is parsed. Each
    member is listed with its size and SHA-256; a corrupt archive has the single status 'unreadable'.
    """
    return ingest.extract_archives(
        read_table(spark, data_dir, "catalog_archives"), Lake.fresh(spark)
    )


def publish_tracks_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table via its headerless CSV export.

    This guarantees that the table and the export hold the same values. CSV can't distinguish null, NaN and empty
    strings, so all three are read back as null.
    """
    lake = Lake.fresh(spark)
    lake.register(
        TableNames.tracks, resolve_table_path(spark, data_dir, "tracks"), TRACKS
    )
    lake.register(
        TableNames.artists, resolve_table_path(spark, data_dir, "artists"), ARTISTS
    )
    return publish.publish_via_csv(lake)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the archives for each month, oldest first, and return the final wide table.

    Each refresh overwrites all three tables, so only the latest month remains. Credits are matched across all of a
    month's archives.
    """
    archives = read_table(spark, data_dir, "catalog_archives")
    lake = Lake.fresh(spark)
    wide_df = empty_dataframe(spark, WIDE)
    for month in collect_snapshot_months(archives):
        wide_df = publish.refresh_month(archives, month, lake)
    return wide_df


def archive_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every month from its archives, retaining the popularity history, and return the trends.

    Returns one row per track or artist per month. `delta` is the change since the previous calendar month, if the id
    was in that export, and `trend_rank` ranks each month's ten largest changes.
    """
    archives = read_table(spark, data_dir, "catalog_archives")
    lake = Lake.fresh(spark)
    export_history.refresh_with_history(
        archives, collect_snapshot_months(archives), lake
    )
    return export_history.get_popularity_trends(lake)


def tracks_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table directly to a new table.

    Each track row is exploded by artist id and joined to every artist row with that id. Missing followers are filled
    with 0; no other cleaning is applied.
    """
    wide_df = wide_table(*read_tables(spark, data_dir, "tracks", "artists"))
    return Lake.fresh(spark).create_table(TableNames.wide, wide_df)


def _lake_with_wide_table(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.fresh(spark)
    publish.store_wide_table(
        wide_table(*read_tables(spark, data_dir, "tracks", "artists")), lake
    )
    return lake


def popularity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits of artists with a popularity of 70 to 100 from the clustered wide table.

    The table is clustered for this query: the range predicate is pushed down to the Parquet scan, which skips
    non-matching files.
    """
    return filter_by_artist_popularity(
        _lake_with_wide_table(spark, data_dir).scan(TableNames.wide), 70, 100
    )


def popularity_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight dashboard tiles from the stored wide table.

    The three totals have one row each and the five rankings up to ten, all with the schema (`tile`, `rank`,
    `entity_id`, `label`, `value`).
    """
    lake = Lake.fresh(spark)
    lake.create_table(
        TableNames.wide, wide_table(*read_tables(spark, data_dir, "tracks", "artists"))
    )
    return exports.refresh_dashboard(lake)


def wide_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table, then update its popularity and followers from the monthly snapshots.

    This keeps the dashboard current between full loads. Each track and artist is updated from its latest snapshot, if
    it has one. No rows are added or removed, and the clustering is preserved.
    """
    snapshots = read_tables(spark, data_dir, "track_snapshots", "artist_snapshots")
    return merges.merge_pulls(*snapshots, _lake_with_wide_table(spark, data_dir))


def artist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists table, then upsert the CSV deliveries into it.

    The latest delivered record for an id replaces all its existing rows, even where its fields are empty. `action`
    marks each row of the merged table as 'inserted', 'updated' or 'kept'.
    """
    lake = Lake.fresh(spark)
    lake.create_table(TableNames.artists, read_table(spark, data_dir, "artists"))
    return merges.upsert_artists(read_table(spark, data_dir, "artist_csv_lines"), lake)


def catalog_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and its wide table, then merge the CSV deliveries into all three tables.

    Credits that a delivered track no longer lists are deleted, artist updates propagate to all the artist's rows, and
    new artists are joined to previously unmatched credits. The resulting wide table matches a full rebuild.
    """
    lake, (tracks, artists) = Lake.fresh(spark), read_tables(
        spark, data_dir, "tracks", "artists"
    )
    run_concurrently(
        spark,
        lambda: lake.create_table(TableNames.tracks, tracks),
        lambda: lake.create_table(TableNames.artists, artists),
        lambda: publish.store_wide_table(wide_table(tracks, artists), lake),
    )
    return merges.merge_deliveries(
        *read_tables(spark, data_dir, "track_csv_lines", "artist_csv_lines"), lake
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the joined track and artist popularity history for every month.

    The wide table holds only the current state. The history has one row per month and credit, built from that month's
    track and artist snapshots.
    """
    tracks, artists = read_tables(
        spark, data_dir, "track_snapshots", "artist_snapshots"
    )
    return history.load_history(
        tracks, artists, collect_snapshot_months(artists), Lake.fresh(spark)
    )


def artist_popularity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 artist versions from the on-time rows, then merge late-arriving rows and corrections.

    A version is a run of snapshots with the same popularity, valid from `valid_from` until the next version starts. A
    missing month doesn't close it.
    """
    snapshots = read_table(spark, data_dir, "artist_snapshots")
    lake = Lake.fresh(spark)
    history.merge_artist_versions(snapshots.filter(~is_late_arrival()), lake)
    return history.merge_artist_versions(snapshots.filter(is_late_arrival()), lake)


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid lines of the track deliveries as a Parquet table.

    A line is valid if its file has the expected header, its quoting is well-formed and its numbers fit their column
    types. Invalid lines are quarantined with their raw text.
    """
    lines = read_table(spark, data_dir, "track_csv_lines")
    return deliveries.load_csv_lines(
        lines, TRACKS, Lake.fresh(spark), "delivered_tracks"
    )


def external_csv_autodetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the artist deliveries using schema inference, and return the inferred column types.

    Inference uses every record: a column is 'integer' or 'float' only if all its values are, and 'string' otherwise.
    The counts are computed by querying the new table.
    """
    lines = read_table(spark, data_dir, "artist_csv_lines")
    return column_types(
        deliveries.register_detected_csv(
            lines, ARTISTS.names, Lake.fresh(spark), "delivered_artists"
        )
    )


def related_artists_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendation files into a table of ranked related artists.

    `rank` is an entry's position in its list. Duplicates and unknown ids are kept; a malformed file is quarantined in
    full.
    """
    return deliveries.load_related_artists(
        read_table(spark, data_dir, "related_artist_files"), Lake.fresh(spark)
    )


def csv_export_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 1,000 most popular tracks as a single CSV file.

    The file is meant for a spreadsheet: it is sorted by rank and has no header. Returns the file's contents, read back.
    """
    return exports.export_top_tracks(
        read_table(spark, data_dir, "tracks"), Lake.fresh(spark)
    )


def sorted_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every track's overall chart position as sorted files.

    Tracks with equal popularity have different positions but the same `tied_rank`. `share_below` is the fraction of
    the catalog that is less popular.
    """
    return exports.publish_track_chart(
        read_table(spark, data_dir, "tracks"), Lake.fresh(spark)
    )


def preview_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five arbitrary flattened credit rows.

    This is a cheap preview of the join input. The selected rows may differ between runs.
    """
    return exports.export_preview(
        read_table(spark, data_dir, "tracks"), Lake.fresh(spark)
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both popularity models, and return their accuracy on the held-out tracks.

    Returns one row per model, with the `metric` name, its `value` and the `baseline` of a naive predictor.
    """
    return scoring.train_models(
        *read_tables(spark, data_dir, "tracks", "artists"), Lake.fresh(spark)
    )
