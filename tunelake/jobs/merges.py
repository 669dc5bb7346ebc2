"""Merge changes into stored tables. Merges are idempotent, and an interrupted write leaves its table unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from tunelake.functions.missing import nan_to_null
from tunelake.jobs.deliveries import quarantine_lines
from tunelake.jobs.ingest import TableNames
from tunelake.jobs.publish import store_wide_table
from tunelake.operators.aggregates import max_row_per_key
from tunelake.operators.joins import lookup_join
from tunelake.operators.screening import screened_join
from tunelake.plans.readings import get_latest_readings
from tunelake.plans.wide import fill_followers, wide_table
from tunelake.runtime.scratch import materialize, scratch_scope
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import ARTISTS, TRACKS, WIDE
from tunelake.sinks.lake import Lake
from tunelake.sinks.layout import cluster_by_range
from tunelake.sources.csv_files import VALID, validate_lines, parse_valid_records

NO_ID = "no_id"


def _get_unmatched_stored_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Anti-join the stored rows against the incoming ids, selecting only the columns of `incoming`."""
    return screened_join(
        stored.select(*incoming.columns),
        incoming.select("id"),
        ["id"],
        "anti",
        spread_by="name",
    )


def upsert_artist_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming records, which must be unique by id. Each replaces all stored rows with its id.

    The `action` column marks each row as 'updated', 'inserted' or 'kept'.
    """
    existing_ids = stored.select("id").distinct().withColumn("action", lit("updated"))
    upserted = incoming.join(existing_ids, "id", "left").fillna({"action": "inserted"})
    return (
        _get_unmatched_stored_rows(stored, incoming)
        .withColumn("action", lit("kept"))
        .unionByName(upserted)
    )


def _stage_latest_records(
    lines: DataFrame, schema: StructType, lake: Lake, name: str
) -> DataFrame:
    """Materialize the last delivered record per id. Invalid lines and lines without an id go to `<name>_quarantine`."""
    # The id is a record's first field.
    is_missing_id = (col("verdict") == VALID) & col("line_text").rlike(r'\A("")?,')
    validated_lines = validate_lines(lines, schema).withColumn(
        "verdict", when(is_missing_id, NO_ID).otherwise(col("verdict"))
    )
    order_cols = ["file_id", "line_no"]
    records = parse_valid_records(validated_lines, schema, *order_cols)
    latest_records = max_row_per_key(
        records, ["id"], [*order_cols, *schema.names[1:]]
    ).drop(*order_cols)
    staged_records, _ = run_concurrently(
        lake.spark,
        lambda: materialize(latest_records),
        lambda: quarantine_lines(validated_lines, lake, name),
    )
    return staged_records


@scratch_scope()
def upsert_artists(
    lines: DataFrame, lake: Lake, name: str = TableNames.artists
) -> DataFrame:
    """Upsert CSV deliveries into the stored artist table, keeping the last delivered record per id.

    Invalid lines, including those without an id, go to `<name>_quarantine`.
    """
    table = lake.table(name)
    incoming = _stage_latest_records(lines, ARTISTS, lake, name)
    return table.replace(
        cluster_by_range(
            upsert_artist_records(table.read(), incoming), "popularity", "id"
        )
    )


@scratch_scope()
def merge_deliveries(
    track_lines: DataFrame,
    artist_lines: DataFrame,
    lake: Lake,
    names: TableNames = TableNames(),
) -> DataFrame:
    """Upsert CSV deliveries into both raw tables, then incrementally update the wide table and return it.

    Only the credits of delivered tracks and artists are rejoined. They depend only on the deliveries and the unchanged
    raw rows, so a rerun produces the same result regardless of which tables an interrupted run had already replaced.
    """
    incoming_tracks, incoming_artists = run_concurrently(
        lake.spark,
        lambda: _stage_latest_records(track_lines, TRACKS, lake, names.tracks),
        lambda: _stage_latest_records(artist_lines, ARTISTS, lake, names.artists),
    )
    unchanged_tracks = _get_unmatched_stored_rows(
        lake.table(names.tracks).read(), incoming_tracks
    )
    unchanged_artists = _get_unmatched_stored_rows(
        lake.table(names.artists).read(), incoming_artists
    )
    merged_tracks, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(names.tracks).replace(
            cluster_by_range(
                unchanged_tracks.union(incoming_tracks), "popularity", "id"
            )
        ),
        lambda: lake.table(names.artists).replace(
            cluster_by_range(
                unchanged_artists.union(incoming_artists), "popularity", "id"
            )
        ),
    )

    unchanged_rows = wide = lake.table(names.wide).read()
    for join_key, incoming in (
        ("track_id", incoming_tracks),
        ("artist_id", incoming_artists),
    ):
        incoming_ids = incoming.select(col("id").alias(join_key))
        unchanged_rows = screened_join(
            unchanged_rows,
            incoming_ids,
            [join_key],
            "anti",
            spread_by="duration_ms",
            keys_like=wide,
        )
    recomputed_rows = wide_table(incoming_tracks, unchanged_artists).union(
        wide_table(merged_tracks, incoming_artists, screened_join)
    )
    return store_wide_table(
        recomputed_rows.unionByName(unchanged_rows), lake, names.wide
    )


def _apply_updates(
    wide: DataFrame, updates: DataFrame, join_key: str, keys_like: DataFrame
) -> DataFrame:
    value_cols = [name for name in updates.columns if name != join_key]
    update_structs = updates.select(join_key, struct(*value_cols).alias("update"))
    joined = lookup_join(
        wide,
        update_structs,
        [join_key],
        "left",
        spread_by="duration_ms",
        keys_like=keys_like,
    )
    return joined.withColumns(
        {name: coalesce(f"update.{name}", name) for name in value_cols}
    ).select(*WIDE.names)


def apply_latest_snapshots(
    wide: DataFrame, track_snapshots: DataFrame, artist_snapshots: DataFrame
) -> DataFrame:
    """Update popularity and followers from each id's latest reading. No rows are added or removed."""
    track_updates = get_latest_readings(track_snapshots).select(
        col("id").alias("track_id"), col("popularity").alias("track_popularity")
    )
    artist_updates = fill_followers(
        get_latest_readings(
            artist_snapshots, nan_to_null("followers").alias("followers")
        )
    ).select(
        col("id").alias("artist_id"),
        col("popularity").alias("artist_popularity"),
        "followers",
    )
    return _apply_updates(
        _apply_updates(wide, artist_updates, "artist_id", wide),
        track_updates,
        "track_id",
        wide,
    )


def merge_pulls(
    track_snapshots: DataFrame,
    artist_snapshots: DataFrame,
    lake: Lake,
    name: str = TableNames.wide,
) -> DataFrame:
    """Update the stored wide table from the monthly snapshots, keeping it clustered."""
    merged = apply_latest_snapshots(
        lake.table(name).read(), track_snapshots, artist_snapshots
    )
    return store_wide_table(merged, lake, name)
