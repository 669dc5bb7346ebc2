"""Exports for the business team: the dashboard tile table, track chart files and sample data."""

from pyspark.sql import DataFrame

from tunelake.jobs.ingest import TableNames
from tunelake.operators.ranking import sort_range_partitioned, top_n
from tunelake.plans.catalog import chart_order, deduplicate_tracks
from tunelake.plans.wide import flatten_credits
from tunelake.reports.charts import full_track_chart
from tunelake.reports.dashboard import dashboard_tiles
from tunelake.runtime.scratch import materialize, scratch_scope
from tunelake.sinks.datasets import CSV_EXPORT_OPTIONS
from tunelake.sinks.lake import Lake


@scratch_scope()
def refresh_dashboard(
    lake: Lake, wide: str = TableNames.wide, name: str = "dashboard_tiles"
) -> DataFrame:
    """Compute all eight tiles from a single version of the wide table and atomically replace the tile table."""
    return lake.table(name).replace(dashboard_tiles(lake.scan(wide)).repartition(1))


def export_top_tracks(
    tracks: DataFrame, lake: Lake, n: int = 1000, name: str = "top_tracks_csv"
) -> DataFrame:
    """Write the `n` most popular tracks to a single headerless CSV file in rank order, and read it back."""
    unique_tracks = deduplicate_tracks(tracks).select(
        "track_id", "track_name", "track_popularity", "release_date"
    )
    top_tracks = top_n(unique_tracks, chart_order("track"), n)
    path = lake.export_csv(name, top_tracks.coalesce(1).sortWithinPartitions("rank"))
    return lake.spark.read.options(**CSV_EXPORT_OPTIONS).csv(path, top_tracks.schema)


@scratch_scope()
def publish_track_chart(
    tracks: DataFrame, lake: Lake, name: str = "track_chart"
) -> DataFrame:
    """Publish the full track chart, globally sorted by position when the files are read in name order."""
    return lake.dataset(name).publish(
        sort_range_partitioned(full_track_chart(tracks), ["chart_position"])
    )


def export_preview(
    tracks: DataFrame, lake: Lake, n: int = 5, name: str = "credit_preview_csv"
) -> DataFrame:
    """Export `n` arbitrary flattened credit rows as headerless CSV, and return the same rows."""
    sample = materialize(flatten_credits(tracks, "cleaned_artist_id").limit(n))
    lake.export_csv(name, sample)
    return sample
