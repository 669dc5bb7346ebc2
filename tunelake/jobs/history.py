"""History tables built from monthly snapshots: joined popularity per month, and SCD Type 2 versions per artist."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number

from tunelake.plans.history import join_monthly_popularity
from tunelake.plans.readings import get_monthly_readings, timeline_window
from tunelake.runtime.scratch import staged
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import HISTORY, SNAPSHOT_BASE
from tunelake.sinks.lake import Lake

POPULARITY_HISTORY = "popularity_history"
ARTIST_VERSIONS = "artist_popularity_versions"


def load_history(
    track_snapshots: DataFrame,
    artist_snapshots: DataFrame,
    months: Sequence[datetime.date],
    lake: Lake,
    name: str = POPULARITY_HISTORY,
) -> DataFrame:
    """Overwrite only the given month partitions of the history table, and return the full table."""
    month_filter = col("snapshot_month").isin(list(months))
    table = lake.monthly_table(name, HISTORY)
    table.replace_months(
        join_monthly_popularity(
            track_snapshots.filter(month_filter), artist_snapshots.filter(month_filter)
        ),
        months,
    )
    return table.read()


def build_popularity_versions(readings: DataFrame) -> DataFrame:
    """Return one row per artist and period of unchanged popularity; `valid_to` is exclusive, and null if current."""
    unbounded_window = timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = readings.withColumns(
        {
            "position": row_number().over(timeline_window()),
            "end_position": count("*").over(unbounded_window) + 1,
            "previous": lag("popularity").over(timeline_window()),
        }
    ).filter(~col("popularity").eqNullSafe(col("previous")))
    return version_starts.select(
        col("id").alias("artist_id"),
        col("snapshot_month").alias("valid_from"),
        lead("snapshot_month").over(timeline_window()).alias("valid_to"),
        "popularity",
        (
            coalesce(lead("position").over(timeline_window()), "end_position")
            - col("position")
        ).alias("reading_count"),
    )


def merge_artist_versions(
    incoming_snapshots: DataFrame, lake: Lake, name: str = ARTIST_VERSIONS
) -> DataFrame:
    """Merge artist snapshot rows into the versions table and return it. Batches may arrive out of order.

    A late-arriving row can split a version and a correction can merge two, so the underlying readings are retained in
    `<name>_readings`. Only the artists in the incoming batch are recomputed.
    """
    readings_table = lake.upsert_table(f"{name}_readings", ["id"])
    versions_table = lake.upsert_table(name, ["artist_id"])
    snapshots = incoming_snapshots.select(*SNAPSHOT_BASE.names)
    if readings_table.exists():
        snapshots = snapshots.unionByName(
            readings_table.read().join(
                incoming_snapshots.select("id").distinct(), "id", "semi"
            )
        )
    with staged(get_monthly_readings(snapshots)) as monthly_readings:
        updated_versions = build_popularity_versions(monthly_readings)
        run_concurrently(
            lake.spark,
            lambda: readings_table.upsert(monthly_readings),
            lambda: versions_table.upsert(updated_versions),
        )
    return versions_table.read()
