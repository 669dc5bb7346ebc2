"""Artist time series from monthly snapshots: follower growth and catalog momentum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from tunelake.functions.dates import month_index
from tunelake.operators.aggregates import max_row_per_key
from tunelake.operators.joins import repartition_unless_skewed
from tunelake.plans.catalog import explode_artist_ids
from tunelake.plans.readings import get_reading_series, timeline_window, with_delta

_LAG_MONTHS = {"month": 1, "year": 12}


def compute_follower_growth(artist_snapshots: DataFrame) -> DataFrame:
    """Return monthly follower counts with the gain and growth rate since exactly one month and one year earlier."""
    valid_snapshots = repartition_unless_skewed(
        artist_snapshots.dropna(subset=["id", "followers"]), "id"
    )
    latest_counts = max_row_per_key(
        valid_snapshots, ["id", "snapshot_month"], ["landed_at", "followers"]
    )
    growth_columns = []
    for period, lag_months in _LAG_MONTHS.items():
        previous_followers = F.max("followers").over(
            timeline_window("month").rangeBetween(-lag_months, -lag_months)
        )
        gain = col("followers") - previous_followers
        growth_columns += [
            gain.alias(f"{period}_gain"),
            try_divide(gain, previous_followers).alias(f"{period}_rate"),
        ]
    return latest_counts.withColumn("month", month_index("snapshot_month")).select(
        col("id").alias("artist_id"), "snapshot_month", "followers", *growth_columns
    )


def compute_catalog_momentum(track_snapshots: DataFrame) -> DataFrame:
    """Compute track count, mean popularity, rising track count and mean change per credited artist and month."""
    return (
        explode_artist_ids(
            with_delta(get_reading_series(track_snapshots, "id_artists"))
        )
        .groupBy("artist_id", "snapshot_month")
        .agg(
            count("*").alias("track_count"),
            avg("popularity").alias("avg_popularity"),
            count_if(col("delta") > 0).alias("rising_tracks"),
            avg("delta").alias("avg_delta"),
        )
    )
