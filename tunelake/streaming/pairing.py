"""Stream-stream join of the track and artist snapshot feeds.

Each micro-batch joins its new credits to all artist snapshots so far, and its new artist snapshots to earlier credits,
so every pair is appended exactly once, whichever side arrives first. Artist snapshots are deduplicated and logged. A
credit is logged only if it is unmatched on arrival, since matched credits can be recovered from the pair log.
"""

import datetime
import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, make_dt_interval, rand, to_date
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from tunelake.operators.ranking import sort_range_partitioned
from tunelake.operators.reshape import prefix_columns
from tunelake.operators.screening import split_by_possible_match
from tunelake.plans.catalog import union_datasets, explode_artist_ids
from tunelake.plans.readings import is_valid_snapshot
from tunelake.runtime.scratch import materialize, scratch_scope, staged, staged_apart
from tunelake.runtime.session import run_concurrently, session_settings
from tunelake.runtime.sizing import small_split_conf, choose_partition_count
from tunelake.schemas import DATE, INTEGER, TEXT, TIMESTAMP, build_schema
from tunelake.sinks.lake import Lake
from tunelake.sinks.partitioned import BATCH_ID_COLUMN, BatchLog
from tunelake.streaming.feeds import Feed, start
from tunelake.streaming.lookback import (
    LANDING_DATE_COLUMN,
    append_deduplicated,
    read_lookback_window,
)

SNAPSHOT_PAIRS = "pull_pairs"

_TRACK_SNAPSHOT_FIELDS = {
    "track_id": TEXT,
    "track_landed_at": TIMESTAMP,
    "track_popularity": INTEGER,
}
_ARTIST_SNAPSHOT_FIELDS = {
    "artist_id": TEXT,
    "artist_landed_at": TIMESTAMP,
    "artist_popularity": INTEGER,
}
_CREDITS_SCHEMA = build_schema(
    snapshot_month=DATE, landed_on=DATE, **_TRACK_SNAPSHOT_FIELDS, artist_id=TEXT
)
_ARTISTS_SCHEMA = build_schema(
    snapshot_month=DATE, landed_on=DATE, **_ARTIST_SNAPSHOT_FIELDS
)
_PAIRS_SCHEMA = build_schema(
    snapshot_month=DATE, **_TRACK_SNAPSHOT_FIELDS, **_ARTIST_SNAPSHOT_FIELDS
)
# A join task holds a few hundred thousand credits, so this sample is enough to detect artists that would overload one.
_HOT_ARTIST_SAMPLE_FRACTION = 0.02
_SPARK_CONF = {
    # Allows rows partitioned by artist to be joined on artist and month without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Most of the stored data is random IDs, which Snappy can't compress.
    "spark.sql.parquet.compression.codec": "zstd",
}


def _select_entity_snapshots(entity: str, arrivals: DataFrame) -> DataFrame:
    snapshots = arrivals.filter(col("dataset") == f"{entity}s").withColumn(
        "landed_on", to_date("landed_at")
    )
    return prefix_columns(snapshots, f"{entity}_", ["id", "landed_at", "popularity"])


def _is_within_hours(hours: int) -> Column:
    return F.abs(col("track_landed_at") - col("artist_landed_at")) <= make_dt_interval(
        hours=lit(hours)
    )


def _join_within_hours(credits: DataFrame, artists: DataFrame, hours: int) -> DataFrame:
    same_month_pairs = lookup_join(
        credits,
        artists.drop("landed_on"),
        ["artist_id", "snapshot_month"],
        spread_by="track_id",
    )
    return same_month_pairs.filter(_is_within_hours(hours)).select(*_PAIRS_SCHEMA.names)


def _get_lookback_dates(rows: DataFrame, batch_id: int) -> DataFrame:
    """Return the distinct months and landing dates of `rows`.

    The result is materialized for reuse across lookback reads, except in the first batch, which has no history to read.
    """
    dates = rows.select("snapshot_month", LANDING_DATE_COLUMN).distinct()
    return materialize(dates) if batch_id else dates


def _read_prior_credits(
    credit_log: BatchLog,
    pair_log: BatchLog,
    batch_id: int,
    rows: DataFrame,
    dates: DataFrame,
    key: str,
    days: int,
) -> DataFrame:
    """Read a superset of the credits from earlier batches that match one of `rows` on month and `key` within `days`.

    `dates` holds the months and landing dates of `rows`. A matched credit appears once for each of its pairs.
    """
    logged_credits = read_lookback_window(credit_log, batch_id, dates, days).drop(
        LANDING_DATE_COLUMN
    )
    if not batch_id:
        return logged_credits
    months, min_date, max_date = dates.agg(
        collect_set("snapshot_month"),
        F.min(LANDING_DATE_COLUMN),
        F.max(LANDING_DATE_COLUMN),
    ).first()
    if not months:
        return logged_credits
    date_bounds = min_date - datetime.timedelta(days), max_date + datetime.timedelta(
        days + 1
    )
    in_time_range = col("track_landed_at").between(
        *(lit(bound).cast("timestamp_ntz") for bound in date_bounds)
    )
    matched_credits = (
        pair_log.read(months)
        .filter((col(BATCH_ID_COLUMN) < batch_id) & in_time_range)
        .select(*logged_credits.columns)
    )
    return split_by_possible_match(logged_credits.union(matched_credits), rows, [key])[
        0
    ]


def _ingest_artists(
    artist_log: BatchLog, batch_id: int, arrivals: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Log a batch's new artist snapshots and return them, along with the hot artist keys among the batch's credits.

    Spark doesn't push filters down into a micro-batch, so every action on it scans both feeds in full. A single pass
    therefore stages all artist snapshots and a sample of track snapshots large enough to detect hot keys.
    """
    should_stage = (col("dataset") == "artists") | (
        rand(seed=0) < _HOT_ARTIST_SAMPLE_FRACTION
    )
    with staged(arrivals.filter(should_stage)) as staged_df:
        # Stage the sample separately, so the size of the artist snapshots doesn't cause it to be downsampled again.
        with staged(
            explode_artist_ids(_select_entity_snapshots("track", staged_df)).select(
                "artist_id"
            )
        ) as sample_df:
            hot_keys = HotKeys.find(sample_df, ["artist_id"])
        num_partitions = choose_partition_count(arrivals, held=True)
        return (
            append_deduplicated(
                artist_log,
                batch_id,
                _select_entity_snapshots("artist", staged_df),
                "artist_landed_at",
                num_partitions,
            ),
            hot_keys,
        )


def _deduplicate_and_join_credits(
    credits: DataFrame,
    seen_credits: DataFrame,
    artists: DataFrame,
    hot_keys: HotKeys,
    hours: int,
) -> DataFrame:
    """Left-join the distinct credits not in `seen_credits` to same-month artist snapshots that landed within `hours`.

    The deduplication and the join share a single shuffle by artist.
    """
    columns = seen_credits.columns
    flagged_credits = credits.select(*columns, lit(False).alias("seen")).union(
        seen_credits.withColumn("seen", lit(True))
    )
    num_partitions = choose_partition_count(credits, held=True)
    salted_credits, salted_artists = (
        df.repartition(num_partitions, "artist_id", SALT_COLUMN)
        for df in (
            hot_keys.scatter_by_value(flagged_credits, columns),
            hot_keys.replicate(artists.drop(LANDING_DATE_COLUMN)),
        )
    )
    new_credits = (
        salted_credits.groupBy(*columns, SALT_COLUMN)
        .agg(F.max("seen").alias("seen"))
        .filter(~col("seen"))
    )
    join_keys = ["artist_id", SALT_COLUMN, "snapshot_month"]
    join_conditions = [
        *(col(key) == col(f"their_{key}") for key in join_keys),
        _is_within_hours(hours),
    ]
    return new_credits.join(
        prefix_columns(salted_artists, "their_", join_keys).hint("merge"),
        join_conditions,
        "left",
    ).select(*_PAIRS_SCHEMA.names)


@scratch_scope()
def _process_batch(
    credit_log: BatchLog,
    artist_log: BatchLog,
    pair_log: BatchLog,
    hours: int,
    arrivals: DataFrame,
    batch_id: int,
) -> None:
    valid_df = arrivals.dropna(subset=["snapshot_month", "landed_at"])
    lookback_days = math.ceil(hours / 24)
    credits = explode_artist_ids(_select_entity_snapshots("track", valid_df))
    new_artists, hot_keys = _ingest_artists(artist_log, batch_id, valid_df)
    credit_dates = _get_lookback_dates(credits, batch_id)
    artist_dates = _get_lookback_dates(new_artists, batch_id)
    read_prior_credits = partial(_read_prior_credits, credit_log, pair_log, batch_id)
    prior_artists, seen_credits, late_pairs = run_concurrently(
        pair_log.spark,
        lambda: read_lookback_window(artist_log, batch_id, credit_dates, lookback_days),
        lambda: read_prior_credits(credits, credit_dates, "track_id", 0),
        lambda: _join_within_hours(
            read_prior_credits(
                new_artists, artist_dates, "artist_id", lookback_days
            ).distinct(),
            new_artists,
            hours,
        ),
    )
    joined_df = _deduplicate_and_join_credits(
        credits, seen_credits, new_artists.union(prior_artists), hot_keys, hours
    )
    with staged_apart(joined_df, col("artist_landed_at").isNotNull()) as (
        matched_df,
        unmatched_df,
    ):
        pending_credits = unmatched_df.withColumn(
            LANDING_DATE_COLUMN, to_date("track_landed_at")
        )
        run_concurrently(
            pair_log.spark,
            lambda: credit_log.append(
                sort_range_partitioned(
                    pending_credits, [LANDING_DATE_COLUMN, "artist_id", "track_id"]
                ),
                batch_id,
            ),
            lambda: pair_log.append(matched_df.union(late_pairs), batch_id),
        )


def start_pull_pairing(
    track_pulls: Feed,
    artist_pulls: Feed,
    lake: Lake,
    interval: str | None = None,
    max_hours_apart: int = 72,
) -> StreamingQuery:
    """Join track snapshots to snapshots of their credited artists, and append each distinct pair.

    Both snapshots must be for the same month and have landed within `max_hours_apart` of each other.
    """
    tracks = track_pulls.split_stream()
    artists = artist_pulls.split_stream().drop("followers")
    arrivals = union_datasets(tracks, artists).filter(is_valid_snapshot())
    logs = (
        lake.batch_log(
            f"{SNAPSHOT_PAIRS}_credits", _CREDITS_SCHEMA, LANDING_DATE_COLUMN
        ),
        lake.batch_log(
            f"{SNAPSHOT_PAIRS}_artists", _ARTISTS_SCHEMA, LANDING_DATE_COLUMN
        ),
        lake.batch_log(SNAPSHOT_PAIRS, _PAIRS_SCHEMA),
    )
    writer = arrivals.writeStream.foreachBatch(
        partial(_process_batch, *logs, max_hours_apart)
    )
    with session_settings(lake.spark, small_split_conf(lake.spark) | _SPARK_CONF):
        return start(writer, lake, SNAPSHOT_PAIRS, interval)


def pull_pairs(lake: Lake) -> DataFrame:
    """Read all pairs appended by `start_pull_pairing`."""
    return lake.batch_log(SNAPSHOT_PAIRS, _PAIRS_SCHEMA).read().drop(BATCH_ID_COLUMN)
