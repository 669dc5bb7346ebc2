"""Streaming ingestion of archives.

Records are append-only. A download ledger determines which records are current, so a new download of a path supersedes
the earlier one with a single ledger row, regardless of arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunelake.operators.aggregates import max_row_per_key
from tunelake.operators.joins import lookup_join
from tunelake.runtime.scratch import materialize, scratch_scope
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import DATASETS, DATE, INTEGER, TEXT, build_schema
from tunelake.sinks.lake import Lake
from tunelake.sinks.partitioned import BATCH_ID_COLUMN, BatchLog
from tunelake.sources.archives import (
    DOWNLOAD_KEY,
    validate_archives,
    extract_csv_blocks,
    latest_downloads,
    read_records,
    exclude_archives,
)
from tunelake.streaming.feeds import Feed, start

_ARCHIVE_LOG_SCHEMA = build_schema(
    archive_id=INTEGER, snapshot_month=DATE, file_path=TEXT, reason=TEXT
)
_LINEAGE_SCHEMA = build_schema(archive_id=INTEGER, snapshot_month=DATE)
_ARRIVAL_KEY = ["archive_id", BATCH_ID_COLUMN]


def _get_archive_log(lake: Lake) -> BatchLog:
    return lake.batch_log("landed_archives", _ARCHIVE_LOG_SCHEMA)


def _get_record_log(lake: Lake, dataset: str) -> BatchLog:
    return lake.batch_log(
        f"landed_{dataset}", StructType([*DATASETS[dataset], *_LINEAGE_SCHEMA])
    )


@scratch_scope()
def _load_batch(
    records: dict[str, BatchLog], ledger: BatchLog, archives: DataFrame, batch_id: int
) -> None:
    blocks = materialize(extract_csv_blocks(latest_downloads(archives)))
    validation_results = materialize(validate_archives(blocks))
    valid_blocks = exclude_archives(
        blocks, validation_results.filter(col("reason").isNotNull())
    )

    def append_records(dataset: str) -> None:
        records[dataset].append(
            read_records(valid_blocks, dataset, *_LINEAGE_SCHEMA.names), batch_id
        )

    run_concurrently(
        ledger.spark, *[partial(append_records, dataset) for dataset in DATASETS]
    )
    # Write the ledger last, so an archive becomes visible to readers only after all its records are stored.
    ledger.append(validation_results, batch_id)


def start_archive_ingest(
    archives: Feed, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append incoming archives' typed records, partitioned by month, and log their validation results in the ledger."""
    record_logs = {dataset: _get_record_log(lake, dataset) for dataset in DATASETS}
    writer = archives.stream().writeStream.foreachBatch(
        partial(_load_batch, record_logs, _get_archive_log(lake))
    )
    return start(writer, lake, "archive_ingest", interval)


def read_current_downloads(lake: Lake) -> DataFrame:
    """Return the latest download for each month and path, with the `reason` if it was rejected."""
    return max_row_per_key(
        _get_archive_log(lake).read(), DOWNLOAD_KEY, [*_ARRIVAL_KEY, "reason"]
    )


def read_current_records(lake: Lake, dataset: str) -> DataFrame:
    """Return the 'tracks' or 'artists' records of the current downloads, with their archive ID and month."""
    current_keys = read_current_downloads(lake).select(*_ARRIVAL_KEY)
    record_log = _get_record_log(lake, dataset)
    return lookup_join(
        record_log.read(), current_keys, _ARRIVAL_KEY, "semi", spread_by="id"
    ).select(*record_log.schema.names)


def get_ingest_status(lake: Lake) -> DataFrame:
    """Return the current download for each month and path, with its load status and totals of its stored records."""
    grouped_tracks, grouped_artists = (
        _get_record_log(lake, dataset).read().groupBy(*_ARRIVAL_KEY)
        for dataset in ("tracks", "artists")
    )
    track_totals = grouped_tracks.agg(
        count("*").alias("track_rows"),
        F.sum("popularity").alias("track_popularity_sum"),
    )
    artist_totals = grouped_artists.agg(count("*").alias("artist_rows"))
    status = (
        when(col("reason").isNull(), "loaded").otherwise("rejected").alias("status")
    )
    return (
        read_current_downloads(lake)
        .join(track_totals, _ARRIVAL_KEY, "left")
        .join(artist_totals, _ARRIVAL_KEY, "left")
        .select(
            *DOWNLOAD_KEY,
            "archive_id",
            status,
            "track_rows",
            "artist_rows",
            "track_popularity_sum",
        )
        .fillna(0)
    )
