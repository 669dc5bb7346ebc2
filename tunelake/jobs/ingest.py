"""Monthly ingestion of downloaded archives into Parquet datasets and two raw tables clustered by popularity."""

import datetime
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from tunelake.plans.readings import collect_snapshot_months
from tunelake.runtime.scratch import materialize, scratch_scope
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import DATASETS
from tunelake.sinks.lake import Lake
from tunelake.sinks.layout import cluster_by_range
from tunelake.sources.archives import (
    extract_csv_blocks,
    latest_downloads,
    extract_member_chunks,
    read_records,
    extract_recommendation_files,
    rejected_archives,
    exclude_archives,
)

log = logging.getLogger(__name__)

REJECTED_ARCHIVES = "rejected_archives"
ARCHIVE_MEMBERS = "archive_members"
RECOMMENDATION_FILES = "related_artist_files"


@dataclass(frozen=True)
class TableNames:
    """Names of the raw, wide, history and trending tables that refreshes maintain."""

    tracks: str = "tracks_data"
    artists: str = "artists_data"
    wide: str = "tracks_artists_data"
    track_history: str = "track_snapshots"
    artist_history: str = "artist_snapshots"
    trending: str = "trending"

    @property
    def raw(self) -> dict[str, str]:
        """Mapping from dataset name to raw table name."""
        return {"tracks": self.tracks, "artists": self.artists}


def ingest_month(
    archives: DataFrame,
    month: datetime.date,
    lake: Lake,
    names: TableNames = TableNames(),
    max_rejected: int | None = None,
) -> str:
    """Overwrite the lake's `tracks` and `artists` datasets and both raw tables with one month's export.

    An archive with any error is rejected entirely and listed, with the reason, in `rejected_archives`. If more than
    `max_rejected` are rejected, the job fails before overwriting anything else. Every output is tagged with the load
    id, which is returned; a rerun skips the outputs already tagged with it.
    """
    downloads = archives.filter(col("snapshot_month") == month)
    load_id = _compute_load_id(downloads, month)
    _publish_datasets(downloads, lake, load_id, max_rejected)
    run_concurrently(
        lake.spark,
        partial(_replace_raw_table, lake, "tracks", names.tracks, load_id),
        partial(_replace_raw_table, lake, "artists", names.artists, load_id),
    )
    return load_id


def _compute_load_id(downloads: DataFrame, month: datetime.date) -> str:
    """Hash a month's downloads into a load id. Adding a download or changing its contents produces a new id."""
    download_hash = xxhash64("archive_id", "file_path", "landed_at", "zip_bytes")
    count, digest = downloads.agg(F.count("*"), F.hex(bit_xor(download_hash))).first()
    if not count:
        raise ValueError(
            f"there is no archive for {month:%Y-%m}; the stored tables were left as they are"
        )
    return f"{month:%Y-%m}/{count}-{digest}"


@scratch_scope()
def _publish_datasets(
    downloads: DataFrame, lake: Lake, load: str, max_rejected: int | None
) -> None:
    def needs_publishing(name: str) -> bool:
        return lake.dataset(name).receipt().get("load") != load

    if not any(map(needs_publishing, (REJECTED_ARCHIVES, *DATASETS))):
        log.info("the lake holds load %s already", load)
        return
    blocks = materialize(extract_csv_blocks(latest_downloads(downloads)))
    rejected_dataset = lake.dataset(REJECTED_ARCHIVES)
    if needs_publishing(REJECTED_ARCHIVES):
        rejected_dataset.publish(rejected_archives(blocks), load=load)
    if (
        max_rejected is not None
        and (rejected_count := rejected_dataset.read().count()) > max_rejected
    ):
        raise ValueError(
            f"{rejected_count} archives of load {load} were rejected; see {rejected_dataset.path}"
        )
    valid_blocks = exclude_archives(blocks, rejected_dataset.read())

    def publish_dataset(dataset: str) -> None:
        if needs_publishing(dataset):
            lake.dataset(dataset).publish(
                read_records(valid_blocks, dataset, "landed_at"), load=load
            )

    run_concurrently(
        lake.spark, *[partial(publish_dataset, dataset) for dataset in DATASETS]
    )
    log.info(
        "published load %s to the lake; rejected archives are listed in %s",
        load,
        rejected_dataset.path,
    )


def _replace_raw_table(lake: Lake, dataset: str, name: str, load: str) -> None:
    external_df = lake.register(
        f"{dataset}_external", lake.path(dataset), DATASETS[dataset]
    )
    table = lake.table(name)
    if table.receipt().get("load") == load:
        table.register()
    else:
        table.replace(cluster_by_range(external_df, "popularity", "id"), load=load)
    log.info("%s holds load %s", table.name, load)


def extract_archives(archives: DataFrame, lake: Lake) -> DataFrame:
    """Store the raw bytes of each readable archive's members in `archive_members`, and list all stored members.

    Members are stored as Parquet rows, so their names are never used as paths and millions of small members don't
    become millions of small files. An unreadable archive is listed once, as member 0. Only the month partitions
    present in `archives` are overwritten.
    """
    chunks = extract_member_chunks(archives)
    table = lake.monthly_table(ARCHIVE_MEMBERS, chunks.schema)
    table.replace_months(chunks, collect_snapshot_months(archives))
    return (
        table.read()
        .filter(col("chunk_no") == 0)
        .drop("snapshot_month", "chunk_no", "content")
    )


def extract_recommendations(archives: DataFrame, lake: Lake) -> DataFrame:
    """Publish the recommendation files of the latest downloads as `related_artist_files`, for the graph analyses."""
    return lake.dataset(RECOMMENDATION_FILES).publish(
        extract_recommendation_files(latest_downloads(archives))
    )
