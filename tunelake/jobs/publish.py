"""Publish the wide table, either standalone or as the last step of a full monthly refresh."""

import datetime
import logging

from pyspark.sql import DataFrame

from tunelake.jobs.ingest import TableNames, ingest_month
from tunelake.plans.wide import wide_table
from tunelake.runtime.scratch import staged
from tunelake.schemas import WIDE
from tunelake.sinks.datasets import CSV_EXPORT_OPTIONS
from tunelake.sinks.lake import Lake
from tunelake.sinks.layout import cluster_by_range

log = logging.getLogger(__name__)


def store_wide_table(
    wide: DataFrame, lake: Lake, name: str = TableNames.wide, **tags
) -> DataFrame:
    """Overwrite the stored wide table with `wide`, clustered by artist popularity, and return it."""
    return lake.table(name).replace(
        cluster_by_range(wide, "artist_popularity", "track_id"), **tags
    )


def publish_via_csv(lake: Lake, names: TableNames = TableNames()) -> DataFrame:
    """Export the wide table as headerless CSV, then publish the exact contents of that export as the final table.

    The export is registered as an external table with the declared 23-column schema. Loading from it parses every
    field, so a malformed record fails the run and leaves the existing table in place.
    """
    export_path = lake.export_csv(
        f"{names.wide}_csv",
        wide_table(lake.scan(names.tracks), lake.scan(names.artists)),
    )
    external_df = lake.register(
        f"{names.wide}_external", export_path, WIDE, "csv", **CSV_EXPORT_OPTIONS
    )
    # Range clustering samples its input before sorting, so stage the rows to avoid parsing the CSV twice.
    with staged(external_df) as parsed_df:
        return store_wide_table(parsed_df, lake, names.wide)


def build_wide_table_for_load(
    lake: Lake, load_id: str, names: TableNames = TableNames()
) -> DataFrame:
    """Build the wide table directly from the raw tables, which must both be tagged with `load_id`."""
    for name in (names.tracks, names.artists):
        if (stored_load_id := lake.table(name).receipt().get("load")) != load_id:
            raise RuntimeError(
                f"{name} holds load {stored_load_id}, not {load_id}; finish the ingestion first"
            )
    if lake.table(names.wide).receipt().get("load") != load_id:
        store_wide_table(
            wide_table(lake.scan(names.tracks), lake.scan(names.artists)),
            lake,
            names.wide,
            load=load_id,
        )
    log.info("%s holds load %s", lake.table_name(names.wide), load_id)
    return lake.scan(names.wide)


def refresh_month(
    archives: DataFrame,
    month: datetime.date,
    lake: Lake,
    names: TableNames = TableNames(),
    max_rejected: int | None = None,
) -> DataFrame:
    """Overwrite the raw and wide tables with one month's export. A rerun resumes at the first incomplete step."""
    return build_wide_table_for_load(
        lake, ingest_month(archives, month, lake, names, max_rejected), names
    )
