"""Retain the popularity values of every monthly export, so that trend reports need only the ZIP archives.

A refresh overwrites the tables, losing the previous month's values. This module also writes each month to two history
tables with the monthly snapshot schemas, and updates the rankings of the largest popularity gains to match.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tunelake.jobs.ingest import TableNames
from tunelake.jobs.publish import refresh_month
from tunelake.plans.catalog import run_per_dataset
from tunelake.plans.readings import is_valid_snapshot, get_reading_series, with_delta
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import (
    ARTIST_SNAPSHOTS,
    DATE,
    INTEGER,
    TEXT,
    TRACK_SNAPSHOTS,
    build_schema,
)
from tunelake.sinks.lake import Lake
from tunelake.sinks.partitioned import MONTH_COLUMN, MonthlyTable
from tunelake.trends.rankings import top_risers

_TRENDING_SCHEMA = build_schema(
    dataset=TEXT,
    snapshot_month=DATE,
    rank=INTEGER,
    id=TEXT,
    popularity=INTEGER,
    delta=INTEGER,
)


def _get_history_tables(lake: Lake, names: TableNames) -> dict[str, MonthlyTable]:
    return {
        "tracks": lake.monthly_table(names.track_history, TRACK_SNAPSHOTS),
        "artists": lake.monthly_table(names.artist_history, ARTIST_SNAPSHOTS),
    }


def _update_history_month(month: datetime.date, lake: Lake, names: TableNames) -> None:
    """Overwrite `month` in both history tables with the lake's current export, then re-rank it and the next month."""
    history_tables = _get_history_tables(lake, names)

    def write_snapshot(dataset: str) -> None:
        snapshot = (
            lake.dataset(dataset)
            .read()
            .filter(is_valid_snapshot())
            .withColumn(MONTH_COLUMN, lit(month))
        )
        history_tables[dataset].replace_months(snapshot, [month])

    run_concurrently(
        lake.spark, *[partial(write_snapshot, dataset) for dataset in history_tables]
    )
    prev_month, next_month = (
        (month + datetime.timedelta(days)).replace(day=1) for days in (-1, 31)
    )
    snapshots_in_range = [
        table.read().filter(col(MONTH_COLUMN).between(prev_month, next_month))
        for table in history_tables.values()
    ]
    lake.monthly_table(names.trending, _TRENDING_SCHEMA).replace_months(
        run_per_dataset(top_risers, *snapshots_in_range), [month, next_month]
    )


def refresh_with_history(
    archives: DataFrame,
    months: Sequence[datetime.date],
    lake: Lake,
    names: TableNames = TableNames(),
    max_rejected: int | None = None,
) -> None:
    """Refresh each of `months` in turn, updating the history tables and the trending table.

    Months can be loaded in any order and reloaded. The raw tables and the wide table hold the last month processed.
    """
    for month in months:
        refresh_month(archives, month, lake, names, max_rejected)
        _update_history_month(month, lake, names)


def get_popularity_trends(lake: Lake, names: TableNames = TableNames()) -> DataFrame:
    """Return each id's stored monthly `popularity`, its month-over-month `delta`, and its `trend_rank` if any."""
    join_keys = ["dataset", MONTH_COLUMN, "id"]
    histories = [table.read() for table in _get_history_tables(lake, names).values()]
    deltas = run_per_dataset(
        lambda df: with_delta(get_reading_series(df)), *histories
    ).select(*join_keys, "popularity", "delta")
    ranks = (
        lake.monthly_table(names.trending, _TRENDING_SCHEMA)
        .read()
        .select(*join_keys, col("rank").alias("trend_rank"))
    )
    return deltas.join(ranks, join_keys, "left")
