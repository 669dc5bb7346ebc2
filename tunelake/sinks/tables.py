"""Parquet catalog tables that an interrupted job never leaves missing or partially written. Single writer only."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunelake.runtime.scratch import staged
from tunelake.runtime.sizing import get_input_bytes
from tunelake.sinks.catalog import set_table_location
from tunelake.sinks.datasets import ParquetDataset

log = logging.getLogger(__name__)

DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A blue/green table that serves reads from the live directory while writing to the standby directory.

    A new version can therefore be computed from the table itself, and becomes visible only once fully written.
    A DataFrame read from the table remains valid through one replacement.
    """

    spark: SparkSession
    name: str
    folder: str

    def _live_and_standby(self) -> list[ParquetDataset]:
        datasets = [
            ParquetDataset(self.spark, f"{self.folder}/{slot}")
            for slot in ("blue", "green")
        ]
        return sorted(
            datasets,
            key=lambda dataset: dataset.receipt().get("version", 0),
            reverse=True,
        )

    def receipt(self) -> dict:
        """Return the live commit metadata, including `version` and tags, or an empty dict before the first write."""
        return self._live_and_standby()[0].receipt()

    def read(self) -> DataFrame:
        """Read the live version."""
        return self._live_and_standby()[0].read()

    def replace(self, rows: DataFrame, **tags) -> DataFrame:
        """Atomically replace the table's contents with `rows` and return the published data."""
        live, standby = self._live_and_standby()
        version = live.receipt().get("version", 0) + 1
        published_df = standby.publish(rows, **tags, version=version)
        set_table_location(self.spark, self.name, standby.path, published_df.schema)
        log.info("%s is at version %d", self.name, version)
        return published_df

    def register(self) -> None:
        """Point the catalog at the live version. Needed after an interrupted job or with a non-persistent catalog."""
        live = self._live_and_standby()[0]
        set_table_location(self.spark, self.name, live.path, live.read().schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports frequent upserts without a full rewrite each time.

    Changes accumulate in a small change table and are compacted into the base table once they reach the fraction
    `fold_share` of its size. The catalog exposes the merged result as the view `name`.
    """

    spark: SparkSession
    name: str
    folder: str
    keys: Sequence[str]
    fold_share: float = 0.2

    def _part(self, suffix: str) -> DoubleBufferedTable:
        return DoubleBufferedTable(
            self.spark, f"{self.name}_{suffix}", f"{self.folder}_{suffix}"
        )

    def _has_recent_changes(self) -> bool:
        return self._part("changes").receipt().get("base_version", 0) == self._part(
            "base"
        ).receipt().get("version")

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.join(updates_df, list(self.keys), "anti")
            .select(*updates_df.columns)
            .union(updates_df)
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return bool(self._part("base").receipt())

    def stored_keys(self) -> list[str]:
        """Return the key columns the table was written with, or an empty list before the first write."""
        return self._part("base").receipt().get("keys", [])

    def upsert(self, changes_df: DataFrame) -> None:
        """Replace all rows for each key in `changes_df`. A row with `_deleted` set is a tombstone that deletes its key.

        Keys must not be null. The operation is idempotent, and `changes_df` is evaluated only once.
        """
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        base_table = self._part("base")
        change_table = self._part("changes")
        if not self.exists():
            base_table.replace(_drop_deleted_rows(changes_df), keys=self.keys)
        else:
            with staged(changes_df) as staged_df:
                pending_df = (
                    self._overlay(change_table.read(), staged_df)
                    if self._has_recent_changes()
                    else staged_df
                )
                if get_input_bytes(pending_df) < self.fold_share * get_input_bytes(
                    base_table.read()
                ):
                    change_table.replace(
                        pending_df, base_version=base_table.receipt()["version"]
                    )
                else:
                    compacted_df = self._overlay(
                        base_table.read().withColumn(DELETED_COLUMN, lit(False)),
                        pending_df,
                    )
                    base_table.replace(_drop_deleted_rows(compacted_df), keys=self.keys)
        self._define_view()

    def _define_view(self) -> None:
        base_name = self._part("base").name
        changes_name = self._part("changes").name
        columns = ", ".join(f"`{name}`" for name in self.spark.table(base_name).columns)
        query = f"SELECT {columns} FROM {base_name}"
        if self._has_recent_changes():
            query += f" ANTI JOIN {changes_name} USING ({', '.join(self.keys)})"
            query += f" UNION ALL SELECT {columns} FROM {changes_name} WHERE NOT {DELETED_COLUMN}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def read(self) -> DataFrame:
        """Read the table with all changes applied. Also restores the view if it is missing from the catalog."""
        self._part("base").register()
        if self._has_recent_changes():
            self._part("changes").register()
        self._define_view()
        return self.spark.table(self.name)


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
