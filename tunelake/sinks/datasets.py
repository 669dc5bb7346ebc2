"""Parquet and CSV datasets that are fully overwritten on each write."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StructType

from tunelake.functions.missing import normalize_missing
from tunelake.runtime import files
from tunelake.schemas import TEXT
from tunelake.sources.csv_files import CSV_OPTIONS

log = logging.getLogger(__name__)

# Reader options for `write_csv` output. The explicit line separator preserves carriage returns in quoted fields.
CSV_EXPORT_OPTIONS = CSV_OPTIONS | {
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(rows: DataFrame, path: str, *, header: bool = False) -> None:
    """Write one CSV file per partition, overwriting any previous export. Null, NaN and '' become empty fields."""
    columns = [
        (
            nullif(field.name, lit(""))
            if field.dataType == TEXT
            else normalize_missing(field)
        ).alias(field.name)
        for field in rows.schema
    ]
    rows.select(*columns).write.options(**CSV_OPTIONS).csv(
        path, mode="overwrite", header=header, lineSep="\n"
    )
    log.info("exported %s", path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class ParquetDataset:
    """Parquet files at a fixed path. A metadata file, `_receipt.json`, is written last as the commit marker."""

    spark: SparkSession
    path: str

    def publish(self, rows: DataFrame, **tags) -> DataFrame:
        """Overwrite the dataset with `rows`, save the schema and `tags` as commit metadata, and read it back."""
        rows.write.parquet(self.path, mode="overwrite")
        files.write_json_atomic(
            self.spark,
            f"{self.path}/_receipt.json",
            tags | {"schema": rows.schema.jsonValue()},
        )
        log.info("wrote %s", self.path)
        return self.read()

    def receipt(self) -> dict:
        """Return the commit metadata, or an empty dict if nothing was written or the last write was interrupted."""
        return files.read_json(self.spark, f"{self.path}/_receipt.json") or {}

    def read(self) -> DataFrame:
        """Read the dataset. Raise rather than return partial data from an interrupted write."""
        metadata = self.receipt()
        if not metadata:
            raise FileNotFoundError(f"nothing complete is published at {self.path}")
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.path
        )
