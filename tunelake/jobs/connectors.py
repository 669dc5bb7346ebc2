"""Build the wide table from and to user-supplied data stores, in any format that has a Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunelake.plans.wide import wide_table
from tunelake.schemas import ARTISTS, TRACKS

SAVE_MODES = ("error", "ignore", "overwrite", "append")


@dataclass(frozen=True)
class DataStore:
    """A source or sink at a `location` or in a catalog `table`. `format` and `options` are passed to Spark unchanged.

    With neither set, the options alone identify the store, as with JDBC. Set `own_schema` for sources that reject a
    user-specified schema or store narrower types; their columns are cast by name instead.
    """

    format: str
    location: str | None = None
    table: str | None = None
    # Options can contain passwords, so exclude them from the repr to keep them out of logs.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    own_schema: bool = False

    def __post_init__(self):
        if self.location and self.table:
            raise ValueError("a store is either a location or a table")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the store, selecting and casting its columns to match `schema`."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.table:
            df = reader.table(self.table)
        else:
            df = reader.load(self.location, schema=None if self.own_schema else schema)
        return df.select(*[col(column.name).cast(column.dataType) for column in schema])

    def write(self, df: DataFrame, mode: str = "error") -> None:
        """Write `df` using one of the `SAVE_MODES`. By default, fail without modifying the target if it exists."""
        writer = df.write.format(self.format).options(**self.options).mode(mode)
        if self.table:
            writer.saveAsTable(self.table)
        else:
            writer.save(self.location)


def transform_between_stores(
    spark: SparkSession,
    tracks: DataStore,
    artists: DataStore,
    target: DataStore,
    mode: str = "error",
) -> None:
    """Build the wide table from the `tracks` and `artists` stores and write it to `target`."""
    target.write(
        wide_table(tracks.read(spark, TRACKS), artists.read(spark, ARTISTS)), mode
    )
