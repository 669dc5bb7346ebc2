"""Column profiling: one row per column, computed in a single pass over the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tunelake.functions.missing import null_to_zero
from tunelake.operators.aggregates import count_missing
from tunelake.plans.wide import fill_followers, flatten_credits, prefix_artist_columns
from tunelake.schemas import FLOAT, INTEGER, WIDE

_TYPE_NAMES = {INTEGER: "integer", FLOAT: "float"}


def _aggregate_column_summaries(df: DataFrame, summaries: list[Column]) -> DataFrame:
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count."""
    summaries = [
        struct(
            lit(position).cast("long").alias("column_position"),
            lit(field.name).alias("column_name"),
            lit(_TYPE_NAMES.get(field.dataType, field.dataType.simpleString())).alias(
                "detected_type"
            ),
            count("*").alias("row_count"),
            count(field.name).alias("filled_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return _aggregate_column_summaries(df, summaries)


def missing_profile(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the wide table's row count and missing value counts per column, before and after filling followers.

    To avoid building the wide table, both sides are aggregated by artist id, and each side's missing value counts
    are multiplied by the other side's row count for that id.
    """
    credit_counts_df = count_missing(flatten_credits(tracks), ["artist_id"])
    filled_artists_df = fill_followers(
        prefix_artist_columns(artists).withColumn("raw_followers", col("followers"))
    )
    counts_df = credit_counts_df.alias("track").join(
        count_missing(filled_artists_df, ["artist_id"]).alias("artist"), "artist_id"
    )

    def count_after_join(column: str) -> Column:
        if column == "artist_id":
            return lit(0)
        side, other_side = (
            ("track", "artist")
            if column in credit_counts_df.columns
            else ("artist", "track")
        )
        return null_to_zero(
            F.sum(col(f"{side}.{column}") * col(f"{other_side}.row_count"))
        )

    row_count = count_after_join("row_count").alias("row_count")
    summaries = [
        struct(
            lit(column).alias("column_name"),
            row_count,
            count_after_join(
                "raw_followers" if column == "followers" else column
            ).alias("missing_before"),
            count_after_join(column).alias("missing_after"),
        )
        for column in WIDE.names
    ]
    return _aggregate_column_summaries(counts_df, summaries)
