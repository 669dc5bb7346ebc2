"""Individual transformations from the raw tables to the wide table, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode

from tunelake.functions import lists, missing
from tunelake.operators.aggregates import max_row_per_key
from tunelake.plans import wide
from tunelake.plans.catalog import lead_credit
from tunelake.sources.tables import read_table, read_tables


def rename_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks with the id, name and popularity columns prefixed for the join."""
    return wide.prefix_track_columns(read_table(spark, data_dir, "tracks"))


def rename_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with the id, name and popularity columns prefixed for the join."""
    return wide.prefix_artist_columns(read_table(spark, data_dir, "artists"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefixed tracks without their two list columns."""
    return wide.drop_list_columns(rename_tracks(spark, data_dir))


def strip_list_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track row's artist ids as a comma-separated string."""
    return rename_tracks(spark, data_dir).select(
        "track_id", lists.strip_list_syntax("id_artists").alias("artist_ids")
    )


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each track row's artist id list into tokens with zero-based positions."""
    tokens = posexplode(lists.id_tokens("id_artists")).alias("position", "token")
    exploded_df = rename_tracks(spark, data_dir).select("track_id", tokens)
    return exploded_df.withColumn("position", col("position").cast("long"))


def explode_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tracks into one row per artist id token, stored in `cleaned_artist_id`."""
    return wide.flatten_credits(
        read_table(spark, data_dir, "tracks"), "cleaned_artist_id"
    )


def qualified_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track columns followed by the artist columns for each matched credit, before filling followers."""
    return wide.join_credits(*read_tables(spark, data_dir, "tracks", "artists"))


def credit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track and artist ids and names for each matched credit."""
    return qualified_projection(spark, data_dir).select(
        "track_id", "track_name", "artist_id", "artist_name"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table (matched credits with missing followers set to 0) without materializing it."""
    return wide.wide_table(*read_tables(spark, data_dir, "tracks", "artists"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the wide table."""
    return fill_missing(spark, data_dir).agg(count("*").alias("row_count"))


def is_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the null or NaN values in each artist row."""
    artists = read_table(spark, data_dir, "artists")
    return artists.select(
        "id",
        *[
            missing.is_missing(field).alias(f"{field.name}_missing")
            for field in artists.schema
        ],
    )


def _load_lead_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_tracks(spark, data_dir).select(
        "track_id", "track_popularity", lead_credit().alias("lead")
    )


def array_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track row's lead artist id: the first id in its list, or null if there is none."""
    return _load_lead_credits(spark, data_dir).select(
        "track_id", col("lead.id").alias("lead_artist_id")
    )


def struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track row's popularity with its lead artist's id and credited name."""
    lead_columns = [
        col("lead.id").alias("lead_artist_id"),
        col("lead.name").alias("lead_artist_name"),
    ]
    return _load_lead_credits(spark, data_dir).select(
        "track_id", "track_popularity", *lead_columns
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track rows that have a lead artist, with that artist's id and credited name."""
    return struct_fields(spark, data_dir).filter(col("lead_artist_id").isNotNull())


def group_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular track for each lead artist, breaking ties by highest track id."""
    lead_tracks_df = filter_not_null(spark, data_dir).filter(
        col("track_id").isNotNull()
    )
    return max_row_per_key(
        lead_tracks_df, ["lead_artist_id"], ["track_popularity", "track_id"]
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matched credits, sorted by artist and then by track."""
    return credit_join(spark, data_dir).orderBy(
        "artist_id", "track_id", "artist_name", "track_name"
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sorted credits as a preview."""
    return sort_rows(spark, data_dir).limit(5)
