"""Read downloaded ZIP archives of the catalog export, stored one archive per row.

Python only extracts the CSV members into text blocks; Spark splits, validates and parses the records. An archive is
accepted or rejected as a whole, so jobs materialize the blocks, validate them, and then parse the valid ones.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tunelake.functions.csv_text import (
    matches_schema,
    is_well_formed,
    split_records,
    try_split_fields,
)
from tunelake.operators.reshape import with_column_evaluated_once
from tunelake.runtime.scratch import materialize, materialize_unless_small
from tunelake.runtime.sizing import repartition_small_input
from tunelake.schemas import BYTES, DATASETS, INTEGER, TEXT, build_schema
from tunelake.sources import unzip
from tunelake.sources.csv_files import parse_records

DOWNLOAD_KEY = ["snapshot_month", "file_path"]
RECOMMENDATIONS_MEMBER = "dict_artists.json"

_MEMBER_CHUNKS_SCHEMA = build_schema(
    member_no=INTEGER,
    member_name=TEXT,
    size_bytes=INTEGER,
    sha256=TEXT,
    status=TEXT,
    chunk_no=INTEGER,
    content=BYTES,
)
_BLOCKS_SCHEMA = build_schema(
    dataset=TEXT, problem=TEXT, first_record=INTEGER, block=TEXT
)


def read_zip_files(spark: SparkSession, path: str, month: datetime.date) -> DataFrame:
    """Read one month's ZIP files, one row per archive. The maximum file size is 2 GB."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    )
    return files_df.select(
        xxhash64("path", "modificationTime", "length").alias("archive_id"),
        lit(month).alias("snapshot_month"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("path").alias("file_path"),
        col("content").alias("zip_bytes"),
    )


def exclude_archives(archives_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop archives or blocks whose `archive_id` is in `excluded_df`. Avoids a shuffle if the IDs can be broadcast."""
    return archives_df.join(
        materialize_unless_small(excluded_df.select("archive_id")), "archive_id", "anti"
    )


def latest_downloads(archives_df: DataFrame) -> DataFrame:
    """Keep the latest download per path and month. Superseded downloads are identified without reading ZIP content."""
    latest_df = archives_df.groupBy(*DOWNLOAD_KEY).agg(
        F.max("archive_id").alias("archive_id")
    )
    return exclude_archives(
        archives_df,
        archives_df.select("archive_id").join(latest_df, "archive_id", "anti"),
    )


def extract_csv_blocks(archives_df: DataFrame) -> DataFrame:
    """Extract both CSV members of each archive once, into blocks of complete records or an error in `problem`.

    Each archive is extracted by a single task, so an export with only a few archives is repartitioned across the cores.
    """
    source_df = archives_df.select(
        "archive_id", *DOWNLOAD_KEY, "landed_at", "zip_bytes"
    )
    blocks_df = unzip.unpack_archives(
        source_df, partial(unzip.dataset_blocks, list(DATASETS)), _BLOCKS_SCHEMA
    )
    return repartition_small_input(blocks_df, "archive_id", "first_record")


def _split_into_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into records with `text` and `record_no` (0 for the header). Skip blank lines after the header."""
    return (
        blocks_df.select(
            "*", posexplode(split_records(col("block"))).alias("place", "text")
        )
        .withColumn("record_no", col("first_record") + col("place"))
        .filter((col("record_no") <= 0) | (col("text") != ""))
        .drop("first_record", "block", "place")
    )


def extract_member_chunks(archives_df: DataFrame) -> DataFrame:
    """Extract every member into chunks of at most 8 MB, numbered from 0, each with the member's size and digest."""
    source_df = archives_df.select("archive_id", "snapshot_month", "zip_bytes")
    return unzip.unpack_archives(source_df, unzip.member_chunks, _MEMBER_CHUNKS_SCHEMA)


def validate_archives(blocks_df: DataFrame) -> DataFrame:
    """Return one row per archive, with its first validation error as the rejection `reason`, or null if it is valid.

    A valid archive is an intact ZIP with both CSV members, whose headers and records all match the declared schemas.
    """
    text = col("text")
    is_header = col("record_no") == 0
    error = when(col("problem").isNotNull(), col("problem"))
    for dataset, schema in DATASETS.items():
        is_valid_header = try_split_fields(text, len(schema)).eqNullSafe(
            lit(schema.names)
        )
        detail = when(
            is_well_formed(text, len(schema)), "has an invalid number"
        ).otherwise("is misshapen")
        csv_error = when(is_header, when(~is_valid_header, "header differs"))
        csv_error = csv_error.when(
            ~matches_schema(text, schema),
            format_string("record %d %s", "record_no", detail),
        )
        error = error.when(col("dataset") == dataset, csv_error)

    records_df = _split_into_records(blocks_df)
    # Keep header rows so that valid archives also appear in the result.
    checked_df = with_column_evaluated_once(records_df, "problem", error).filter(
        is_header | col("problem").isNotNull()
    )
    reason = concat_ws(": ", concat("dataset", lit(".csv")), "problem").alias("reason")
    first_error = F.min(when(col("problem").isNotNull(), struct("record_no", reason)))
    return checked_df.groupBy("archive_id", *DOWNLOAD_KEY).agg(
        first_error["reason"].alias("reason")
    )


def rejected_archives(blocks_df: DataFrame) -> DataFrame:
    """Return the archives that failed validation, with their rejection reasons."""
    return validate_archives(blocks_df).filter(col("reason").isNotNull())


def extract_valid_blocks(archives_df: DataFrame) -> DataFrame:
    """Return the blocks of valid archives. Extraction and validation are materialized, so each runs only once."""
    blocks_df = materialize(extract_csv_blocks(archives_df))
    return exclude_archives(blocks_df, materialize(rejected_archives(blocks_df)))


def read_records(
    valid_blocks_df: DataFrame, dataset: str, *metadata_cols: str
) -> DataFrame:
    """Parse valid blocks into typed 'tracks' or 'artists' records, followed by the archives' `metadata_cols`."""
    records_df = _split_into_records(
        valid_blocks_df.filter(col("dataset") == dataset)
    ).filter(col("record_no") > 0)
    return parse_records(records_df, "text", DATASETS[dataset], *metadata_cols)


def extract_recommendation_files(archives_df: DataFrame) -> DataFrame:
    """Extract each intact archive's recommendation file, if any, as (`file_id`, `snapshot_month`, `json_text`)."""
    df = archives_df.select(
        col("archive_id").alias("file_id"), "snapshot_month", "zip_bytes"
    )
    return unzip.unpack_archives(
        df,
        partial(unzip.member_text, RECOMMENDATIONS_MEMBER),
        build_schema(json_text=TEXT),
    )
