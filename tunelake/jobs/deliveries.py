"""Load the files that arrive between monthly exports: plain CSV deliveries and recommendation JSON."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunelake.jobs.ingest import TableNames
from tunelake.runtime.scratch import scratch_scope
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import DATASETS, TEXT, build_schema
from tunelake.sinks.lake import Lake
from tunelake.sinks.layout import cluster_by_range
from tunelake.sources.csv_files import (
    CSV_OPTIONS,
    EMPTY,
    VALID,
    HEADER,
    validate_lines,
    infer_schema,
    parse_valid_records,
    read_csv_lines,
)
from tunelake.sources.related import malformed_files, ranked_entries


def quarantine_lines(validated_lines: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Publish the lines that failed validation, with their raw text and `verdict`, as `<name>_quarantine`."""
    return lake.dataset(f"{name}_quarantine").publish(
        validated_lines.filter(~col("verdict").isin(HEADER, EMPTY, VALID))
    )


@scratch_scope()
def load_csv_lines(
    lines: DataFrame, schema: StructType, lake: Lake, name: str, *kept: str
) -> DataFrame:
    """Publish valid records as Parquet, register the external table `name`, and quarantine invalid lines and files.

    `kept` names the columns of `lines` to pass through after the parsed fields.
    """
    validated_lines = validate_lines(lines, schema)
    _, records = run_concurrently(
        lake.spark,
        lambda: quarantine_lines(validated_lines, lake, name),
        lambda: lake.dataset(name).publish(
            parse_valid_records(validated_lines, schema, *kept)
        ),
    )
    return lake.register(name, lake.path(name), records.schema)


@scratch_scope()
def ingest_csv_folders(
    tracks_folder: str,
    artists_folder: str,
    lake: Lake,
    names: TableNames = TableNames(),
) -> None:
    """Overwrite the lake's `tracks` and `artists` datasets and both raw tables from two folders of CSV files.

    Every record keeps its `file_name` and `line_no`. Invalid lines, and all lines of a file with a mismatched header,
    go to `tracks_quarantine` and `artists_quarantine`. Both folders are read before anything is overwritten.
    """
    folders = (tracks_folder, artists_folder)
    lines_per_dataset = run_concurrently(
        lake.spark, *[partial(read_csv_lines, lake.spark, folder) for folder in folders]
    )

    def load_dataset(dataset: str, lines: DataFrame) -> None:
        records = load_csv_lines(
            lines, DATASETS[dataset], lake, dataset, "file_name", "line_no"
        )
        lake.table(names.raw[dataset]).replace(
            cluster_by_range(records, "popularity", "id")
        )

    run_concurrently(
        lake.spark,
        *[
            partial(load_dataset, dataset, lines)
            for dataset, lines in zip(DATASETS, lines_per_dataset)
        ],
    )


@scratch_scope()
def register_detected_csv(
    lines: DataFrame, columns: list[str], lake: Lake, name: str
) -> DataFrame:
    """Write the valid records of files with the header `columns` as CSV, and register them with an inferred schema."""
    validated_lines = validate_lines(
        lines, build_schema(**dict.fromkeys(columns, TEXT))
    )
    path = lake.path(name)
    validated_lines.filter(col("verdict") == VALID).select("line_text").write.mode(
        "overwrite"
    ).text(path)
    schema = infer_schema(
        lake.spark.read.text(path, lineSep="\n").toDF("line_text"), columns
    )
    return lake.register(
        name, path, schema, "csv", **CSV_OPTIONS, lineSep="\n", mode="FAILFAST"
    )


def load_related_artists(
    files: DataFrame, lake: Lake, name: str = "related_artists"
) -> DataFrame:
    """Overwrite the table of ranked recommendations; malformed files go to `<name>_quarantine`."""
    links, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(name).replace(ranked_entries(files)),
        lambda: lake.dataset(f"{name}_quarantine").publish(malformed_files(files)),
    )
    return links
