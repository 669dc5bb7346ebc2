"""CSV input: read trusted files with Spark's CSV reader, and validate untrusted files line by line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tunelake.functions.csv_text import (
    try_cast_field,
    split_well_formed_fields,
    matches_schema,
    is_well_formed,
    try_split_fields,
    cast_field,
)
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import with_global_row_number
from tunelake.operators.reshape import with_column_evaluated_once
from tunelake.runtime.scratch import materialize, materialize_unless_small
from tunelake.runtime.sizing import repartition_small_input
from tunelake.schemas import FLOAT, INTEGER, TEXT, build_schema

# The catalog's CSV dialect: quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Validation statuses for an input line.
HEADER = "header"
SKIPPED = "skipped"
EMPTY = "empty"
MALFORMED = "misshapen"
BAD_NUMBER = "bad_number"
VALID = "good"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    multiline: bool = False
) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that doesn't match `schema`.

    Without a schema, Spark infers one in an extra pass. `multiline` allows quoted line breaks, but makes the files
    non-splittable.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        header=header,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=multiline,
        mode="FAILFAST",
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of a folder's UTF-8 files as (`file_id`, `line_no`, `line_text`, `file_name`).

    Lines end in LF or CRLF. File IDs follow file name order, with leading digits compared numerically, so a name that
    sorts later counts as a later delivery. Large files are split across tasks; per-split row counts provide the
    offsets that convert task-local row IDs to line numbers.
    """
    lines = materialize(
        spark.read.text(folder, lineSep="\n").select(
            url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    split_aggs = F.min("serial").alias("first"), count("*").alias("n")
    splits = materialize(lines.groupBy("file_name", "split").agg(*split_aggs))
    numeric_prefix = regexp_extract("file_name", r"\A[0-9]+", 0).try_cast("decimal(38)")
    file_ids = with_global_row_number(
        splits.select("file_name").distinct(), [numeric_prefix, "file_name"], "file_id"
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("n")
    offsets = materialize(
        splits.withColumn("shift", lines_before + 1 - col("first")).join(
            file_ids, "file_name"
        )
    )
    text = col("value")
    return lookup_join(
        lines, offsets, ["file_name", "split"], spread_by="serial"
    ).select(
        "file_id",
        (col("serial") + col("shift")).alias("line_no"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
        "file_name",
    )


def parse_records(
    df: DataFrame, text_col: str, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse the CSV records in `text_col`, which must match `schema`, into typed columns plus `passthrough_cols`."""
    typed_cols = [
        cast_field(col("_fields")[index], field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return with_column_evaluated_once(
        df, "_fields", split_well_formed_fields(col(text_col))
    ).select(*typed_cols, *passthrough_cols)


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a `verdict` column with the validation status of each line (`file_id`, `line_no`, `line_text`).

    All lines of a file are marked SKIPPED unless its header exactly matches the schema's column names.
    """
    text = col("line_text")
    is_first_line = col("line_no") == 1
    accepted_files = materialize_unless_small(
        lines.filter(is_first_line & (text == ",".join(schema.names)))
        .select("file_id")
        .distinct()
    )
    flagged_lines = lookup_join(
        repartition_small_input(lines, "file_id", "line_no"),
        accepted_files.withColumn("_accepted", lit(True)),
        ["file_id"],
        "left",
        spread_by="line_no",
    )
    status = (
        when(col("_accepted").isNull(), SKIPPED)
        .when(is_first_line, HEADER)
        .when(text == "", EMPTY)
        .when(matches_schema(text, schema), VALID)
        .when(is_well_formed(text, len(schema)), BAD_NUMBER)
        .otherwise(MALFORMED)
    )
    return with_column_evaluated_once(flagged_lines, "verdict", status).drop(
        "_accepted"
    )


def parse_valid_records(
    validated_lines: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse the lines marked VALID into typed columns, followed by `passthrough_cols`."""
    return parse_records(
        validated_lines.filter(col("verdict") == VALID),
        "line_text",
        schema,
        *passthrough_cols
    )


def infer_schema(lines: DataFrame, column_names: list[str]) -> StructType:
    """Infer a schema from well-formed records, choosing the narrowest type that fits all values in each column.

    Unlike Spark's schema inference, this never infers dates and doesn't depend on row order.
    """
    fields_df = with_column_evaluated_once(
        lines, "_fields", try_split_fields(col("line_text"), len(column_names))
    )
    types_narrowest_first = (INTEGER, FLOAT, TEXT)
    castable_counts = [
        array(
            *[
                count(try_cast_field(col("_fields")[index], data_type))
                for data_type in types_narrowest_first
            ]
        )
        for index in range(len(column_names))
    ]
    inferred_types = [
        types_narrowest_first[counts.index(counts[-1])] if counts[-1] else TEXT
        for counts in fields_df.agg(*castable_counts).first()
    ]
    return build_schema(**dict(zip(column_names, inferred_types)))
