"""Helpers for reading corpus tables, locating tokenizer files and sanitizing text."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tunelake.functions import ColumnOrName
from tunelake.runtime.sizing import repartition_small_input
from tunelake.sources.tables import resolve_table_path

ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "pages": "page_id",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is small and has fewer files than cores."""
    df = spark.read.parquet(resolve_table_path(spark, data_dir, name))
    has_few_files = len(df.inputFiles()) < spark.sparkContext.defaultParallelism
    return repartition_small_input(df, ID_COLUMNS[name]) if has_few_files else df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.

    Only the machine that submits the job needs the file; its contents are serialized to the executors with the tasks.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for kernels: null becomes an empty string, and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with the DataFrame's existing columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
