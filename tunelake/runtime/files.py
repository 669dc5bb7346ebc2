"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so readers, writers and the catalog resolve it consistently."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it doesn't exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def write_json_atomic(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically create a small JSON file by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", json.dumps(document))
    fs, temp_path = resolve_path(spark, f"{path}.draft")
    if not fs.rename(temp_path, resolve_path(spark, path)[1]):
        raise OSError(f"could not create {path}")
