"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer an
actual size instead of an estimate. This module only deletes uniquely named directories that it created itself.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from tunelake.runtime import files
from tunelake.runtime.session import session_settings
from tunelake.runtime.sizing import is_broadcastable

_scope: ContextVar[list["_ScratchTable"] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tunelake-{label}-{uuid.uuid4().hex}"


class _ScratchTable:
    """A DataFrame materialized in a unique directory, which is deleted on application exit at the latest."""

    def __init__(self, frame: DataFrame):
        spark = frame.sparkSession
        path = new_scratch_path(spark, f"scratch-{spark.sparkContext.applicationId}")
        self._system, self._folder = files.resolve_path(spark, path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)
        self.join_scope()
        frame.write.parquet(f"{path}/rows")
        self.rows = spark.read.schema(frame.schema).parquet(f"{path}/rows")

    def join_scope(self) -> None:
        if (tables := _scope.get()) is not None:
            tables.append(self)

    def discard(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back. It is valid until the enclosing scope or application ends."""
    return _ScratchTable(frame).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created inside the `with` block on exit, even if the block raises."""
    tables: list[_ScratchTable] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard()


def stores_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize the DataFrame it returns and delete its intermediate scratch tables."""

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope():
            df, tables = job(*args, **kwargs), _scope.get()
            result = next(
                (table for table in tables if table.rows is df), None
            ) or _ScratchTable(df)
            tables.remove(result)
        result.join_scope()
        return result.rows

    return wrapper


def materialize_unless_small(frame: DataFrame) -> DataFrame:
    """Materialize `frame` unless it is already broadcastable, so the join strategy is based on its actual size.

    Intended for filters and aggregations over a large input whose output is usually small but has no guaranteed bound.
    """
    return frame if is_broadcastable(frame) else materialize(frame)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` for the duration of a `with` block, then delete the staged copy."""
    table = _ScratchTable(frame)
    try:
        yield table.rows
    finally:
        table.discard()


@contextmanager
def staged_apart(
    frame: DataFrame, condition: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage `frame` partitioned by `condition` and yield (matching, remaining), each scanning only its partition."""
    spark = frame.sparkSession
    flagged_df = frame.withColumn("_meets", condition.eqNullSafe(True))
    path = new_scratch_path(spark, f"scratch-{spark.sparkContext.applicationId}")
    fs, hadoop_path = files.resolve_path(spark, path)
    try:
        # Allow more concurrent writers than partition values, or each task sorts its rows by partition first.
        with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
            flagged_df.write.parquet(path, partitionBy="_meets")
        staged_df = spark.read.schema(flagged_df.schema).parquet(path)
        yield staged_df.filter("_meets").drop("_meets"), staged_df.filter(
            "NOT _meets"
        ).drop("_meets")
    finally:
        fs.delete(hadoop_path, True)


class IterationState:
    """Checkpointed state of an iterative job. Only the latest iteration is retained."""

    def __init__(self, first: DataFrame):
        self._table = _ScratchTable(first)

    @property
    def rows(self) -> DataFrame:
        """The current state."""
        return self._table.rows

    def advance(self, next_df: DataFrame) -> None:
        """Materialize the next state, which may depend on the current one, then delete the old checkpoint."""
        previous_table, self._table = self._table, _ScratchTable(next_df)
        previous_table.discard()
