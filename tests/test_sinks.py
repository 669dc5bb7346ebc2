"""Tests for the storage layer: exports, clustering, table replacement and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from tests.support.awkward import MULTILINE_TEXTS, TEXTS
from tests.support.build import NAN, month
from tests.support.compare import assert_same_rows
from tests.support.measure import list_scratch_folders
from tunelake.runtime import scratch
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import DATE, INTEGER, build_schema
from tunelake.sinks.datasets import CSV_EXPORT_OPTIONS
from tunelake.sinks.lake import Lake
from tunelake.sinks.layout import cluster_by_range
from tunelake.sinks.tables import DELETED_COLUMN


def _make_failing_df(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("stopped")).alias("id")
    )


def _list_input_files(df):
    return sorted(Path(urlparse(uri).path) for uri in df.inputFiles())


def test_csv_export_round_trips_special_characters(spark, lake):
    fragments = [*TEXTS, *MULTILINE_TEXTS, ",", "\r", "\t", "\x00", "\\N", '\\"']
    rows = [
        (first + second, second + first, 1e-7)
        for first in fragments
        for second in fragments
    ] + [(None, None, NAN)]
    source_df = spark.createDataFrame(rows, "a string, b string, c double").select(
        "a", "c", "b"
    )
    actual_df = spark.read.options(**CSV_EXPORT_OPTIONS).csv(
        lake.export_csv("texts", source_df), source_df.schema
    )
    assert_same_rows(
        actual_df, [(a or None, None if c is NAN else c, b or None) for a, b, c in rows]
    )


def test_clustered_files_are_sorted_balanced_and_overlap_only_at_boundaries(
    spark, lake
):
    is_duplicate = col("id") % 3 == 0
    df = spark.range(24_000, numPartitions=16).select(
        when(is_duplicate, 50).otherwise(col("id") % 101).alias("score"),
        when(is_duplicate, 0).otherwise(col("id")).alias("id"),
    )
    stored_df = lake.table("scores").replace(cluster_by_range(df, "score", "id"))
    scores_per_file = [
        pq.read_table(path)["score"].to_pylist()
        for path in _list_input_files(stored_df)
    ]
    assert [score for scores in scores_per_file for score in scores] == sorted(
        row.score for row in df.collect()
    )
    assert max(map(len, scores_per_file)) < 1.5 * 24_000 / len(scores_per_file)


def test_table_can_be_replaced_by_query_on_itself(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(5))
    for _ in range(3):
        table.replace(table.read().filter("id > 0").selectExpr("id - 1 AS id"))
    assert_same_rows(spark.table(table.name), [(0,), (1,)])
    table.replace(table.read().selectExpr("id", "'new' AS note"))
    assert spark.table(table.name).columns == ["id", "note"]


def test_failed_replace_leaves_table_unchanged(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(9))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(_make_failing_df(spark))
    assert table.read().count() == spark.table(table.name).count() == 2
    assert table.replace(spark.range(3)).count() == 3


def test_dataset_read_raises_after_failed_publish(spark, lake):
    dataset = lake.dataset("numbers")
    dataset.publish(spark.range(2), load="first")
    with pytest.raises(PySparkException, match="stopped"):
        dataset.publish(_make_failing_df(spark), load="second")
    with pytest.raises(FileNotFoundError):
        dataset.read()


def test_tables_are_readable_from_new_catalog(spark, lake):
    lake.table("numbers").replace(spark.range(3))
    lake.upsert_table("keyed", ["id"]).upsert(spark.range(2))
    reopened = Lake(spark, lake.folder, f"{lake.database}_again")
    assert (
        reopened.scan("numbers").count(),
        reopened.upsert_table("keyed", ["id"]).read().count(),
    ) == (3, 2)


def test_partitioned_tables_are_queryable_by_name_from_new_catalog(spark, lake):
    schema = build_schema(value=INTEGER, snapshot_month=DATE)
    may = month("2024-05")
    june = month("2024-06")

    def write_batch(target_lake, batch_id, value, snapshot_month):
        df = spark.createDataFrame([(value, snapshot_month)], schema)
        target_lake.monthly_table("history", schema).replace_months(
            df, [snapshot_month]
        )
        target_lake.batch_log("log", schema).append(df, batch_id)

    write_batch(lake, 0, 1, may)
    reopened = Lake(spark, lake.folder, f"{lake.database}_again")
    expected_log = [(1, may, 0)]
    for batch_id, value in ((1, 2), (2, 3)):
        write_batch(reopened, batch_id, value, june)
        expected_log.append((value, june, batch_id))
        assert_same_rows(reopened.scan("history"), [(1, may), (value, june)])
        assert_same_rows(
            reopened.scan("log").select(*schema.names, "batch_id"), expected_log
        )


def test_replayed_batch_appends_only_rows_missing_from_failed_attempt(spark, lake):
    schema = build_schema(value=INTEGER, snapshot_month=DATE)
    may = month("2024-05")

    def append_after_restart(batch_id, *values):
        df = spark.createDataFrame([(value, may) for value in values], schema)
        lake.batch_log("log", schema).append(df, batch_id)

    append_after_restart(0, 7)
    # Simulate the uncommitted task output left behind by a killed write.
    (data_file,) = _list_input_files(lake.batch_log("log", schema).read())
    temp_dir = (
        data_file.parents[1]
        / "_temporary"
        / "0"
        / "task_20240501000000_0001_m_000000"
        / data_file.parent.name
    )
    temp_dir.mkdir(parents=True)
    (temp_dir / "part-leftover.parquet").write_bytes(data_file.read_bytes())
    for values in ([7], [7, 7, 8], [7, 7, 8]):
        append_after_restart(1, *values)
    assert_same_rows(
        lake.batch_log("log", schema).read(),
        [(7, may, 0), (7, may, 1), (7, may, 1), (8, may, 1)],
    )


def test_all_sink_types_are_readable_by_name_without_original_catalog(spark, lake):
    df = spark.range(3).withColumn("snapshot_month", lit(month("2024-05")))
    lake.dataset("plain").publish(df)
    lake.table("replaced").replace(df)
    lake.upsert_table("keyed", ["id"]).upsert(df)
    lake.batch_log("logged", df.schema).append(df, 0)
    reopened = Lake(spark, lake.folder, f"{lake.database}_again")
    for name in ("plain", "replaced", "keyed", "logged"):
        assert_same_rows(reopened.scan(name).select(*df.columns), df)


def test_lake_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "data" / "tracks").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not a lake"):
        Lake(spark, str(tmp_path))


def test_creating_existing_table_raises_and_preserves_data(spark, lake):
    lake.create_table("numbers", spark.range(3))
    for target_lake in (lake, Lake(spark, lake.folder, f"{lake.database}_again")):
        with pytest.raises(FileExistsError):
            target_lake.create_table("numbers", spark.range(9))
    assert lake.scan("numbers").count() == 3


def test_register_does_not_drop_managed_table(spark, lake):
    spark.range(3).write.saveAsTable(lake.table_name("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.register("theirs", lake.path("elsewhere"))
    assert lake.scan("theirs").count() == 3


@pytest.mark.parametrize("name", ["", "..", "a/b", "a.b", "x; y"])
def test_rejects_unsafe_dataset_names(lake, name):
    with pytest.raises(ValueError, match="not a name"):
        lake.dataset(name)


def test_small_upserts_do_not_rewrite_base_table_until_compaction(spark, lake):
    def make_cdc_df(start, end, seed, deleted=False):
        value = xxhash64("id", lit(seed)).alias("value")
        return spark.range(start, end, numPartitions=1).select(
            "id", value, lit(deleted).alias(DELETED_COLUMN)
        )

    table, expected, versions = lake.upsert_table("keyed", ["id"]), {}, []
    batches = [
        make_cdc_df(0, 5000, 0),
        make_cdc_df(4990, 5010, 1),
        make_cdc_df(4995, 5005, 2, True),
        make_cdc_df(4995, 5005, 2, True),
    ]
    for batch_df in [*batches, make_cdc_df(0, 3000, 3), make_cdc_df(5000, 5002, 4)]:
        table.upsert(batch_df)
        expected |= {
            row.id: None if row[DELETED_COLUMN] else row.value
            for row in batch_df.collect()
        }
        assert_same_rows(
            spark.table(table.name),
            [item for item in expected.items() if item[1] is not None],
        )
        versions.append(lake.table("keyed_base").receipt()["version"])
    assert versions == [1, 1, 1, 1, 2, 2]


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(urlparse(scratch.get_checkpoint_dir(spark)).path)
    with scratch.staged(spark.range(3)) as staged_df:
        scratch_files = _list_input_files(staged_df)
        assert all(
            path.exists() and path.is_relative_to(checkpoint_dir)
            for path in scratch_files
        )
    state = scratch.IterationState(spark.range(3))
    scratch_files += _list_input_files(state.rows)
    state.advance(state.rows.filter("id > 0"))
    assert state.rows.count() == 2 and not any(path.exists() for path in scratch_files)


def test_job_retains_only_result_on_success_and_cleans_up_on_failure(spark):
    @scratch.stores_result
    def run_job(df):
        first_df, second_df = run_concurrently(
            spark, *[lambda: scratch.materialize(spark.range(2))] * 2
        )
        return first_df.union(second_df).union(df)

    scratch_before = list_scratch_folders(spark)
    with scratch.scratch_scope():
        assert run_job(spark.range(1)).count() == 5
        with pytest.raises(PySparkException, match="stopped"):
            run_job(_make_failing_df(spark).repartition(1))
        assert len(list_scratch_folders(spark) - scratch_before) == 1
    assert list_scratch_folders(spark) == scratch_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
