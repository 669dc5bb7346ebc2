"""Tests for the physical plan properties that reports need to scale to a large catalog."""

import re

import pytest

from tests.support.build import pull, write_catalog
from tests.support.compare import get_physical_plan
from tunelake import registry
from tunelake.trends.queries import trending_tracks

REPORTS = {
    name: query
    for package in ("plans", "reports", "trends", "quality")
    for name, query in registry.get_package_queries(package).items()
}


def _get_shuffle_keys(df):
    """Return the key columns of each hash shuffle, ordered from the scan upwards."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in reversed(shuffles)]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_cross_join_row_udf_or_forced_broadcast(
    spark, tiny_dir, name
):
    plan = get_physical_plan(REPORTS[name](spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|Broadcast", plan
    )


def test_deduplication_and_track_window_share_one_shuffle(spark, tiny_dir):
    assert _get_shuffle_keys(trending_tracks(spark, tiny_dir)) == [
        ["id"],
        ["snapshot_month"],
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_hot_track_is_pre_aggregated_before_shuffle_by_id(spark, tmp_path):
    rows = [pull("hot" if i % 3 == 0 else f"t{i}", "2024-01", 1, i) for i in range(300)]
    result_df = trending_tracks(spark, write_catalog(tmp_path, track_snapshots=rows))
    assert _get_shuffle_keys(result_df) == [
        ["id", "snapshot_month"],
        ["id"],
        ["snapshot_month"],
    ]
