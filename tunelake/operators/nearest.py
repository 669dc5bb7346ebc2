"""Exact k-nearest-neighbour self-join for low-dimensional points.

Space is partitioned into regions with equal point counts, and each point first searches its own region. The k-th
distance found there is an upper bound on the true one, so only other regions within that radius need to be searched.

A single tree produces a bounded number of regions. Oversized regions are split by subtrees, which are fitted and
applied on the executors, and each region's query points are sharded. This bounds the size of every pandas group.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunelake.operators.cells import Cells, search
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_n_per_group
from tunelake.runtime.scratch import materialize
from tunelake.runtime.sizing import choose_partition_count

_SAMPLE_PER_REGION = 32
_MIN_SAMPLE = 2000
_TREE = "region long, child array<long>, axis array<long>, cut array<double>, lot array<long>"


def _fit_cells(sample: pd.DataFrame, axes: list[str], num_regions: int) -> Cells:
    return Cells.fit(
        sample[axes].to_numpy(),
        sample["lot"].to_numpy(),
        max(1, math.ceil(len(sample) / num_regions)),
    )


def _route_points(
    axes: list[str], fan_out: int, tree: Cells, points: pd.DataFrame
) -> pd.DataFrame:
    """Replicate each point to its own cell of `tree` and all others within `radius`, as subregions of its `region`."""
    point_indices, cell_ids = tree.near(
        points[axes].to_numpy(), points["lot"].to_numpy(), points["radius"].to_numpy()
    )
    # A tree has fewer than four nodes per requested region, so subregion ids cannot collide.
    return points.iloc[point_indices].assign(
        region=(points["region"].to_numpy()[point_indices] + 1) * 4 * fan_out + cell_ids
    )


def _cogroup_in_shards(
    left: DataFrame, right: DataFrame, rows_per_shard: int, func: Callable, schema: str
) -> DataFrame:
    """Cogroup by `region`, applying `func` to each shard of `left` together with all of the region's `right` rows.

    `left` must be materialized. Each shard has about `rows_per_shard` rows.
    """
    shard_counts = materialize(
        left.groupBy("region").agg(ceil(count("*") / rows_per_shard).alias("shards"))
    )
    hashed_shard = pmod(xxhash64("lot"), "shards")
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    num_partitions = choose_partition_count(left, held=True)
    sharded, replicated = (
        lookup_join(df, shard_counts, ["region"], spread_by="lot")
        .select(*df.columns, shard.alias("shard"))
        .repartition(num_partitions, "region", "shard")
        .groupBy("region", "shard")
        for df, shard in ((left, hashed_shard), (right, all_shards))
    )
    return sharded.cogroup(replicated).applyInPandas(
        lambda left_pdf, right_pdf: func(left_pdf.drop(columns="shard"), right_pdf),
        schema,
    )


def _fit_subtrees(
    assigned_points: DataFrame, oversized_regions: DataFrame, axes: list[str]
) -> DataFrame:
    """Fit a tree on a sample of each oversized region's points, splitting the region into `parts` subregions."""

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        tree = _fit_cells(sample, axes, sample["parts"].iloc[0])
        return pd.DataFrame([{"region": sample["region"].iloc[0], **vars(tree)}])

    is_sampled = (
        pmod(xxhash64("lot", "region"), "count") < col("parts") * _SAMPLE_PER_REGION
    )
    samples = lookup_join(
        assigned_points, oversized_regions, ["region"], spread_by="lot"
    ).where(is_sampled)
    return materialize(samples.groupBy("region").applyInPandas(fit, _TREE))


def _route_to_subregions(
    points: DataFrame, trees: DataFrame, route: Callable, rows_per_shard: int
) -> DataFrame:
    """Route materialized `points` through their region's subtree, if it has one, and materialize all points."""

    def apply_tree(points_pdf: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        return route(
            Cells(**tree.drop(columns=["region", "shard"]).iloc[0]), points_pdf
        )

    to_route, unchanged = (
        lookup_join(points, trees.select("region"), ["region"], how, spread_by="lot")
        for how in ("semi", "anti")
    )
    return materialize(
        _cogroup_in_shards(
            to_route, trees, rows_per_shard, apply_tree, points.schema.toDDL()
        ).unionByName(unchanged)
    )


def _search_own_region(
    axes: list[str], k: int, residents: pd.DataFrame
) -> pd.DataFrame:
    coords = residents[axes].to_numpy()
    ids = residents["id"].to_numpy()
    num_neighbours = min(k, len(ids) - 1)
    indices, distances = search(
        coords, coords, np.full(len(ids), np.inf), num_neighbours + 1
    )
    non_self_positions = np.argsort(
        indices == np.arange(len(ids))[:, None], axis=1, kind="stable"
    )[:, :num_neighbours]
    indices, distances = (
        np.take_along_axis(values, non_self_positions, axis=1)
        for values in (indices, distances)
    )
    radius = distances[:, -1] if num_neighbours == k else np.inf
    return residents.assign(
        radius=radius, neighbour=list(ids[indices]), distance=list(distances)
    )


def _search_adjacent_region(
    axes: list[str], k: int, visitors: pd.DataFrame, residents: pd.DataFrame
) -> pd.DataFrame:
    if visitors.empty or residents.empty:
        return pd.DataFrame()
    indices, distances = search(
        residents[axes].to_numpy(),
        visitors[axes].to_numpy(),
        visitors["radius"].to_numpy(),
        k,
    )
    match_positions = np.nonzero(indices >= 0)
    return pd.DataFrame(
        {
            "id": visitors["id"].to_numpy()[match_positions[0]],
            "neighbour": residents["id"].to_numpy()[indices[match_positions]],
            "distance": distances[match_positions],
        }
    )


def nearest_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    region_points: int = 200_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Return each point's `k` nearest other points as (`id`, `rank`, `neighbour`, Euclidean `distance`).

    `points` must have a unique string `id` and finite doubles in `axes`. Distance ties are broken arbitrarily. Each
    region holds at most `2 * region_points` points, and each tree targets at most `fan_out` regions.
    """
    axes = list(axes)
    root_columns = {"region": lit(0).cast("long"), "radius": lit(0.0)}
    points = materialize(
        points.select("id", xxhash64("id").alias("lot"), *axes)
    ).withColumns(root_columns)
    num_points = max(1, points.count())
    num_partitions = choose_partition_count(points)
    schema = points.schema.toDDL()
    num_regions = min(
        fan_out,
        max(
            min(num_partitions, math.ceil(num_points / _SAMPLE_PER_REGION)),
            math.ceil(num_points / region_points),
        ),
    )
    fraction = min(1.0, max(_MIN_SAMPLE, num_regions * _SAMPLE_PER_REGION) / num_points)
    root_tree = _fit_cells(
        points.select("lot", *axes).sample(fraction, seed=0).toArrow().to_pandas(),
        axes,
        num_regions,
    )
    route = partial(_route_points, axes, fan_out)

    def route_from_root(df: DataFrame) -> DataFrame:
        return materialize(
            df.mapInPandas(
                lambda batches: map(partial(route, root_tree), batches), df.schema
            )
        )

    assigned_points = route_from_root(points)
    subtree_levels = []
    num_subregions = least(ceil(col("count") / region_points), lit(fan_out))
    while not (
        oversized_regions := assigned_points.groupBy("region")
        .count()
        .where(col("count") > 2 * region_points)
    ).isEmpty():
        subtree_levels.append(
            _fit_subtrees(
                assigned_points,
                materialize(oversized_regions.withColumn("parts", num_subregions)),
                axes,
            )
        )
        assigned_points = _route_to_subregions(
            assigned_points, subtree_levels[-1], route, region_points
        )

    local_neighbours = materialize(
        assigned_points.repartition(
            choose_partition_count(assigned_points, held=True), "region"
        )
        .groupBy("region")
        .applyInPandas(
            lambda residents: _search_own_region(axes, k, residents),
            f"{schema}, neighbour array<string>, distance array<double>",
        )
    )
    query_points = local_neighbours.drop("neighbour", "distance").withColumns(
        {"home": col("region"), "region": root_columns["region"]}
    )
    routed_queries = route_from_root(query_points)
    for trees in subtree_levels:
        routed_queries = _route_to_subregions(
            routed_queries, trees, route, region_points
        )
    cross_region_neighbours = _cogroup_in_shards(
        routed_queries.where(col("region") != col("home")),
        local_neighbours.select("region", "id", "lot", *axes),
        region_points,
        partial(_search_adjacent_region, axes, k),
        "id string, neighbour string, distance double",
    )
    candidates = local_neighbours.select(
        "id", inline(arrays_zip("neighbour", "distance"))
    ).union(cross_region_neighbours)
    # Shuffle first: each task holds few candidates per point, so a map-side sort and limit would gain nothing.
    candidates_by_id = candidates.repartition(
        choose_partition_count(local_neighbours, held=True), "id"
    )
    return top_n_per_group(candidates_by_id, ["id"], ["distance", "neighbour"], k)
