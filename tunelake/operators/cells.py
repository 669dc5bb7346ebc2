"""A k-d tree that partitions points into cells of equal point count, and k-nearest-neighbour search within one task."""

from dataclasses import dataclass

import numpy as np

_LEAF_POINTS = 256
_QUERY_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class Cells:
    """A k-d tree with median splits. A node has children `child` and `child + 1`, or is a leaf cell if `child` is 0.

    Each point has an arbitrary but fixed tiebreaker, which is compared with the node's `lot` when the point lies
    exactly on the split value `cut`. This spreads even exact duplicates across multiple cells.
    """

    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    lot: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, tiebreakers: np.ndarray, capacity: int) -> "Cells":
        """Split the points at the median of their highest-variance axis until no cell holds more than `capacity`."""
        groups, nodes = [np.arange(len(points))], []
        while len(nodes) < len(groups):
            members = groups[len(nodes)]
            if len(members) <= capacity:
                nodes.append((0, 0, 0.0, 0))
                continue
            axis = points[members].std(axis=0).argmax()
            lower, upper = np.array_split(
                members[np.lexsort((tiebreakers[members], points[members, axis]))], 2
            )
            nodes.append(
                (len(groups), axis, points[upper[0], axis], tiebreakers[upper[0]])
            )
            groups += [lower, upper]
        return cls(*map(np.array, zip(*nodes)))

    def near(
        self, points: np.ndarray, tiebreakers: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with its own cell and with every other cell closer than its radius."""
        index = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        axis_offsets = np.zeros(points.shape)
        while (active := np.flatnonzero(self.child[node])).size:
            node_idx, point_idx = node[active], index[active]
            offset = points[point_idx, self.axis[node_idx]] - self.cut[node_idx]
            is_upper = (offset > 0) | (
                (offset == 0) & (tiebreakers[point_idx] >= self.lot[node_idx])
            )
            node[active] = self.child[node_idx] + is_upper
            far_offsets = axis_offsets[active]
            far_offsets[np.arange(active.size), self.axis[node_idx]] = offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[point_idx]
            index = np.concatenate([index, point_idx[crosses_split]])
            node = np.concatenate(
                [node, (self.child[node_idx] + ~is_upper)[crosses_split]]
            )
            axis_offsets = np.concatenate([axis_offsets, far_offsets[crosses_split]])
        return index, node

    def locate(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        return self.near(points, tiebreakers, np.zeros(len(points)))[1]


def _group_by_cell(index: np.ndarray, cell: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cell, kind="stable")
    cells, starts = np.unique(cell[order], return_index=True)
    return dict(zip(cells, np.split(index[order], starts[1:])))


def search(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the `k` nearest points closer than each query's radius.

    If fewer than `k` are found, the result is padded with index -1 and the radius as the distance.
    """
    tiebreakers = np.arange(len(points))
    cells = Cells.fit(points, tiebreakers, max(_LEAF_POINTS, 4 * k))
    points_by_cell = _group_by_cell(tiebreakers, cells.locate(points, tiebreakers))
    neighbour_idx = np.full((len(queries), k), -1)
    distances = np.repeat(radii[:, None], k, axis=1)

    def search_cells(index: np.ndarray, cell: np.ndarray) -> None:
        for cell_id, query_idx in _group_by_cell(index, cell).items():
            point_idx = points_by_cell[cell_id]
            # Center on a point in the cell to avoid losing floating-point precision in the matrix product.
            origin = points[point_idx[0]]
            centered_queries = queries[query_idx] - origin
            centered_points = points[point_idx] - origin
            partial_sq_dist = (centered_points**2).sum(
                axis=1
            ) - 2 * centered_queries @ centered_points.T
            can_improve = partial_sq_dist.min(axis=1) + (centered_queries**2).sum(
                axis=1
            ) <= distances[query_idx, -1] ** 2 * (1 + 1e-9)
            query_idx = query_idx[can_improve]
            partial_sq_dist = partial_sq_dist[can_improve]
            candidate_idx = point_idx[
                np.argpartition(partial_sq_dist, min(k, len(point_idx)) - 1, axis=1)[
                    :, :k
                ]
            ]
            merged_distances = np.hstack(
                [
                    distances[query_idx],
                    np.linalg.norm(
                        points[candidate_idx] - queries[query_idx, None], axis=2
                    ),
                ]
            )
            top_k = np.argsort(merged_distances, axis=1, kind="stable")[:, :k]
            distances[query_idx] = np.take_along_axis(merged_distances, top_k, axis=1)
            neighbour_idx[query_idx] = np.take_along_axis(
                np.hstack([neighbour_idx[query_idx], candidate_idx]), top_k, axis=1
            )

    query_tiebreakers = np.arange(len(queries))
    query_cells = cells.locate(queries, query_tiebreakers)
    for batch in np.array_split(
        np.argsort(query_cells), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        search_cells(batch, query_cells[batch])
        index, cell = cells.near(
            queries[batch], query_tiebreakers[batch], distances[batch, -1]
        )
        is_other_cell = cell != query_cells[batch[index]]
        search_cells(batch[index[is_other_cell]], cell[is_other_cell])
    return neighbour_idx, distances
