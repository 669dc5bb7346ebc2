"""Naive pure-Python reference implementations of the jobs that can't be expressed in SQL."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict

from tunelake.schemas import DATASETS, FLOAT, INTEGER, TEXT

_PARSERS = {TEXT: str, INTEGER: int, FLOAT: float}


def unzip_members(archive_bytes):
    """Return an archive's members as (name, bytes) pairs, or None if it is corrupt or empty."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(archive_bytes))
        return [
            (info.filename, archive.read(info)) for info in archive.infolist()
        ] or None
    except (zipfile.BadZipFile, zlib.error):
        return None


def parse_archive_records(archive_bytes):
    """Return an archive's typed records keyed by dataset, or None if the archive must be rejected."""
    members = dict(unzip_members(archive_bytes) or [])
    records_by_dataset = {}
    try:
        for dataset, schema in DATASETS.items():
            header, *rows = csv.reader(
                io.StringIO(members[f"{dataset}.csv"].decode(), newline=""), strict=True
            )
            if header != schema.names:
                return None
            records_by_dataset[dataset] = [
                {
                    field.name: _PARSERS[field.dataType](text) if text else None
                    for field, text in zip(schema, row, strict=True)
                }
                for row in rows
            ]
    except (KeyError, ValueError, csv.Error):
        return None
    return records_by_dataset


def get_latest_downloads(archives):
    sorted_archives = sorted(archives, key=lambda row: row["archive_id"])
    return list(
        {
            (row["snapshot_month"], row["file_path"]): row for row in sorted_archives
        }.values()
    )


def build_adjacency(groups):
    adjacency = defaultdict(set)
    for group in groups:
        for node in group:
            adjacency[node] |= set(group) - {node}
    return dict(adjacency)


def collaborators(tracks):
    return build_adjacency(
        set(re.sub(r"[][' ]", "", row["id_artists"] or "").split(",")) - {""}
        for row in tracks
    )


def bfs_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def components(adjacency):
    component_by_node = {}
    for node in sorted(adjacency):
        if node not in component_by_node:
            component_by_node |= dict.fromkeys(bfs_distances(node, adjacency), node)
    return component_by_node


def cores(adjacency):
    remaining = {node: set(neighbours) for node, neighbours in adjacency.items()}
    core_numbers = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].discard(node)
    return core_numbers


def propagate_labels(labels, adjacency):
    """Propagate labels by majority vote and return each node's (label, step).

    `labels` maps every node to its seed label, or to None if it is unlabelled.
    """
    labelled, step = {
        node: (label, 0) for node, label in labels.items() if label is not None
    }, 0
    while True:
        step += 1
        votes_by_node = {
            node: Counter(
                labelled[neighbour][0]
                for neighbour in adjacency.get(node, ())
                if neighbour in labelled
            )
            for node in labels.keys() - labelled.keys()
        }
        newly_labelled = {
            node: (max(sorted(votes), key=votes.get), step)
            for node, votes in votes_by_node.items()
            if votes
        }
        if not newly_labelled:
            return {node: labelled.get(node, (None, None)) for node in labels}
        labelled |= newly_labelled


def pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node in nodes:
            targets = [dst for src, dst in edges if src == node] or nodes
            for target in targets:
                scores[target] += 0.85 * previous_scores[node] / len(targets)
    return scores
