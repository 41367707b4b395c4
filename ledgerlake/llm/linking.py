"""Cluster verified edges into connected components."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.operators.components import find_connected_components

EDGES_PER_TASK = 500_000


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's label (its component's minimum) after adding ``left``-``right`` edges."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def find_cluster_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds materialized (``node``, ``peer``) pairs. Roots have no output row. Each task
    first reduces bounded batches of edges to star graphs, which avoids most of the shuffles that
    finding connected components would otherwise need.
    """

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _reduce_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _reduce_to_stars(pa.concat_batches(buffer))

    pairs = edges.select("node", "peer")
    num_tasks = max(1, math.ceil(pairs.count() / links_per_task))
    return find_connected_components(
        pairs.coalesce(num_tasks).mapInArrow(contract_edges, pairs.schema)
    )


def _reduce_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    left, right = (
        pc.index_in(endpoints, value_set=nodes).to_numpy()
        for endpoints in edges.columns
    )
    roots = merge_component_labels(np.arange(len(nodes)), left, right)
    return pa.record_batch({"node": nodes, "peer": nodes.take(roots)})
