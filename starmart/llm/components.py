"""Connected components for graphs made up of many small stars and cliques."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.workers import Batches, map_batches
from starmart.operators.components import choose_leaders, contract_edges
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialise

# Maximum input for a single task: 4 MB of edges.
EDGES_PER_TASK = 250_000


def label_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` of the materialised edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each distributed pass contracts the graph by a
    constant factor until the edge count fits in one task. Finishing there avoids a long tail of
    nearly empty passes.
    """
    if edges.count() <= task_edges:
        return materialise(
            map_batches(
                edges.coalesce(1), _label_partition, "node long, component long"
            )
        )
    leaders = materialise(choose_leaders(edges, seed))
    leader_labels = label_components(
        materialise(contract_edges(edges, leaders)), task_edges, seed + 1
    )
    joined = lookup_join(
        leaders, leader_labels.toDF("leader", "component"), ["leader"], "left"
    )
    component = F.coalesce("component", "leader").alias("component")
    return materialise(joined.select("node", component))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes numbered from 0."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def label_nodes(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        nodes,
        nodes[
            find_component_roots(len(nodes), indices[: len(src)], indices[len(src) :])
        ],
    )


def _label_partition(batches: Batches) -> Batches:
    if edges := list(batches):
        endpoints = (column.to_numpy() for column in pa.concat_batches(edges).columns)
        yield pa.record_batch(list(label_nodes(*endpoints)), ["node", "component"])
