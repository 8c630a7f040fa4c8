"""Connected components of an edge list with integer node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bedpulse.llm.tasks import Columns, map_partitions, store
from bedpulse.operators.graph import connected_components
from bedpulse.scratch import Counted, ScratchTable

EDGES_PER_TASK = 2_000_000


def label_components(
    edges: Counted, edges_per_task: int = EDGES_PER_TASK
) -> ScratchTable:
    """Label each `node` in the edges (`a`, `b`) with its `component`, a representative node id.

    Each task first contracts a bounded partition of the edges to star graphs. With a single
    partition these are the final components; otherwise they are contracted further using joins.
    """
    num_tasks = max(1, math.ceil(edges.size / edges_per_task))
    edges_df = edges.rows.select("a", "b").repartition(num_tasks)
    stars = store(
        map_partitions(edges_df, _contract_to_stars, "node bigint, component bigint"),
        "stars",
    )
    if num_tasks == 1:
        return stars
    components = connected_components(stars.renamed("a", "b"))
    stars.release()
    return components


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
    yield {"node": nodes, "component": nodes[parent]}
