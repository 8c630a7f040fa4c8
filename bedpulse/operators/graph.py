"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import Counted, ScratchTable, materialize


def connected_components(edges: Counted) -> ScratchTable:
    """Label every `node` of the undirected edges (`a`, `b`) with its connected `component`.

    A component's id is an arbitrary one of its nodes. Each iteration maps every node to the node
    with the smallest hash among itself and its neighbours. This randomized contraction shrinks any
    graph by a constant factor (Bögeholz, Brand and Todor: In-database connected component
    analysis, 2020).
    """
    mappings, remaining_edges = [], None
    for seed in count():
        mappings.append(materialize(_assign_components(edges.rows, seed), "moves"))
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")
        if remaining_edges:
            remaining_edges.release()
        remaining_edges = edges
        if not remaining_edges.size:
            break

    # Compose the mappings in reverse so each node inherits its representative's final label.
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup_join(
            mapping, labels.renamed("component", "onward"), ["component"], "left"
        )
        final_label = F.coalesce("onward", "component").alias("component")
        labels = mapping.reshaped(joined.select("node", final_label))
    components = materialize(labels.rows, "components")
    for table in (*mappings, remaining_edges):
        table.release()
    return components


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: itself or a neighbour, whichever has the smallest hash."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("least"),
        )
        .groupBy("node")
        .agg(F.min("least").id.alias("component"))
    )


def _contract_edges(edges: Counted, mapping: Counted) -> DataFrame:
    """Relabel edge endpoints using `mapping`, then drop self-loops and duplicate edges."""
    relabelled = lookup_join(edges, mapping.renamed("a", "moved_a"), ["a"])
    return (
        lookup_join(relabelled, mapping.renamed("b", "moved_b"), ["b"])
        .where("moved_a != moved_b")
        .selectExpr("least(moved_a, moved_b) AS a", "greatest(moved_a, moved_b) AS b")
        .distinct()
    )


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, with its hop count as `step`.

    `edges` must be acyclic, with at most one `successor` per `node`. Start nodes are step 0. Uses
    pointer jumping: each iteration doubles the stride and the traversed length of every chain.
    """
    visited = materialize(
        start_nodes.select("node", F.lit(0).cast("bigint").alias("step")), "chains"
    )
    jumps = materialize(edges.select("node", "successor"), "jumps")
    stride = 1
    while jumps.size:
        previous_tables = (visited, jumps)
        joined = visited.rows.join(jumps.rows, "node")
        new_nodes = joined.selectExpr("successor AS node", f"step + {stride} AS step")
        visited = materialize(visited.rows.unionByName(new_nodes), "chains")
        doubled_jumps = lookup_join(
            jumps, jumps.renamed("successor", "beyond"), ["successor"]
        )
        jumps = materialize(
            doubled_jumps.selectExpr("node", "beyond AS successor"), "jumps"
        )
        stride *= 2
        for table in previous_tables:
            table.release()
    return visited.rows
