"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node picks the connected node with the lowest seeded hash as its leader, and nodes
that share a leader are contracted into one. Each pass is expected to remove a constant fraction of the
nodes, so even long chains take O(log n) passes. Hashes are compared across each connected subgraph of
an edge batch, not only between neighbours, which resolves small components in one pass. A task holds
one batch at a time, and no step collects a whole component or all neighbours of a high-degree node.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from searoom.operators.batches import Batches, map_batches
from searoom.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges (`node_1`, `node_2`) with string or numeric IDs.

    Returns `node` and `component`, the ID of an arbitrary node in the same component. Add a self-loop
    to include an isolated node in the output.
    """
    edges = materialize(edges.select("node_1", "node_2").distinct())
    leaders_by_pass = []
    for seed in count():
        leaders_by_pass.append(materialize(_choose_leaders(edges, seed)))
        edges = materialize(_contract_edges(edges, leaders_by_pass[-1]))
        if edges.isEmpty():
            break

    labels = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        resolved = labels.toDF("leader", "final")
        labels = leaders.join(resolved, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component `aggregates` to each row of `nodes`, which must have a `node` column."""
    members = materialize(nodes.join(connected_components(edges), "node"))
    # Materialize first: AQE cannot split a giant component's skewed join if one side is an unmaterialized aggregate.
    components = materialize(members.groupBy("component").agg(*aggregates))
    return members.join(components, "component").drop("component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `leader` it is contracted into in this pass."""
    node_type = edges.schema["node_1"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"lot_{side}": xxhash64(lit(seed), f"node_{side}") for side in (1, 2)}
    )
    candidates = map_batches(
        hashed,
        _find_leaders_in_batches,
        f"node {node_type}, leader {node_type}, lot bigint",
    )
    return candidates.groupBy("node").agg(min_by("leader", "lot").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    endpoints = ("leader_1", "leader_2")
    return (
        edges.join(leaders.toDF("node_1", "leader_1"), "node_1")
        .join(leaders.toDF("node_2", "leader_2"), "node_2")
        .filter(col("leader_1") != col("leader_2"))
        .select(least(*endpoints).alias("node_1"), greatest(*endpoints).alias("node_2"))
        .distinct()
    )


def _find_leaders_in_batches(batches: Batches) -> Batches:
    """Map each node to the node with the lowest hash (`lot`) reachable within the same edge batch."""
    for batch in batches:
        endpoints = pa.concat_arrays(
            [batch["node_1"], batch["node_2"]]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([batch["lot_1"], batch["lot_2"]])
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        leaders = find_component_roots(
            *np.argsort(hash_order)[codes].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(leaders),
                "lot": hashes[hash_order][leaders],
            }
        )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the lowest reachable node index for each node in `range(n_nodes)`."""
    parents = np.arange(n_nodes)
    while (parents[left] != parents[right]).any():
        roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents
