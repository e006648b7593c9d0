"""Group near-duplicate pairs into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from searoom.llm.lookups import materialize_lookup_table
from searoom.llm.salting import join_totals
from searoom.operators.batches import Batches, map_batches
from searoom.operators.components import connected_components, find_component_roots
from searoom.sources.workspace import materialize

# Maximum number of edges to process in a single task, which takes about 100 MB of memory.
TASK_LINKS = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the materialized edges (`node_1`, `node_2`) to `group`, its component's representative node.

    Runs in a single task for up to `TASK_LINKS` edges, and uses distributed graph contraction above that.
    """
    edges = edges.select("node_1", "node_2")
    if edges.count() > TASK_LINKS:
        return materialize(connected_components(edges).toDF("node", "group"))
    return materialize(
        map_batches(
            edges.coalesce(1), _find_components_in_memory, "node bigint, group bigint"
        )
    )


def assign_component_ids(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each grouped `node` with its `group` and `component_id`, the minimum `first_id` in that group."""
    groups = materialize_lookup_table(groups)
    members = nodes.select("node", "first_id").join(groups, "node")
    group_stats = members.groupBy("group").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    return materialize_lookup_table(
        join_totals(members, group_stats, "group", "size", spread="node").drop(
            "first_id", "size"
        )
    )


def _find_components_in_memory(batches: Batches) -> Batches:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        nodes, endpoints = np.unique(
            [edges["node_1"].to_numpy(), edges["node_2"].to_numpy()],
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "group": nodes[
                    find_component_roots(*endpoints.reshape(2, -1), len(nodes))
                ],
            }
        )
