"""Group near-duplicate embeddings: cross-polytope LSH generates candidate pairs and cosine similarity verifies them.

Exact duplicates collapse into one node. Pairs are compared within tiles rather than shuffled: each tile emits
a link count per node and only enough edges to preserve its connected components.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    first,
    floor,
    forall,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from searoom.llm.cross_polytope import CrossPolytope
from searoom.llm.frames import column, digest, unique_column_name
from searoom.llm.groups import assign_component_ids, find_connected_components
from searoom.llm.lookups import left_join_lookup, materialize_lookup_table
from searoom.llm.salting import join_totals
from searoom.llm.tiles import assign_tiles, map_tiles, matrix
from searoom.operators.batches import Batches, map_batches
from searoom.operators.components import find_component_roots
from searoom.sources.workspace import materialize, materialize_with_ids

_VECTOR_BATCH_SIZE = 1024


def group_similar_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    hashing: CrossPolytope | None = None,
    vector_column: str = "embedding",
    id_column: str = "vec_id",
    label_column: str | None = "label",
) -> DataFrame:
    """Add `n_links`, `component_id` (the smallest ID in the connected component) and `kept` (the row has that ID).

    Rows are linked if they have the same label and vector dimension, and a double-precision cosine similarity
    of at least `min_cosine`. A row has no links if its label is null, or its vector is null, empty, zero, or
    contains a null or non-finite value. Without a `label_column` all rows are compared.
    Duplicate rows are linked to each other. A component's ID is null only if all its IDs are null.
    Input columns are preserved unless an output column has the same name. Empty input gives empty output.

    By default `hashing` is tuned to the data for a false negative rate of one in a million at the threshold.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1")
    temp_col = unique_column_name(df, "class")
    row_id = column(id_column)
    vector = column(vector_column).cast("array<double>")
    label = column(label_column) if label_column else lit(0)
    space = digest(to_json(struct(label.alias("label"), size(vector).alias("size"))))
    key = digest(concat(F.hex(space), vector.cast("string")))

    valid_df = df.filter(label.isNotNull() & _is_finite_nonzero(vector))
    keyed_df = valid_df.select(
        key.alias("key"),
        space.alias("space"),
        vector.alias("vector"),
        row_id.alias("id"),
    )
    aggs = [first(name).alias(name) for name in ("space", "vector")]
    nodes = keyed_df.groupBy("key").agg(
        F.min("id").alias("first_id"), count("*").alias("n_copies"), *aggs
    )
    nodes = materialize_with_ids(nodes).withColumnRenamed("row_id", "node")
    if hashing is None:
        space_counts = nodes.groupBy("space", size("vector").alias("size")).count()
        hashing = CrossPolytope.suited_to(
            dict(space_counts.groupBy("size").max("count").collect()), min_cosine
        )
    nodes = materialize(_with_probes(nodes, hashing))

    def compare_vectors(batch: pa.RecordBatch, tiles: list[slice]) -> Batches:
        if tile_links := list(
            _find_links_in_tiles(batch, tiles, hashing.n_tables, min_cosine)
        ):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*tile_links))),
                names=["node", "n_links", "leader"],
            )

    tiled = _assign_node_tiles(nodes, hashing).join(
        nodes.select("node", "space", "vector", "probes", "n_copies"), "node"
    )
    tile_links = materialize(
        map_tiles(tiled, compare_vectors, "node bigint, n_links bigint, leader bigint")
    )
    edges = materialize(
        tile_links.select(
            col("node").alias("node_1"), col("leader").alias("node_2")
        ).distinct()
    )
    counts = materialize_lookup_table(
        tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    lookup = nodes.join(counts, "node", "left").join(
        assign_component_ids(find_connected_components(edges), nodes), "node", "left"
    )
    summary = struct(
        (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )

    component_id = coalesce(f"{temp_col}.component_id", row_id)
    results = {
        "n_links": zeroifnull(f"{temp_col}.n_links"),
        "component_id": component_id,
        "kept": row_id.eqNullSafe(component_id),
    }
    return (
        left_join_lookup(
            df, key, lookup.select("key", summary.alias(temp_col)), spread=row_id
        )
        .withColumns(results)
        .drop(temp_col)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _with_probes(nodes: DataFrame, hashing: CrossPolytope) -> DataFrame:
    def hash_vectors(batches: Batches) -> Batches:
        for batch in batches:
            indices_by_length = defaultdict(list)
            for i, length in enumerate(batch["vector"].value_lengths().to_pylist()):
                indices_by_length[length, i // _VECTOR_BATCH_SIZE].append(i)
            for chunk in map(batch.take, indices_by_length.values()):
                probes = hashing.probes(_rescale_vectors(matrix(chunk["vector"])))
                yield chunk.append_column(
                    "probes", pa.array(list(probes.reshape(len(chunk), -1)))
                )

    return map_batches(
        nodes, hash_vectors, f"{nodes.schema.toDDL()}, probes array<bigint>"
    )


def _assign_node_tiles(nodes: DataFrame, hashing: CrossPolytope) -> DataFrame:
    """Assign nodes to tiles. The left side has the nodes that hash to a bucket, the right all nodes that probe it."""
    members = nodes.select("node", "space", posexplode("probes")).select(
        "node",
        xxhash64("space", "col").alias("bucket"),
        floor(col("pos") / hashing.n_probes).alias("table"),
        (col("pos") % hashing.n_probes == 0).alias("is_left"),
        lit(True).alias("is_right"),
    )
    buckets = members.groupBy("bucket").agg(
        count_if("is_left").alias("n_left"), count("*").alias("n_right")
    )
    candidate_buckets = buckets.filter((col("n_left") > 0) & (col("n_right") > 1))
    return assign_tiles(
        join_totals(members, candidate_buckets, "bucket", "n_right", spread="node")
    )


def _find_links_in_tiles(
    batch: pa.RecordBatch, tiles: list[slice], n_tables: int, min_cosine: float
) -> Iterator[tuple]:
    """Yield each tile's linked nodes, the number of rows each is linked to, and their tile-local component roots."""
    names = ("node", "n_copies", "table", "on_left", "on_right")
    node, n_copies, table, on_left, on_right = (
        batch[name].to_numpy(zero_copy_only=False) for name in names
    )
    # Bucket IDs are hashes, so a collision could put rows from different buckets in the same tile.
    scope = batch["space"].dictionary_encode().indices.to_numpy() * n_tables + table
    probes = matrix(batch["probes"]).reshape(len(batch), n_tables, -1)
    for tile in tiles:
        left = np.flatnonzero(on_left[tile])
        right = np.flatnonzero(on_right[tile])
        vectors = _rescale_vectors(matrix(batch["vector"][tile]))
        sq_norms = (vectors**2).sum(axis=1)
        is_similar = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(sq_norms[left, None] * sq_norms[right])
            >= min_cosine
        )
        left_idx, right_idx = np.nonzero(
            is_similar & (node[tile][left, None] < node[tile][right])
        )
        if not len(left_idx):
            continue
        src = tile.start + left[left_idx]
        dst = tile.start + right[right_idx]
        src, dst = np.array([src, dst])[:, scope[src] == scope[dst]]
        # Count each pair only in the first hash table where it collides.
        for prev_table in range(table[tile].max()):
            seen = (prev_table < table[src]) & (
                probes[dst, prev_table] == probes[src, prev_table, :1]
            ).any(axis=1)
            src, dst = src[~seen], dst[~seen]
        edges = np.array([src, dst]) - tile.start
        counts = np.bincount(edges.ravel(), n_copies[tile][edges[::-1].ravel()]).astype(
            np.int64
        )
        linked = np.flatnonzero(counts)
        yield node[tile][linked], counts[linked], node[tile][
            find_component_roots(*edges, len(vectors))[linked]
        ]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so its squared norm cannot overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
