"""Near-duplicate clustering using MinHash LSH, odd sketches and exact Jaccard verification.

Exact duplicates collapse into one node. Nodes that share an LSH band are candidates. They are linked in two
passes, so the cost of a large group of near duplicates is linear in its size rather than quadratic:

1. Compare each node with the first node of each of its buckets. This connects most of each group.
2. In buckets that still contain several groups, compare the nodes outside the largest with all other nodes.

Both passes compare texts only for pairs with close odd sketches, and every edge is verified exactly.
Candidate pairs stay local to the tile that finds them. A tile emits only a group's anchor nodes (`is_host`)
and the probe nodes to check against them. Each probe tries the anchors, nearest first, until one matches.
"""

from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zip_with,
)

from searoom.llm.frames import (
    Chunks,
    add_python_columns,
    column,
    digest,
    sanitize_text_column,
    unique_column_name,
)
from searoom.llm.groups import assign_component_ids, find_connected_components
from searoom.llm.lookups import left_join_lookup, materialize_lookup_table
from searoom.llm.odd_sketch import MinHashSettings, sketch_distances
from searoom.llm.salting import join_totals
from searoom.llm.tiles import assign_tiles, map_tiles, matrix
from searoom.operators.batches import Batches
from searoom.sources.workspace import materialize, materialize_with_ids

# When sizing tiles, a long text counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1000


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's smallest id) and `kept` (the row has that id).

    Texts are split on ASCII whitespace, with only A-Z lowercased. Texts of any length are linked if the
    Jaccard similarity of their shingle sets is at or above the threshold. Null texts and texts without words
    have no shingles and no edges. Matching depends only on the text, not the id. A component's id is null
    only if all of its ids are null. Duplicate rows get the same result.
    Input columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    cluster_column = unique_column_name(docs, "class")
    doc_id = column(id_column)
    clusters = _cluster_distinct_texts(
        docs, settings, sanitize_text_column(text_column), doc_id
    )
    lookup_df = clusters.select(
        "key", struct("n_shingles", "component_id").alias(cluster_column)
    )
    component_id = coalesce(f"{cluster_column}.component_id", doc_id)
    output_columns = {
        "n_shingles": coalesce(f"{cluster_column}.n_shingles", lit(0)),
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }
    return (
        left_join_lookup(
            docs, digest(sanitize_text_column(text_column)), lookup_df, spread=doc_id
        )
        .withColumns(output_columns)
        .drop(cluster_column)
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Deduplicate each group from `group_near_duplicates`, keeping the row with the smallest id unchanged.

    If several rows share that id, as duplicate rows do, only one is kept. Rows without words are always kept.
    """
    cluster_column = unique_column_name(docs, "class")
    doc_id = column(id_column)
    key = digest(sanitize_text_column(text_column))
    clusters = _cluster_distinct_texts(
        docs, settings, sanitize_text_column(text_column), doc_id
    )
    duplicates = clusters.filter(col("group").isNotNull() | (col("n_copies") > 1))
    lookup_df = duplicates.select(
        "key",
        struct(coalesce("group", "node").alias("group"), "component_id").alias(
            cluster_column
        ),
    )
    joined_df = left_join_lookup(docs, key, lookup_df, spread=doc_id)
    is_singleton = col(cluster_column).isNull()
    has_min_id = doc_id.eqNullSafe(col(f"{cluster_column}.component_id"))
    if docs.groupBy(doc_id.alias("id")).count().filter(col("count") > 1).isEmpty():
        return joined_df.filter(is_singleton | has_min_id).drop(cluster_column)
    min_id_df = joined_df.filter(~is_singleton & has_min_id)
    ranked_df = min_id_df.withColumn(
        cluster_column,
        row_number().over(Window.partitionBy(f"{cluster_column}.group").orderBy(key)),
    )
    return (
        joined_df.filter(is_singleton)
        .drop(cluster_column)
        .union(ranked_df.filter(col(cluster_column) == 1).drop(cluster_column))
    )


def _cluster_distinct_texts(
    docs: DataFrame, settings: MinHashSettings, text: Column, doc_id: Column
) -> DataFrame:
    """Return one row per distinct text that has words, identified by `key`. `group` is null for isolated nodes."""
    texts = docs.select(
        digest(text).alias("key"), doc_id.alias("id"), text.cast("binary").alias("text")
    )
    nodes = _build_signature_nodes(texts, settings)
    members = _find_shared_buckets(nodes)
    candidate_nodes = nodes.join(
        materialize_lookup_table(members.select("node").distinct()), "node"
    )
    candidate_nodes = materialize_lookup_table(
        candidate_nodes.drop("bands", "n_copies"), settings.sketch_bits // 8
    )
    # Including the id in the join key spreads duplicates of a text across partitions, which avoids skew.
    candidate_texts = texts.join(
        candidate_nodes.select("key", "first_id", "node"), "key"
    ).filter(expr("id <=> first_id"))
    texts = materialize(
        candidate_texts.groupBy("node").agg(first("text").alias("text"))
    )
    sketches = candidate_nodes.select("node", "n_shingles", "sketch")

    groups = find_connected_components(
        _confirm(
            _pair_with_bucket_representative(members, sketches, settings),
            sketches,
            texts,
            settings,
        )
    )
    cross_group_edges = _confirm(
        _pair_across_groups(members, groups, sketches, settings),
        sketches,
        texts,
        settings,
    )
    groups = find_connected_components(
        groups.toDF("node_1", "node_2").union(cross_group_edges)
    )
    clusters = nodes.drop("bands", "sketch").join(
        assign_component_ids(groups, nodes), "node", "left"
    )
    return clusters.withColumn("component_id", coalesce("component_id", "first_id"))


def _build_signature_nodes(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def compute_signatures(chunks: Chunks) -> Iterator[list]:
        for (raw_texts,) in chunks:
            shingle_sets = map(settings.shingles, raw_texts)
            yield [
                (
                    (len(shingles), *settings.signature(shingles))
                    if len(shingles)
                    else (0, None, None)
                )
                for shingles in shingle_sets
            ]

    signatures = add_python_columns(
        texts,
        [col("text")],
        compute_signatures,
        "n_shingles bigint, bands array<long>, sketch array<long>",
    )
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    grouped_by_key = signatures.filter(col("n_shingles") > 0).groupBy("key")
    nodes = grouped_by_key.agg(
        F.min("id").alias("first_id"), count("*").alias("n_copies"), *signature_aggs
    )
    return materialize_with_ids(nodes).withColumnRenamed("row_id", "node")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the bucket's `size` and `first` (smallest) node."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    return materialize(
        join_totals(
            members, buckets.filter(col("size") > 1), "bucket", "size", spread="node"
        )
    )


def _pair_with_bucket_representative(
    members: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the anchors and probes for pass 1, where each anchor is still a singleton group."""
    sketches = sketches.select("node", "sketch")
    pairs = (
        members.filter(col("node") != col("first")).select("node", "first").distinct()
    )
    representatives = (
        members.filter(col("node") == col("first"))
        .select("node")
        .distinct()
        .join(sketches, "node")
    )
    representatives = representatives.toDF("key", "first_sketch")
    pairs = left_join_lookup(
        pairs, col("first"), representatives, settings.sketch_bits // 8, col("node")
    ).join(sketches, "node")
    bit_counts = zip_with(
        "sketch", "first_sketch", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    distance = aggregate(bit_counts, lit(0), lambda total, bits: total + bits)
    close_pairs = pairs.filter(distance <= settings.max_sketch_distance)
    assignments = close_pairs.select("first", explode(array("first", "node"))).toDF(
        "group", "node"
    )
    return assignments.withColumn("is_host", col("node") == col("group"))


def _pair_across_groups(
    members: DataFrame,
    groups: DataFrame,
    sketches: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return the anchors and probes for pass 2. In each pair, the node from the larger group is the anchor."""
    group_sizes = groups.groupBy("group").agg(count("*").alias("group_size"))
    groups = materialize_lookup_table(
        join_totals(groups, group_sizes, "group", "group_size", spread="node")
    )
    candidates = members.filter(
        (col("size") > 2) & (col("node") != col("first"))
    ).select("bucket", "node")
    singleton_defaults = {
        "group": coalesce("group", "node"),
        "group_size": coalesce("group_size", lit(1)),
    }
    candidates = candidates.join(groups, "node", "left").withColumns(singleton_defaults)

    bucket_group_counts = candidates.groupBy("bucket", "group").count()
    buckets = bucket_group_counts.groupBy("bucket").agg(
        max_by("group", "count").alias("largest"),
        F.sum("count").alias("n_right"),
        (F.sum("count") - F.max("count")).alias("n_left"),
    )
    multi_group_members = join_totals(
        candidates,
        buckets.filter(col("n_left") > 0),
        "bucket",
        "n_right",
        spread="node",
    )
    side_flags = {"is_left": col("group") != col("largest"), "is_right": lit(True)}
    tiles = assign_tiles(
        multi_group_members.withColumns(side_flags).drop("largest")
    ).join(sketches.select("node", "sketch"), "node")

    def compare_sketches(batch: pa.RecordBatch, tile_slices: list[slice]) -> Batches:
        yield _find_similar_sketches(batch, tile_slices, settings.max_sketch_distance)

    return map_tiles(
        tiles, compare_sketches, "group bigint, node bigint, is_host boolean"
    )


def _find_similar_sketches(
    batch: pa.RecordBatch, tile_slices: list[slice], max_distance: int
) -> pa.RecordBatch:
    """Return nodes whose sketch is close to one from another group in the same tile, keyed by the anchor's group."""
    column_names = ("node", "group", "group_size", "is_left", "on_left", "on_right")
    node, group, group_size, is_left, on_left, on_right = (
        batch[name].to_numpy(zero_copy_only=False) for name in column_names
    )
    sketches = matrix(batch["sketch"])
    ranked_groups, rank = np.unique(
        np.column_stack([group_size, group]), axis=0, return_inverse=True
    )
    packed_assignments = set()
    for tile in tile_slices:
        left, right = (
            tile.start + np.flatnonzero(side[tile]) for side in (on_left, on_right)
        )
        for rows in np.array_split(left, len(left) // 64 + 1):
            # A pair of left rows appears in both orders, so keep only one.
            pair_mask = np.where(
                is_left[right],
                rank[rows, None] < rank[right],
                rank[rows, None] != rank[right],
            )
            are_close = (
                sketch_distances(sketches[rows, None], sketches[right]) <= max_distance
            )
            left_indices, right_indices = np.nonzero(pair_mask & are_close)
            endpoints = np.array([rows[left_indices], right[right_indices]])
            packed_assignments.update(
                (rank[endpoints].max(axis=0) * len(batch) + endpoints).ravel().tolist()
            )
    anchor_rank, rows = np.divmod(
        np.array(list(packed_assignments), np.int64), len(batch)
    )
    return pa.record_batch(
        {
            "group": ranked_groups[anchor_rank, 1],
            "node": node[rows],
            "is_host": rank[rows] == anchor_rank,
        }
    )


def _confirm(
    seats: DataFrame, sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges from anchors to probes that pass the exact Jaccard check. One per probe per tile is enough.

    `seats` assigns each candidate `node` to a `group`, as an anchor (`is_host`) or a probe.
    """

    def compare_shingle_sets(
        batch: pa.RecordBatch, tile_slices: list[slice]
    ) -> Batches:
        if edges := list(_verify_candidate_pairs(batch, tile_slices, settings)):
            yield pa.record_batch(
                [batch["node"].take(endpoints) for endpoints in np.array(edges).T],
                ["node_1", "node_2"],
            )

    row_weight = ceil(col("n_shingles") / _SHINGLES_PER_ROW).alias("room")
    side_flags = col("is_host").alias("is_left"), (~col("is_host")).alias("is_right")
    seats = seats.distinct().join(sketches, "node")
    seats = materialize(
        seats.select(
            col("group").alias("bucket"), "node", "sketch", row_weight, *side_flags
        )
    )
    side_weights = (
        F.sum(when(col(f"is_{side}"), col("room"))).alias(f"n_{side}")
        for side in ("left", "right")
    )
    buckets = seats.groupBy("bucket").agg(*side_weights, count("*").alias("size"))
    tiles = assign_tiles(
        join_totals(seats, buckets, "bucket", "size", spread="node").drop("size")
    )
    tiled_texts = texts.join(
        materialize_lookup_table(tiles, settings.sketch_bits // 8), "node"
    )
    return materialize(
        map_tiles(tiled_texts, compare_shingle_sets, "node_1 bigint, node_2 bigint")
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, tile_slices: list[slice], settings: MinHashSettings
) -> Iterator[tuple[int, int]]:
    sketches = matrix(batch["sketch"])
    is_anchor = batch["is_left"].to_numpy(zero_copy_only=False)

    def compute_shingles(row: int) -> np.ndarray:
        return settings.shingles(batch["text"][row].as_py())

    for tile in tile_slices:
        anchors, get_anchor_shingles = tile.start + np.flatnonzero(
            is_anchor[tile]
        ), cache(compute_shingles)
        for probe in tile.start + np.flatnonzero(~is_anchor[tile]):
            distances, probe_shingles = sketch_distances(
                sketches[anchors], sketches[probe]
            ), compute_shingles(probe)
            nearest_anchors = anchors[
                distances.argsort()[
                    : np.count_nonzero(distances <= settings.max_sketch_distance)
                ]
            ]
            yield from islice(
                (
                    (anchor, probe)
                    for anchor in nearest_anchors
                    if settings.are_similar(get_anchor_shingles(anchor), probe_shingles)
                ),
                1,
            )
