"""K-nearest-neighbour search for precedents: earlier incidents with a known outcome and a similar profile.

An incident's profile is the distance between its vessels at one-minute intervals. Profiles are partitioned into
Voronoi cells centred on a bounded sample. A first pass over the nearest cells gives an upper bound on the distance
to an incident's precedents. A second pass searches only the cells intersecting that radius, so the result is exact.
Cells are searched in tiles of bounded size, and only the top k matches per query and tile are emitted as rows.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from searoom.functions.geo import haversine_m, millimetres
from searoom.incidents.inquiry import OUTCOMES, is_complete_filing
from searoom.operators.batches import Batches, map_batches
from searoom.operators.intervals import TimeInterval
from searoom.operators.pairing import explode_by_vessel
from searoom.operators.ranking import top_per_group
from searoom.sources.workspace import materialize

OFFSETS = range(-600, 601, 60)
MAX_CELLS = 2048
# Cells with more profiles than this are hash-partitioned into multiple tiles.
PROFILES_PER_TILE = 2048

_FIRST_CELLS = 3
_PROFILES_AT_ONCE = 256
# Tolerance for millimetre rounding and for floating-point error in matrix products at the largest distances.
_SLACK_M = 5.0


def build_incident_profiles(incidents: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the distance `profile`, epoch `second` and `outcome` of each incident with tracks for both vessels.

    Each of the `OFFSETS` uses the vessel's report nearest in time, with ties going to the earlier report.
    """
    complete_filings = incidents.filter(is_complete_filing()).select(
        "incident_id", "event_ts", "outcome", "mmsi_1", "mmsi_2"
    )
    vessels = explode_by_vessel(complete_filings).select(
        "incident_id", "event_ts", "side", "mmsi"
    )
    reports_in_span = TimeInterval("event_ts", -OFFSETS[0], OFFSETS[-1]).join(
        vessels, tracks
    )
    fix = struct("seconds_from_event", "latitude", "longitude")
    track_aggs = (
        collect_list(when(col("side") == side, fix)).alias(f"track_{side}")
        for side in (1, 2)
    )
    track_pairs = (
        reports_in_span.groupBy("incident_id")
        .agg(*track_aggs)
        .filter((size("track_1") > 0) & (size("track_2") > 0))
    )

    def get_nearest_fixes(offset: Column) -> Column:
        def with_time_gap(fix: Column) -> Column:
            return struct(F.abs(fix.seconds_from_event - offset), fix.alias("fix"))

        return array(
            *(
                array_min(transform(f"track_{side}", with_time_gap)).fix
                for side in (1, 2)
            )
        )

    def compute_distance_m(pair: Column) -> Column:
        return haversine_m(
            pair[0].latitude, pair[0].longitude, pair[1].latitude, pair[1].longitude
        )

    profile = transform(
        transform(lit(list(OFFSETS)), get_nearest_fixes), compute_distance_m
    )
    epoch_seconds = unix_seconds("event_ts").alias("second")
    return track_pairs.join(complete_filings, "incident_id").select(
        "incident_id", epoch_seconds, "outcome", profile.alias("profile")
    )


def find_nearest_precedents(
    profiles: DataFrame, k: int = 5, min_age_seconds: int = 1200
) -> DataFrame:
    """Find each profile's `k` nearest neighbours that have a known outcome and are over `min_age_seconds` older.

    `difference_m` is the root mean square difference of two profiles. Ties to the millimetre go to the smaller ID.
    """
    profiles = materialize(profiles)
    labelled_profiles = profiles.filter(col("outcome").isin(*OUTCOMES))
    n_cells = min(MAX_CELLS, math.isqrt(4 * labelled_profiles.count()) + 1)
    sample = (
        labelled_profiles.select("profile")
        .distinct()
        .orderBy(xxhash64("profile"))
        .take(n_cells)
    )
    centres = np.array([row.profile for row in sample] or [np.zeros(len(OFFSETS))])

    def assign_cells(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            distances = _pairwise_rms_distances(_to_profile_matrix(batch), centres)
            yield batch.append_column("cell", distances.argmin(axis=1)).append_column(
                "reach", distances.min(axis=1)
            )

    indexed_profiles = materialize(
        map_batches(
            labelled_profiles,
            assign_cells,
            f"{labelled_profiles.schema.toDDL()}, cell long, reach double",
        )
    )
    cell_index = _CellIndex(
        centres,
        np.zeros(len(centres)),
        np.full(len(centres), np.inf),
        np.ones(len(centres), dtype=int),
    )
    cell_stats = indexed_profiles.groupBy("cell").agg(
        F.max("reach"), F.min("second"), ceil(count("*") / PROFILES_PER_TILE)
    )
    for cell, radius, earliest, n_tiles in cell_stats.collect():
        cell_index.radii[cell], cell_index.earliest[cell], cell_index.n_tiles[cell] = (
            radius,
            earliest,
            n_tiles,
        )

    queries = profiles.select(
        "incident_id", "profile", (col("second") - min_age_seconds).alias("before")
    )
    initial_matches = _search_cells(
        queries.withColumn("radius", lit(math.nan)), indexed_profiles, cell_index, k
    )
    search_radii = initial_matches.filter(col("precedent_rank") == k).select(
        "incident_id", col("difference_m").alias("radius")
    )
    return _search_cells(
        queries.join(search_radii, "incident_id", "left").fillna({"radius": math.inf}),
        indexed_profiles,
        cell_index,
        k,
    )


@dataclass(frozen=True)
class _CellIndex:
    """Per-cell metadata: centre, covering radius, earliest incident time and tile count."""

    centres: np.ndarray
    radii: np.ndarray
    earliest: np.ndarray
    n_tiles: np.ndarray

    def visits(self, batches: Batches) -> Batches:
        """Replicate each query to cells that may have a precedent within its `radius`, or its nearest cells if NaN."""
        centre_distances = (
            _pairwise_rms_distances(self.centres, self.centres) + _SLACK_M
        )
        for batch in _split_batches(batches):
            distances = _pairwise_rms_distances(_to_profile_matrix(batch), self.centres)
            radius, cutoff_time = (
                batch[name].to_numpy()[:, None] for name in ("radius", "before")
            )
            boundary_distances = (
                distances**2 - distances.min(axis=1, keepdims=True) ** 2
            ) / (2 * centre_distances[distances.argmin(1)])
            is_within_radius = (
                np.maximum(boundary_distances, distances - self.radii)
                <= radius + _SLACK_M
            )
            distance_ranks = (
                np.where(self.earliest < cutoff_time, distances, np.inf)
                .argsort(axis=1)
                .argsort(axis=1)
            )
            should_probe = np.where(
                np.isnan(radius), distance_ranks < _FIRST_CELLS, is_within_radius
            )
            query_idx, cell_ids = np.nonzero(
                should_probe & (self.earliest < cutoff_time)
            )
            yield batch.take(query_idx).append_column("cell", cell_ids)


def _search_cells(
    queries: DataFrame, indexed_profiles: DataFrame, cell_index: _CellIndex, k: int
) -> DataFrame:
    probes = map_batches(
        queries,
        lambda batches: cell_index.visits(batches),
        f"{queries.schema.toDDL()}, cell long",
    )
    n_tiles = lit(cell_index.n_tiles)[col("cell")]
    salted_profiles = indexed_profiles.drop("reach").withColumn(
        "tile", pmod(xxhash64("incident_id"), n_tiles)
    )
    replicated_probes = probes.withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    tiles = (
        salted_profiles.withColumn("is_asking", lit(False))
        .unionByName(
            replicated_probes.withColumn("is_asking", lit(True)),
            allowMissingColumns=True,
        )
        .withColumn("tile", col("tile") * len(cell_index.centres) + col("cell"))
        .repartition("tile")
        .sortWithinPartitions("tile", "is_asking")
    )
    column_aliases = {
        "incident_id": "precedent_id",
        "outcome": "precedent_outcome",
        "reach": "difference_m",
    }
    schema = indexed_profiles.select(
        "incident_id", *(col(old).alias(new) for old, new in column_aliases.items())
    ).schema.toNullable()
    tile_matches = map_batches(tiles, partial(_search_tiles, k=k), schema)
    top_matches = top_per_group(
        tile_matches,
        ["incident_id"],
        [millimetres("difference_m"), "precedent_id"],
        k,
        "precedent_rank",
    )
    return top_matches.select(
        "incident_id",
        "precedent_rank",
        "precedent_id",
        "precedent_outcome",
        "difference_m",
    )


def _search_tiles(batches: Batches, k: int) -> Batches:
    """Buffer one tile's candidates at a time and stream its queries against them. Candidates must be sorted first."""
    current_tile, candidates = None, None
    for batch in batches:
        tile_ids, is_query = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("tile", "is_asking")
        )
        group_starts = np.flatnonzero(np.diff(2 * tile_ids + is_query, prepend=-1))
        for start, end in pairwise([*group_starts, len(batch)]):
            group, is_current_tile = (
                batch.slice(start, end - start),
                tile_ids[start] == current_tile,
            )
            if not is_query[start]:
                current_tile, candidates = tile_ids[start], pa.concat_batches(
                    [candidates, group] if is_current_tile else [group]
                )
                candidates = candidates.sort_by("incident_id")
            elif is_current_tile:
                yield from (
                    _find_top_k(queries, candidates, k)
                    for queries in _split_batches([group])
                )


def _find_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's `k` nearest `candidates` (pre-sorted by ID), excluding those well beyond its `radius`.

    Approximate distances from a matrix product prune most candidates. The rest are recomputed element by element.
    """
    query_matrix = _to_profile_matrix(queries)
    candidate_matrix = _to_profile_matrix(candidates)
    is_earlier = candidates["second"].to_numpy() < queries["before"].to_numpy()[:, None]
    approx_distances = np.where(
        is_earlier, _pairwise_rms_distances(query_matrix, candidate_matrix), np.inf
    )
    kth = min(k, len(candidates)) - 1
    max_distances = np.fmin(
        np.partition(approx_distances, kth, axis=1)[:, kth],
        queries["radius"].to_numpy(),
    )
    query_idx, candidate_idx = np.nonzero(
        is_earlier & (approx_distances <= max_distances[:, None] + _SLACK_M)
    )
    squared_distances = sum(
        (query_col[query_idx] - candidate_col[candidate_idx]) ** 2
        for query_col, candidate_col in zip(
            query_matrix.T, candidate_matrix.T, strict=True
        )
    )
    rms_distances = np.sqrt(squared_distances / query_matrix.shape[1])
    sort_order = np.lexsort((np.floor(rms_distances * 1000 + 0.5), query_idx))
    top_k_idx = sort_order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.record_batch(
        {
            "incident_id": queries["incident_id"].take(query_idx[top_k_idx]),
            "precedent_id": candidates["incident_id"].take(candidate_idx[top_k_idx]),
            "precedent_outcome": candidates["outcome"].take(candidate_idx[top_k_idx]),
            "difference_m": rms_distances[top_k_idx],
        }
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(start, _PROFILES_AT_ONCE)
            for start in range(0, len(batch), _PROFILES_AT_ONCE)
        )


def _to_profile_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(len(batch), -1)


def _pairwise_rms_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the root mean square difference between each point and each centre."""
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
    return np.sqrt(squared_distances.clip(min=0) / points.shape[1])
