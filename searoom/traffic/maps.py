"""Traffic aggregations on a regular latitude/longitude grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    struct,
)

from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.clock import MINUTE, time_slot
from searoom.functions.geo import map_cell
from searoom.operators.components import with_component_totals
from searoom.sources.workspace import materialize

MAP_CELL = ["lat_bin", "lon_bin"]
FINE_DEGREES = 0.005
COARSE_DEGREES = 0.05


def crowded_cells(
    tracks: DataFrame,
    slot_seconds: int = 30,
    cell_degrees: float = FINE_DEGREES,
    min_vessels: int = 2,
) -> DataFrame:
    """Return the space-time cells with at least `min_vessels` distinct vessels."""
    return (
        tracks.groupBy(
            time_slot("ts", slot_seconds).alias("time_bin"), *map_cell(cell_degrees)
        )
        .agg(
            count("*").alias("n_reports"),
            count_distinct("mmsi").alias("n_vessels"),
            F.max("sog").alias("max_sog"),
        )
        .filter(col("n_vessels") >= min_vessels)
    )


def find_hotspots(
    candidates: DataFrame, tracks: DataFrame, cell_degrees: float = COARSE_DEGREES
) -> DataFrame:
    """Aggregate encounter candidates by grid cell and compute their rate per vessel-minute."""
    encounters = candidates.groupBy(
        map_cell(cell_degrees, "collision_latitude", "collision_longitude")
    ).agg(
        count("*").alias("n_candidates"),
        count_distinct(*VESSEL_PAIR).alias("n_vessel_pairs"),
        F.min("distance_m").alias("min_distance_m"),
    )
    traffic = tracks.groupBy(map_cell(cell_degrees)).agg(
        count_distinct("mmsi", time_slot("ts", MINUTE)).alias("vessel_minutes")
    )
    return (
        encounters.join(traffic, MAP_CELL, "left")
        .withColumn("encounter_rate", col("n_candidates") / col("vessel_minutes"))
        .fillna({"vessel_minutes": 0})
    )


def find_mooring_cells(
    stationary: DataFrame, cell_degrees: float = FINE_DEGREES, min_vessels: int = 2
) -> DataFrame:
    """Return the grid cells in which at least `min_vessels` distinct vessels have been stationary."""
    cells = stationary.groupBy(map_cell(cell_degrees)).agg(
        count_distinct("mmsi").alias("n_vessels")
    )
    return cells.filter(col("n_vessels") >= min_vessels)


def mooring_zones(
    stationary: DataFrame, cell_degrees: float = FINE_DEGREES, min_vessels: int = 2
) -> DataFrame:
    """Label each cell from `find_mooring_cells` with its zone, a connected component of adjacent cells."""
    cells = materialize(
        find_mooring_cells(stationary, cell_degrees, min_vessels).withColumn(
            "node", _cell_name(0, 0)
        )
    )
    # Link each cell to itself and four of its eight neighbours. Edges are undirected, which covers the other four.
    neighbours = [
        _cell_name(lat_offset, lon_offset)
        for lat_offset, lon_offset in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = cells.select(
        col("node").alias("node_1"), explode(array(*neighbours)).alias("node_2")
    ).join(cells.select(col("node").alias("node_2")), "node_2", "semi")
    min_cell = F.min(struct(*MAP_CELL))
    zone_aggs = [
        min_cell.lat_bin.alias("zone_lat_bin"),
        min_cell.lon_bin.alias("zone_lon_bin"),
        count("*").alias("zone_cells"),
    ]
    return with_component_totals(cells, edges, *zone_aggs).drop("node")


def _cell_name(lat_offset: int, lon_offset: int) -> Column:
    return concat_ws("/", col("lat_bin") + lat_offset, col("lon_bin") + lon_offset)
