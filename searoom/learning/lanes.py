"""Derive shipping lanes from tracks.

A *dominant flow* is an axis along which significantly more vessels cross a grid cell than expected by
chance; opposite directions share an axis. A lane is a connected component of nearly aligned flows in
neighbouring cells, and a junction is a cell in which flows cross. Anchorages, where vessels arrive
from all directions, have heavy traffic but no dominant flow.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    atan2,
    avg,
    col,
    collect_list,
    collect_set,
    concat_ws,
    cos,
    count,
    count_distinct,
    count_if,
    degrees,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from searoom.encounters.candidates import CANDIDATE_KEY
from searoom.encounters.kinematics import ALIGNED_DEGREES
from searoom.functions.clock import HOUR, time_slot
from searoom.functions.columns import first_match
from searoom.functions.geo import map_cell, signed_angle
from searoom.learning.moves import compute_motion_per_minute
from searoom.operators.components import with_component_totals
from searoom.sources.workspace import materialize
from searoom.traffic.maps import MAP_CELL

LANE_CELL_DEGREES = 0.03
# Maximum change in lane direction between adjacent cells.
MAX_BEND_DEGREES = 8.0

_N_SECTORS = 12
_SECTOR_DEGREES = 180 / _N_SECTORS


def build_lane_network(
    tracks: DataFrame,
    cell_degrees: float = LANE_CELL_DEGREES,
    min_passages: int = 4,
    min_excess: float = 3.0,
    min_cells: int = 6,
) -> DataFrame:
    """Return one row per dominant flow in a lane, with its location, direction and traffic statistics.

    A lane must exceed the baseline by `min_excess` standard deviations in at least `min_cells` cells. Its
    other cells need only half that, so it stays connected through the mixed traffic of a crossing.
    `lane_id` is the lane's smallest node key, and `meets_lanes` lists the other lanes in the cell.
    """
    flows = materialize(
        _find_dominant_flows(
            tracks, cell_degrees, min_passages, min_excess / 2
        ).withColumn("node", _cell_sector_key(0, 0, 0))
    )
    # The node itself and half of its possible neighbours; the other half are covered by symmetry.
    neighbour_keys = [
        _cell_sector_key(*offset)
        for offset in product((-1, 0, 1), repeat=3)
        if offset >= (0, 0, 0)
    ]
    edges = (
        flows.select("node", "axis_degrees", explode(array(*neighbour_keys)))
        .toDF("node_1", "axis_1", "node_2")
        .join(flows.select("node", "axis_degrees").toDF("node_2", "axis_2"), "node_2")
        .filter(_angle_to_axis(col("axis_1"), col("axis_2")) <= MAX_BEND_DEGREES)
    )
    lane_flows = with_component_totals(
        flows,
        edges,
        F.min("node").alias("lane_id"),
        count_distinct(*MAP_CELL).alias("lane_cells"),
        count_if(col("excess") >= min_excess).alias("clear_currents"),
    )
    other_lane_ids = array_remove(
        collect_set("lane_id").over(Window.partitionBy(MAP_CELL)), col("lane_id")
    )
    return lane_flows.filter(col("clear_currents") >= min_cells).select(
        "lane_id",
        "lane_cells",
        *MAP_CELL,
        "latitude",
        "longitude",
        "axis_degrees",
        "n_passages",
        "avg_knots",
        (size(other_lane_ids) > 0).alias("is_junction"),
        sort_array(other_lane_ids).alias("meets_lanes"),
    )


def lane_use(
    courses: DataFrame, network: DataFrame, cell_degrees: float = LANE_CELL_DEGREES
) -> DataFrame:
    """Match both vessels of each `compute_approach_courses` candidate to a lane and classify the encounter.

    `lane_use` is 'same_lane' for passing or overtaking in one lane, 'junction' for vessels in two
    lanes, 'crossing_lane' if only one follows a lane and 'outside_lanes' if neither does. It is
    'unknown' if there is a lane but a course is missing.
    """
    # The list is bounded: a cell has at most six dominant flows.
    cell_lanes = collect_list(struct("lane_id", "axis_degrees"))
    lanes = materialize(network.groupBy(MAP_CELL).agg(cell_lanes.alias("lanes")))
    lane_1 = col("lane_id_1")
    lane_2 = col("lane_id_2")
    lane_use_rules = [
        (isnotnull("lanes") & (isnull("course_1") | isnull("course_2")), "unknown"),
        (lane_1 == lane_2, "same_lane"),
        (lane_1 != lane_2, "junction"),
        (lane_1.isNotNull() | lane_2.isNotNull(), "crossing_lane"),
    ]
    return (
        courses.select(
            "*", *map_cell(cell_degrees, "collision_latitude", "collision_longitude")
        )
        .join(lanes, MAP_CELL, "left")
        .withColumns(
            {f"lane_id_{side}": _match_lane(col(f"course_{side}")) for side in (1, 2)}
        )
        .select(
            *CANDIDATE_KEY,
            lane_1,
            lane_2,
            first_match(lane_use_rules, "outside_lanes").alias("lane_use"),
        )
    )


def _match_lane(course: Column) -> Column:
    """Return the id of the lane in `lanes` best aligned with `course`, or null if none is within tolerance."""

    def score_lane(lane: Column) -> Column:
        return struct(
            _angle_to_axis(lane.axis_degrees, course).alias("angle"),
            lane.lane_id.alias("lane_id"),
        )

    best_match = array_min(transform("lanes", score_lane))
    return when(best_match.angle <= ALIGNED_DEGREES, best_match.lane_id)


def _angle_to_axis(axis: Column, direction: Column) -> Column:
    """Return the angle, 0 to 90 degrees, between a direction and an undirected axis."""
    return F.abs(signed_angle(2 * axis, 2 * direction)) / 2


def _cell_sector_key(lat_offset: int, lon_offset: int, sector_offset: int) -> Column:
    return concat_ws(
        "/",
        col("lat_bin") + lat_offset,
        col("lon_bin") + lon_offset,
        _wrap_sector(col("sector") + sector_offset),
    )


def _wrap_sector(sector: Column) -> Column:
    return pmod(sector, lit(_N_SECTORS))


def _mean_axis(sine: Column, cosine: Column) -> Column:
    """Return the mean axis, 0 to 180 degrees, from the mean sine and cosine of the doubled courses."""
    return pmod(degrees(atan2(sine, cosine)) / 2, lit(180.0))


def _find_dominant_flows(
    tracks: DataFrame, cell_degrees: float, min_passages: int, min_excess: float
) -> DataFrame:
    """Find each cell's direction sectors whose passage count is a local maximum and exceeds the baseline."""
    doubled_course = radians(2 * col("course"))
    passages = (
        compute_motion_per_minute(tracks)
        .dropna(subset="course")
        .withColumns({"sine": sin(doubled_course), "cosine": cos(doubled_course)})
        .groupBy(*map_cell(cell_degrees), "mmsi", time_slot("ts", HOUR))
        .agg(
            *(
                avg(name).alias(name)
                for name in ("latitude", "longitude", "knots", "sine", "cosine")
            )
        )
    )
    # Count each passage in its two nearest sectors, so that a lane on a sector boundary is not split.
    lower_sector = floor(_mean_axis(col("sine"), col("cosine")) / _SECTOR_DEGREES)
    sectors = (
        passages.withColumn(
            "sector",
            explode(array(_wrap_sector(lower_sector), _wrap_sector(lower_sector + 1))),
        )
        .groupBy(*MAP_CELL, "sector")
        .agg(
            F.round(avg("latitude"), 6).alias("latitude"),
            F.round(avg("longitude"), 6).alias("longitude"),
            F.round(_mean_axis(avg("sine"), avg("cosine")), 1).alias("axis_degrees"),
            count("*").alias("n_passages"),
            F.round(avg("knots"), 2).alias("avg_knots"),
        )
    )
    n_passages = col("n_passages")
    counts_by_sector = map_from_entries(
        collect_list(struct("sector", n_passages)).over(Window.partitionBy(MAP_CELL))
    )

    def get_passage_count(sector: Column) -> Column:
        return zeroifnull(try_element_at("by_sector", _wrap_sector(sector)))

    # Use the median sector count as the baseline; the mean would let a busy lane mask one that crosses it.
    median = sort_array(
        transform(sequence(lit(1), lit(_N_SECTORS)), get_passage_count)
    )[_N_SECTORS // 2 - 1]
    excess = (n_passages - median) / sqrt(median + 1)
    is_peak = (n_passages > get_passage_count(col("sector") - 1)) & (
        n_passages >= get_passage_count(col("sector") + 1)
    )
    is_dominant = (n_passages >= min_passages) & (col("excess") >= min_excess) & is_peak
    return (
        sectors.withColumn("by_sector", counts_by_sector)
        .withColumn("excess", excess)
        .filter(is_dominant)
        .drop("by_sector")
    )
