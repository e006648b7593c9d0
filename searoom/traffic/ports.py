"""Vessel activity between ports: voyages and ship-to-ship meetings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count_if,
    greatest,
    lag,
    least,
    lit,
    min_by,
    struct,
)

from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.clock import seconds_between
from searoom.operators.proximity import join_areas, pair_vessels
from searoom.operators.timeline import session_slots
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import POSITION_KEY
from searoom.traffic.areas import visits

# The kinds of watch area in which vessels are expected to be stationary.
PORT_KINDS = ("harbour", "anchorage")


def filter_ports(areas: DataFrame) -> DataFrame:
    """Return the watch areas that are ports."""
    return areas.filter(col("area_kind").isin(*PORT_KINDS))


def find_voyages(
    reports: DataFrame, ports: DataFrame, min_positions: int = 4
) -> DataFrame:
    """Return the voyages between each vessel's consecutive port calls at different ports.

    A visit requires `min_positions` consecutive positions, which filters out GPS jumps into a port. Visits that
    overlap in time, e.g. in nested ports, are merged into one call and attributed to the area with the most
    positions, with ties broken by the smallest id. Two calls that share an area count as the same port.
    """
    visit_window = Window.partitionBy("mmsi").orderBy("first_ts", "area_id")
    prev_max_last_ts = F.max("last_ts").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    port_calls = (
        visits(reports, ports)
        .filter(col("n_positions") >= min_positions)
        .withColumn("opens_call", col("first_ts") > prev_max_last_ts)
        .withColumn("call", count_if("opens_call").over(visit_window))
        .groupBy("mmsi", "call")
        .agg(
            F.min("first_ts").alias("arrival_ts"),
            F.max("last_ts").alias("last_ts"),
            min_by("area_id", struct(-col("n_positions"), "area_id")).alias("area_id"),
            collect_set("area_id").alias("areas"),
        )
    )
    prev_call = lag(struct("area_id", "last_ts", "areas")).over(
        Window.partitionBy("mmsi").orderBy("call")
    )
    return (
        port_calls.withColumn("before", prev_call)
        .filter(~arrays_overlap("before.areas", "areas"))
        .select(
            "mmsi",
            col("before.area_id").alias("from_area_id"),
            col("before.last_ts").alias("departure_ts"),
            col("area_id").alias("to_area_id"),
            "arrival_ts",
            seconds_between("before.last_ts", "arrival_ts").alias("duration_seconds"),
        )
    )


def find_meetings_outside_ports(
    reports: DataFrame,
    ports: DataFrame,
    speed_threshold_knots: float = 2.0,
    radius_m: float = 500.0,
    tolerance_seconds: int = 180,
    min_duration_seconds: int = 600,
    max_gap_seconds: int = 600,
) -> DataFrame:
    """Find nearly stationary vessel pairs that stay close together outside ports for at least `min_duration_seconds`.

    This happens after collisions and during rescues and cargo transfers. Detection misses most of these
    because it excludes stopped vessels. Such vessels report only every three minutes, so positions up to
    `tolerance_seconds` apart are paired. A meeting spans the period in which both vessels have paired reports.
    Positions in ports are filtered out before pairing because they would dominate the cost of the join.
    """
    slow_reports = reports.filter(
        (col("sog") >= 0) & (col("sog") < speed_threshold_knots)
    )
    positions = materialize(slow_reports.select(POSITION_KEY).distinct())
    at_sea = materialize(
        positions.join(join_areas(positions, ports), POSITION_KEY, "anti")
    )
    agg_specs = {
        "first_1": (F.min, col("ts_1")),
        "first_2": (F.min, col("ts_2")),
        "last_1": (F.max, col("ts_1")),
        "last_2": (F.max, col("ts_2")),
        "n_pairs": (F.sum, lit(1)),
        "min_distance_m": (F.min, col("distance_m")),
        "south_latitude": (F.min, least("latitude_1", "latitude_2")),
        "west_longitude": (F.min, least("longitude_1", "longitude_2")),
    }
    slot_aggs = (
        agg_func(column).alias(name) for name, (agg_func, column) in agg_specs.items()
    )
    slots = session_slots(
        pair_vessels(at_sea, radius_m, tolerance_seconds),
        VESSEL_PAIR,
        "ts_1",
        max_gap_seconds,
        *slot_aggs
    )
    session_aggs = (
        agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()
    )
    first_ts = greatest("first_1", "first_2")
    last_ts = least("last_1", "last_2")
    time_columns = {
        "first_ts": first_ts,
        "last_ts": last_ts,
        "duration_seconds": seconds_between(first_ts, last_ts),
    }
    return (
        slots.groupBy(*VESSEL_PAIR, "session_start")
        .agg(*session_aggs)
        .withColumns(time_columns)
        .filter(col("duration_seconds") >= min_duration_seconds)
        .select(
            *VESSEL_PAIR,
            *time_columns,
            "n_pairs",
            "min_distance_m",
            "south_latitude",
            "west_longitude"
        )
    )
