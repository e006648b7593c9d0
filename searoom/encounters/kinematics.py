"""Encounter kinematics: closest point of approach (CPA), approach angles and collision courses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    degrees,
    explode,
    greatest,
    hypot,
    isnotnull,
    last,
    least,
    max_by,
    min_by,
    radians,
    sequence,
    shiftleft,
    shiftright,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from searoom.encounters.candidates import CANDIDATE_KEY, materialize_candidate_keys
from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.clock import MINUTE, slot_start
from searoom.functions.columns import first_match
from searoom.functions.geo import (
    NAUTICAL_MILE_M,
    bearing,
    haversine_m,
    millimetres,
    signed_angle,
    velocity_m_per_s,
)
from searoom.functions.validity import has_course
from searoom.operators.intervals import TimeInterval
from searoom.operators.pairing import value_for_side, explode_by_vessel
from searoom.operators.projection import with_columns_once
from searoom.operators.proximity import pair_vessels
from searoom.operators.ranking import best_per_group, with_global_row_number
from searoom.operators.skew import broadcast_or_merge
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import FIX, POSITION_KEY
from searoom.tracks.interpolation import (
    MAX_LEG_SECONDS,
    build_legs,
    position_at,
    resample,
)

# Angular tolerance for classifying courses as same-direction (near 0) or head-on (near 180).
ALIGNED_DEGREES = 22.5
# Scale of the local planar projection used to extrapolate courses.
CHART_M_PER_DEGREE = 111_195.0

ALERT_COLUMNS = [*VESSEL_PAIR, "minute_start", "tcpa_seconds", "dcpa_m"]


def closest_approach(
    candidates: DataFrame, tracks: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Compute the minimum simultaneous distance between each candidate's vessels within `window_seconds` of it.

    A candidate's two reports are not simultaneous, so their distance can differ widely from the true separation.
    """
    candidate_keys = materialize_candidate_keys(candidates)
    event_second = unix_seconds("collision_ts")
    candidate_legs = (
        TimeInterval(
            "collision_ts",
            before=window_seconds + MAX_LEG_SECONDS,
            after=window_seconds,
        )
        .join_stored(explode_by_vessel(candidate_keys), build_legs(tracks))
        .filter(col("leg.last_second") >= event_second - window_seconds)
    )
    # A new leg only needs to be compared with the other vessel's latest leg to find every overlap.
    leg_window = (
        Window.partitionBy("row_id")
        .orderBy("ts", "side")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    current_legs = {
        f"leg_{side}": last(
            when(col("side") == side, col("leg")), ignorenulls=True
        ).over(leg_window)
        for side in (1, 2)
    }
    overlap_start = greatest(
        "leg_1.first_second", "leg_2.first_second", event_second - window_seconds
    )
    overlap_end = least(
        "leg_1.last_second", "leg_2.last_second", event_second + window_seconds
    )
    second = col("second")
    distance_m = haversine_m(
        *position_at(col("leg_1"), second), *position_at(col("leg_2"), second)
    )
    # Pack (distance, time) into one numeric key to avoid a sort-based aggregation.
    distance_time_key = col("apart_mm") * (2 * window_seconds + 1) + (
        second - event_second
    )
    closest_approaches = (
        candidate_legs.withColumns(current_legs)
        .filter(
            isnotnull("leg_1") & isnotnull("leg_2") & (overlap_start <= overlap_end)
        )
        .withColumn("second", explode(sequence(overlap_start, overlap_end)))
        .withColumn("apart_mm", millimetres(distance_m))
        .groupBy("row_id")
        .agg(
            count("*").alias("n_seconds"),
            timestamp_seconds(min_by(second, distance_time_key)).alias("closest_ts"),
            (F.min("apart_mm") / 1000).alias("closest_distance_m"),
        )
    )
    return (
        candidate_keys.join(closest_approaches, "row_id", "left")
        .drop("row_id", "collision_ts")
        .fillna({"n_seconds": 0})
    )


def compute_approach_courses(
    candidates: DataFrame,
    tracks: DataFrame,
    lookback_seconds: int = 300,
    min_displacement_m: float = 50.0,
) -> DataFrame:
    """Return each candidate's key, time and position with the preceding courses made good, `course_1` and `course_2`.

    A course is null if the vessel moved less than `min_displacement_m` during the lookback window.
    """
    candidate_keys = materialize_candidate_keys(
        candidates, "collision_latitude", "collision_longitude"
    )
    endpoints = [
        agg_fn(axis, "ts")
        for agg_fn in (min_by, max_by)
        for axis in ("latitude", "longitude")
    ]
    courses = (
        TimeInterval("collision_ts", before=lookback_seconds, after=0)
        .join_stored(explode_by_vessel(candidate_keys), tracks)
        .groupBy("row_id", "side")
        .agg(
            when(
                haversine_m(*endpoints) >= min_displacement_m, bearing(*endpoints)
            ).alias("course")
        )
        .groupBy("row_id")
        .agg(
            value_for_side(1, "course").alias("course_1"),
            value_for_side(2, "course").alias("course_2"),
        )
    )
    return candidate_keys.join(courses, "row_id", "left").drop("row_id")


def compute_approach_geometry(candidates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute the angle between each candidate's approach courses and classify the encounter by it."""
    angle = col("course_angle")
    situation_cases = [
        (angle.isNull(), "unknown"),
        (angle <= ALIGNED_DEGREES, "same_direction"),
        (angle >= 180 - ALIGNED_DEGREES, "head_on"),
    ]
    return (
        compute_approach_courses(candidates, tracks)
        .withColumn(
            "course_angle", F.round(F.abs(signed_angle("course_1", "course_2")), 3)
        )
        .select(
            *CANDIDATE_KEY,
            angle,
            first_match(situation_cases, "crossing").alias("situation"),
        )
    )


def detect_collision_courses(
    reports: DataFrame,
    range_m: float = NAUTICAL_MILE_M,
    max_dcpa_m: float = 100.0,
    max_tcpa_seconds: float = 600.0,
) -> DataFrame:
    """Find, per minute, the vessel pairs within `range_m` whose speeds and courses predict a close pass.

    `tcpa_seconds` is the time from the later report (`seen_ts`) to the closest point of approach, and
    `dcpa_m` is the distance at that point, assuming constant velocities. In addition to `ALERT_COLUMNS`,
    each row has both speeds and courses and the `bearing` of vessel 2 from vessel 1.
    """
    course_reports = reports.filter(has_course()).select(
        "mmsi",
        slot_start("ts", MINUTE).alias("ts"),
        unix_seconds("ts").alias("second"),
        "latitude",
        "longitude",
        "sog",
        "cog",
    )
    latest = best_per_group(
        course_reports,
        ["ts", "mmsi"],
        [-col("second"), "latitude", "longitude", "sog", "cog"],
    )
    east, north = velocity_m_per_s("sog", "cog")
    states = latest.select(
        *POSITION_KEY, "second", "sog", "cog", east.alias("east"), north.alias("north")
    )

    x, y, vx, vy = map(col, ("x", "y", "vx", "vy"))
    raw_tcpa = try_divide(-(x * vx + y * vy), vx * vx + vy * vy)
    motion_df = with_columns_once(
        pair_vessels(states, range_m, 0, source=course_reports), _relative_motion()
    )
    cpa_df = with_columns_once(
        motion_df,
        {"tcpa": raw_tcpa, "dcpa": hypot(x + vx * raw_tcpa, y + vy * raw_tcpa)},
    )
    tcpa = F.round("tcpa", 3)
    dcpa = F.round("dcpa", 3)
    return (
        cpa_df.filter(col("dcpa") < max_dcpa_m + 1)
        .filter((dcpa <= max_dcpa_m) & (tcpa > 0) & (tcpa <= max_tcpa_seconds))
        .select(
            *VESSEL_PAIR,
            col("ts_1").alias("minute_start"),
            tcpa.alias("tcpa_seconds"),
            dcpa.alias("dcpa_m"),
            timestamp_seconds(greatest("second_1", "second_2")).alias("seen_ts"),
            degrees(atan2(x, y)).alias("bearing"),
            *(f"{name}_{side}" for side in (1, 2) for name in ("sog", "cog")),
        )
    )


def _relative_motion() -> dict[str, Column]:
    """Return vessel 2's position (`x`, `y`) and velocity (`vx`, `vy`) relative to vessel 1 at the later report."""
    age_1, age_2 = (
        greatest("second_1", "second_2") - col(f"second_{side}") for side in (1, 2)
    )
    cos_mean_lat = cos(radians((col("latitude_1") + col("latitude_2")) / 2))
    x = signed_angle("longitude_1", "longitude_2") * CHART_M_PER_DEGREE * cos_mean_lat
    y = (col("latitude_2") - col("latitude_1")) * CHART_M_PER_DEGREE
    return {
        "x": x + col("east_2") * age_2 - col("east_1") * age_1,
        "y": y + col("north_2") * age_2 - col("north_1") * age_1,
        "vx": col("east_2") - col("east_1"),
        "vy": col("north_2") - col("north_1"),
    }


def find_nearest_neighbours(
    tracks: DataFrame, range_m: float = NAUTICAL_MILE_M
) -> DataFrame:
    """Return each vessel's neighbour count and nearest neighbour within `range_m` at each whole minute.

    The pair count is quadratic in traffic, so pairs are never sorted. Instead, vessels are numbered in MMSI
    order, and distance and vessel number are packed into one integer whose minimum is found in a single pass.
    """
    positions = materialize(resample(tracks).select(POSITION_KEY))
    mmsi_lookup = broadcast_or_merge(
        with_global_row_number(positions.select("mmsi").distinct(), ["mmsi"], "number")
    )
    indexed_df = positions.join(mmsi_lookup, "mmsi").select(
        col("number").alias("mmsi"), *FIX
    )
    pairs = pair_vessels(indexed_df, range_m, 0, source=positions).withColumn(
        "apart_mm", millimetres("distance_m")
    )
    min_packed_key = F.min(shiftleft("apart_mm", 32) + col("partner"))
    return (
        explode_by_vessel(pairs)
        .groupBy(col("ts_1").alias("ts"), col("mmsi").alias("number"))
        .agg(
            count("*").alias("n_neighbours"),
            (min_packed_key % 2**32).alias("nearest_number"),
            (shiftright(min_packed_key, 32) / 1000).alias("distance_m"),
        )
        .join(mmsi_lookup, "number")
        .join(mmsi_lookup.toDF("nearest_number", "nearest_mmsi"), "nearest_number")
        .select("mmsi", "ts", "n_neighbours", "nearest_mmsi", "distance_m")
    )
