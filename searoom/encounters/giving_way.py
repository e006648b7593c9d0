"""Assign give-way roles to vessels on a collision course and classify their avoiding actions.

Roles follow the COLREG steering rules for power-driven vessels in sight of each other. Reports do not capture sails,
fishing gear, narrow channels or fog, which change those roles, so the result is indicative rather than conclusive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    greatest,
    isnull,
    struct,
    when,
)

from searoom.encounters.kinematics import detect_collision_courses
from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.columns import ColumnOrName, first_match
from searoom.functions.geo import signed_angle
from searoom.functions.validity import has_course, has_speed, is_moving
from searoom.operators.intervals import TimeInterval
from searoom.operators.pairing import explode_by_vessel
from searoom.operators.timeline import session_slots
from searoom.settings import DEFAULTS, SpeedRange
from searoom.sources.workspace import materialize_with_ids

# A vessel is overtaking if it approaches from beyond this relative bearing (22.5 degrees abaft the other's beam).
ASTERN_DEGREES = 112.5
# An encounter is head-on if each vessel has the other within this angle of its bow.
AHEAD_DEGREES = 6.0


@dataclass(frozen=True)
class ManoeuvreThresholds:
    """Minimum course change or fractional speed loss that would be readily apparent to another vessel."""

    min_turn_degrees: float = 20.0
    min_speed_loss: float = 0.25


def avoiding_actions(
    reports: DataFrame,
    thresholds: ManoeuvreThresholds = ManoeuvreThresholds(),
    horizon_seconds: int = 600,
    max_gap_seconds: int = 300,
    speeds: SpeedRange = DEFAULTS.speeds,
) -> DataFrame:
    """Return two rows per collision-course session, with each vessel's initial `duty` and its `action`.

    The action is derived from all reports with a speed between the session start and the predicted closest
    approach, including those from stopped vessels. It is 'turned_starboard', 'turned_port', 'slowed',
    'held_on', 'kept_speed' if no course was reported, or 'unheard' if there are no such reports.
    """
    alerts = detect_collision_courses(
        reports.filter(is_moving(speeds)), max_tcpa_seconds=horizon_seconds
    )
    vessels = materialize_with_ids(
        _assign_give_way_roles(_sessionize_alerts(alerts, max_gap_seconds))
    )
    lookahead = TimeInterval("start_ts", before=-1, after=horizon_seconds)
    pruned_reports = lookahead.prune(vessels, reports.filter(has_speed(speeds)))
    grouped_reports = pruned_reports.groupBy(
        "ts", "mmsi", when(has_course(), col("cog")).alias("cog")
    )
    course_change = _rounded_signed_angle("start_cog", "cog")
    manoeuvre_stats = (
        lookahead.join(vessels, grouped_reports.agg(F.min("sog").alias("sog")))
        .filter(col("seconds_from_event") <= col("tcpa_seconds"))
        .groupBy("row_id")
        .agg(
            F.max((F.abs(course_change) + course_change) / 2).alias("starboard_turn"),
            F.max((F.abs(course_change) - course_change) / 2).alias("port_turn"),
            F.min("sog").alias("min_sog"),
        )
    )
    starboard_turn = col("starboard_turn")
    port_turn = col("port_turn")
    action_rules = [
        (isnull("min_sog"), "unheard"),
        (
            (starboard_turn >= thresholds.min_turn_degrees)
            & (starboard_turn >= port_turn),
            "turned_starboard",
        ),
        (port_turn >= thresholds.min_turn_degrees, "turned_port"),
        (
            col("min_sog") <= col("start_sog") * (1 - thresholds.min_speed_loss),
            "slowed",
        ),
        (starboard_turn.isNull(), "kept_speed"),
    ]
    vessels_with_stats = vessels.join(manoeuvre_stats, "row_id", "left").drop("row_id")
    return vessels_with_stats.withColumn("action", first_match(action_rules, "held_on"))


def _sessionize_alerts(alerts: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Sessionize alerts by vessel pair and return each session's first alert and its count, `n_alerts`."""
    alert = struct(
        "minute_start",
        *(name for name in alerts.columns if name not in ("minute_start", *VESSEL_PAIR))
    )
    aggregations = [F.min(alert).alias("opening"), count("*").alias("n_alerts")]
    return (
        session_slots(
            alerts, VESSEL_PAIR, "minute_start", max_gap_seconds, *aggregations
        )
        .groupBy(*VESSEL_PAIR, "session_start")
        .agg(F.min("opening").alias("opening"), F.sum("n_alerts").alias("n_alerts"))
        .select(*VESSEL_PAIR, "n_alerts", "opening.*")
    )


def _assign_give_way_roles(sessions: DataFrame) -> DataFrame:
    """Return the `situation` and `duty` for each vessel in each session. `partner_bearing` is positive to starboard."""

    def select_by_side(value_1: ColumnOrName, value_2: ColumnOrName) -> Column:
        return element_at(array(value_1, value_2), col("side"))

    bearings = _rounded_signed_angle("cog_1", "bearing"), _rounded_signed_angle(
        "cog_2", col("bearing") + 180
    )
    partner_bearing = col("partner_bearing")
    own_bearing = col("own_bearing")
    rules = [
        (F.abs(own_bearing) > ASTERN_DEGREES, "overtaking", "give_way"),
        (F.abs(partner_bearing) > ASTERN_DEGREES, "overtaking", "stand_on"),
        (
            greatest(F.abs(partner_bearing), F.abs(own_bearing)) <= AHEAD_DEGREES,
            "head_on",
            "give_way",
        ),
        ((partner_bearing > 0) & (own_bearing <= 0), "crossing", "give_way"),
        ((partner_bearing <= 0) & (own_bearing > 0), "crossing", "stand_on"),
    ]
    return (
        explode_by_vessel(sessions)
        .withColumns(
            {
                "partner_bearing": select_by_side(*bearings),
                "own_bearing": select_by_side(*reversed(bearings)),
            }
        )
        .select(
            "mmsi",
            "partner",
            col("seen_ts").alias("start_ts"),
            "n_alerts",
            "tcpa_seconds",
            "dcpa_m",
            select_by_side("sog_1", "sog_2").alias("start_sog"),
            select_by_side("cog_1", "cog_2").alias("start_cog"),
            "partner_bearing",
            first_match(
                ((condition, situation) for condition, situation, _ in rules), "passing"
            ).alias("situation"),
            first_match(
                ((condition, duty) for condition, _, duty in rules), "none"
            ).alias("duty"),
        )
    )


def _rounded_signed_angle(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed angle, rounded so that floating-point error cannot affect threshold comparisons."""
    return F.round(signed_angle(start, end), 3)
