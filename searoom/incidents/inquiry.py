"""Investigation queries for reported incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from searoom.functions.columns import all_of, is_false_or_null, first_match
from searoom.functions.geo import NAUTICAL_MILE_M, haversine_m
from searoom.functions.validity import has_position
from searoom.incidents.trajectories import TRACK_KEY, get_involved_vessels
from searoom.operators.intervals import TimeInterval
from searoom.operators.proximity import join_nearby
from searoom.operators.timeline import look_up_as_of
from searoom.tracks.cleaning import POSITION_KEY, transform_hot_vessel_days

COLLISION = "collision"
# Possible outcomes of an incident investigation.
OUTCOMES = (COLLISION, "near_miss", "routine")


def is_complete_filing() -> Column:
    """Check that a filing has a timestamp and two distinct vessels."""
    return col("event_ts").isNotNull() & (col("mmsi_1") != col("mmsi_2"))


def ordered_ids() -> list[Column]:
    """Return `mmsi_1` and `mmsi_2` in ascending order, matching the key order of close pairs."""
    return [
        least("mmsi_1", "mmsi_2").alias("mmsi_1"),
        greatest("mmsi_1", "mmsi_2").alias("mmsi_2"),
    ]


def get_last_known_positions(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each involved vessel's last position before the incident and the timestamp of its next report."""
    incident_position = when(has_position(), struct("latitude", "longitude"))
    vessels = get_involved_vessels(incidents).select(
        *TRACK_KEY, col("event_ts").alias("ts"), incident_position.alias("scene")
    )
    return vessels.join(
        look_up_as_of(vessels, reports.select(POSITION_KEY)), ["mmsi", "ts"]
    ).select(
        *TRACK_KEY,
        *(
            col(f"earlier.{name}").alias(f"last_{name}")
            for name in ("ts", "latitude", "longitude")
        ),
        col("later.ts").alias("next_ts"),
        haversine_m(
            "earlier.latitude", "earlier.longitude", "scene.latitude", "scene.longitude"
        ).alias("distance_to_scene_m"),
    )


def find_witness_vessels(
    incidents: DataFrame,
    reports: DataFrame,
    radius_m: float = NAUTICAL_MILE_M,
    max_seconds: int = 600,
) -> DataFrame:
    """Find uninvolved vessels within `radius_m` and `max_seconds` of each incident."""
    incident_positions = incidents.filter(
        col("event_ts").isNotNull() & has_position()
    ).select(
        "incident_id",
        col("event_ts").alias("ts"),
        "latitude",
        "longitude",
        struct("mmsi_1", "mmsi_2").alias("named"),
    )
    positions = transform_hot_vessel_days(
        reports.select(POSITION_KEY), lambda hot_reports: hot_reports.distinct()
    )
    is_uninvolved = all_of(
        is_false_or_null(col("mmsi_1") == col(f"named_2.mmsi_{side}"))
        for side in (1, 2)
    )
    return (
        join_nearby(positions, incident_positions, radius_m, max_seconds, is_uninvolved)
        .groupBy(col("incident_id_2").alias("incident_id"), col("mmsi_1").alias("mmsi"))
        .agg(
            count_distinct("ts_1", "latitude_1", "longitude_1").alias("n_positions"),
            F.min("ts_1").alias("first_ts"),
            F.max("ts_1").alias("last_ts"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def match_candidates(
    incidents: DataFrame, candidates: DataFrame, max_seconds: int = 300
) -> DataFrame:
    """Match incidents to detected candidates and label each 'scored', 'rejected', 'missed' or 'incomplete'.

    `candidates` must include those that failed validation, with a null `score`.
    """
    complete_filings = incidents.filter(is_complete_filing()).select(
        "incident_id", "event_ts", *ordered_ids()
    )
    match_stats = (
        TimeInterval("event_ts", max_seconds, max_seconds, keys=("mmsi_1", "mmsi_2"))
        .join(
            complete_filings,
            candidates.select(
                "mmsi_1", "mmsi_2", col("collision_ts").alias("ts"), "score"
            ),
        )
        .groupBy("incident_id")
        .agg(count("*").alias("n_candidates"), F.min("score").alias("best_score"))
    )
    status_rules = [
        (is_false_or_null(is_complete_filing()), "incomplete"),
        (isnotnull("best_score"), "scored"),
        (isnotnull("n_candidates"), "rejected"),
    ]
    return incidents.join(match_stats, "incident_id", "left").select(
        "incident_id",
        "outcome",
        first_match(status_rules, "missed").alias("match_status"),
        zeroifnull("n_candidates").alias("n_candidates"),
        "best_score",
    )


def compute_alert_metrics(
    matches: DataFrame, thresholds: Sequence[float] = range(-50, 151, 10)
) -> DataFrame:
    """Compute precision and recall of alerting on scores below each threshold, for events with a known outcome.

    `matches` must have `outcome` and `best_score`. An unscored collision is a false negative at every threshold.
    """
    is_collision = col("outcome") == COLLISION

    def count_at_threshold(threshold: float) -> Column:
        is_alerted = col("best_score") < threshold
        return struct(
            lit(float(threshold)).alias("score_below"),
            count_if(is_alerted).alias("n_alerted"),
            count_if(is_alerted & is_collision).alias("n_collisions_alerted"),
            count_if(is_collision).alias("n_collisions"),
        )

    metrics = {
        "alert_precision": try_divide("n_collisions_alerted", "n_alerted"),
        "alert_recall": try_divide("n_collisions_alerted", "n_collisions"),
    }
    threshold_counts = matches.filter(col("outcome").isin(*OUTCOMES)).agg(
        array(*map(count_at_threshold, thresholds)).alias("counts")
    )
    return threshold_counts.select(inline("counts")).withColumns(metrics)
