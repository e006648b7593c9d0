"""Train a collision classifier on labelled incidents, using features from both vessels' reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    last,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from searoom.functions.clock import midnight
from searoom.functions.columns import is_false_or_null, first_match
from searoom.functions.geo import haversine_m, signed_angle
from searoom.functions.validity import has_speed
from searoom.incidents.inquiry import COLLISION, OUTCOMES
from searoom.incidents.trajectories import TRACK_KEY, get_track_keys
from searoom.learning.classifier import TEST, TRAIN, UNLABELLED, Classifier
from searoom.operators.intervals import TimeInterval
from searoom.operators.pairing import explode_by_vessel
from searoom.operators.skew import estimate_task_count
from searoom.settings import DEFAULTS, Settings
from searoom.sources.workspace import materialize, materialize_with_ids

PROBABILITY_COLUMN = "collision_probability"
FEATURE_SPAN = TimeInterval("event_ts", before=1200, after=1200)
# Reported event times are often a minute off, so the "before" and "after" windows exclude this margin.
TIME_TOLERANCE_SECONDS = 120


def collision_probability(
    incidents: DataFrame, feed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the `data_split` and predicted collision probability of each timestamped incident."""
    model, dataset = fit_on_incidents(incidents, feed, settings)
    return model.with_probability(dataset, PROBABILITY_COLUMN).select(
        "incident_id", "data_split", PROBABILITY_COLUMN
    )


def predict_collision_probability(
    model: Classifier,
    episodes: DataFrame,
    feed: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add a collision probability to each episode, scoring it as an incident at its time of closest approach."""
    pseudo_incidents = materialize_with_ids(episodes).withColumnRenamed(
        "row_id", "incident_id"
    )
    vessels = explode_by_vessel(pseudo_incidents).select(
        *TRACK_KEY, col("closest_ts").alias("event_ts")
    )
    dataset = pseudo_incidents.join(
        build_event_features(vessels, feed, settings), "incident_id", "left"
    )
    return model.with_probability(dataset, PROBABILITY_COLUMN).select(
        *episodes.columns, PROBABILITY_COLUMN
    )


def fit_on_incidents(
    incidents: DataFrame, feed: DataFrame, settings: Settings = DEFAULTS
) -> tuple[Classifier, DataFrame]:
    """Train on labelled incidents before the first test day. Also return the features of all timestamped incidents."""
    split_rules = [
        (is_false_or_null(col("outcome").isin(*OUTCOMES)), UNLABELLED),
        (col("event_ts") < midnight(settings.first_test_day), TRAIN),
    ]
    split = first_match(split_rules, TEST)
    label = when(split == TRAIN, col("outcome") == COLLISION).alias("is_collision")
    labelled = incidents.dropna(subset="event_ts").select(
        "incident_id", split.alias("data_split"), label
    )
    features = build_event_features(get_track_keys(incidents), feed, settings)
    dataset = materialize(labelled.join(features, "incident_id", "left"))
    return (
        Classifier.fit(
            dataset, "incident_id", features.drop("incident_id").columns, "is_collision"
        ),
        dataset,
    )


def build_event_features(
    vessels: DataFrame, feed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build proximity and behaviour features per incident from `get_track_keys` rows, independent of vessel order."""
    positions = materialize(
        FEATURE_SPAN.join_seconds(
            vessels,
            feed.filter(has_speed(settings.speeds)),
            avg("sog").alias("sog"),
            F.min(struct("latitude", "longitude")).alias("position"),
        ).select(
            *TRACK_KEY, col("seconds_from_event").alias("second"), "sog", "position.*"
        )
    )
    return _compute_behaviour_features(positions).join(
        _compute_proximity_features(positions), "incident_id"
    )


def _compute_behaviour_features(positions: DataFrame) -> DataFrame:
    """Compute the min and max across both vessels of pre- and post-event speed, last report time and track extent."""
    offset_seconds = col("second")
    sog_before = avg(
        when(offset_seconds.between(-600, -TIME_TOLERANCE_SECONDS), col("sog"))
    )
    sog_after = avg(
        when(offset_seconds.between(TIME_TOLERANCE_SECONDS, 600), col("sog"))
    )
    metrics = {
        "sog_before": sog_before,
        "sog_after": zeroifnull(sog_after),
        "sog_drop": sog_before - zeroifnull(sog_after),
        "sog_ratio": try_divide(zeroifnull(sog_after), sog_before),
        "last_heard": F.max(offset_seconds),
        "extent_m": haversine_m(
            F.min("latitude"), F.min("longitude"), F.max("latitude"), F.max("longitude")
        ),
    }
    per_vessel = positions.groupBy(TRACK_KEY).agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    return per_vessel.groupBy("incident_id").agg(
        *(F.min(name).alias(f"lower_{name}") for name in metrics),
        *(F.max(name).alias(f"higher_{name}") for name in metrics),
    )


def _compute_proximity_features(positions: DataFrame) -> DataFrame:
    """Aggregate, per incident, the distance from each report to the other vessel's interpolated position."""
    incident_window = Window.partitionBy("incident_id")
    is_first = col("is_first")
    position = struct("second", "latitude", "longitude")

    def get_other_vessel_position(order: Column) -> Column:
        position_1, position_2 = (
            last(when(is_vessel, position), True).over(incident_window.orderBy(order))
            for is_vessel in (is_first, ~is_first)
        )
        return when(is_first, position_2).otherwise(position_1)

    earlier, later = col("earlier"), col("later")
    fraction = zeroifnull(
        try_divide(col("second") - earlier.second, later.second - earlier.second)
    )
    distance_m = haversine_m(
        "latitude",
        "longitude",
        earlier.latitude + (later.latitude - earlier.latitude) * fraction,
        earlier.longitude + signed_angle(earlier.longitude, later.longitude) * fraction,
    )
    is_near_event = F.abs("second") <= 2 * TIME_TOLERANCE_SECONDS
    # Ordered only so that it shares a sort with the next window.
    unbounded_window = incident_window.orderBy("second").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        positions.repartition(
            estimate_task_count(positions.sparkSession, positions.count()),
            "incident_id",
        )
        .withColumn("is_first", col("mmsi") == F.min("mmsi").over(unbounded_window))
        .withColumns(
            {
                "earlier": get_other_vessel_position(asc("second")),
                "later": get_other_vessel_position(desc("second")),
            }
        )
        .withColumns(
            {
                "apart": distance_m,
                "from_last": haversine_m(
                    "latitude", "longitude", earlier.latitude, earlier.longitude
                ),
            }
        )
        .groupBy("incident_id")
        .agg(
            F.min(when(is_near_event, col("apart"))).alias("closest_m"),
            F.min(when(is_near_event, col("from_last"))).alias(
                "closest_to_last_report_m"
            ),
            avg(when(col("second") < -TIME_TOLERANCE_SECONDS, log1p("apart"))).alias(
                "log_apart_before"
            ),
            avg(when(col("second") > TIME_TOLERANCE_SECONDS, log1p("apart"))).alias(
                "log_apart_after"
            ),
        )
    )
