"""Identify pilot, rescue, patrol and tug boats from motion and encounter features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    right,
    stddev_pop,
    when,
)

from searoom.encounters.candidates import episodes
from searoom.encounters.company import summarize_episodes_by_vessel
from searoom.encounters.pairs import TrafficDataset
from searoom.functions.clock import MINUTE, time_slot
from searoom.functions.columns import first_match
from searoom.learning.classifier import TEST, TRAIN, UNLABELLED, Classifier
from searoom.settings import DEFAULTS, Settings
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import with_steps
from searoom.vessels.register import entries, is_service_craft

# Vessels whose MMSI ends in one of these digits are held out as the test set.
TEST_DIGITS = ("7", "8", "9")
# A reporting gap longer than this ends a trip.
TRIP_GAP_SECONDS = 600


def service_probability(
    reports: DataFrame, statics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the service craft label and predicted probability for each vessel with moving reports.

    The declared ship type is used only as the label; names, ids and static attributes are never features.
    """
    labels = entries(statics).select("mmsi", is_service_craft().alias("is_service"))
    split_rules = [
        (isnull("is_service"), UNLABELLED),
        (right("mmsi", lit(1)).isin(*TEST_DIGITS), TEST),
    ]
    features = build_vessel_features(reports, settings)
    vessels = materialize(
        features.join(labels, "mmsi", "left").withColumn(
            "data_split", first_match(split_rules, TRAIN)
        )
    )
    model = Classifier.fit(vessels, "mmsi", features.drop("mmsi").columns, "is_service")
    scored = model.with_probability(vessels, "service_probability")
    return scored.select("mmsi", "data_split", "is_service", "service_probability")


def build_vessel_features(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build speed, range, reporting frequency and encounter features per vessel, across all days."""
    traffic = TrafficDataset(reports, settings, store_tracks=True)
    is_same_trip = col("time_gap_seconds") <= TRIP_GAP_SECONDS
    n_trips = count("*") - count_if(is_same_trip)
    active_minutes = count("*") - count_if(
        time_slot("ts", MINUTE) == time_slot("prev_ts", MINUTE)
    )
    motion_features = (
        with_steps(traffic.tracks)
        .groupBy("mmsi")
        .agg(
            avg("sog").alias("avg_sog"),
            F.min("sog").alias("min_sog"),
            F.max("sog").alias("max_sog"),
            stddev_pop("sog").alias("sog_spread"),
            stddev_pop("latitude").alias("latitude_spread"),
            avg(when(is_same_trip, col("time_gap_seconds"))).alias("report_interval"),
            (F.sum(when(is_same_trip, col("segment_distance_m"))) / n_trips).alias(
                "metres_per_trip"
            ),
            (active_minutes / n_trips).alias("minutes_per_trip"),
            active_minutes.alias("minutes"),
            n_trips.alias("n_trips"),
        )
    )
    encounter_features = summarize_episodes_by_vessel(
        episodes(traffic.close_pairs(all_days=True))
    ).drop("top_partner")
    rates = {
        "episodes_per_trip": col("n_episodes") / col("n_trips"),
        "close_seconds_per_minute": col("close_seconds") / col("minutes"),
        "seconds_per_episode": col("close_seconds") / col("n_episodes"),
        "episodes_per_partner": col("n_episodes") / col("n_partners"),
    }
    return motion_features.join(encounter_features, "mmsi", "left").withColumns(rates)
