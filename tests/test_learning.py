"""Tests for the models using held-out data and synthetic scenarios with known results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from searoom.encounters.candidates import CANDIDATE_KEY
from searoom.functions.clock import add_seconds
from searoom.functions.geo import map_cell
from searoom.incidents.trajectories import get_involved_vessels
from searoom.learning import (
    anomalies,
    classifier,
    collisions,
    forecast,
    lanes,
    queries,
    service_craft,
)
from searoom.learning.moves import compute_motion_per_minute
from searoom.sources.inputs import read_input
from searoom.study import Study
from searoom.tracks.scan import metres_between
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    collect_records,
    table,
    make_straight_track,
)
from tests.comparing import assert_same_rows, connect, run_reference_query, to_pandas


def area_under_roc(is_positive, probability):
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (
        probability.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)


def test_collision_model_predicts_held_out_incidents_without_label_leakage(
    spark, sample_dir
):
    incidents_df, positions_df = (
        read_input(spark, sample_dir(0.1), name)
        for name in ("incidents", "ais_positions")
    )
    predictions = to_pandas(queries.learn_collision_probability(spark, sample_dir(0.1)))
    assert (
        len(predictions) == incidents_df.dropna(subset="event_ts").count()
        and predictions.collision_probability.between(0, 1).all()
    )
    held_out = predictions[predictions.data_split == "test"].merge(
        to_pandas(incidents_df.select("incident_id", "outcome"))
    )
    assert (
        area_under_roc(held_out.outcome == "collision", held_out.collision_probability)
        >= 0.85
    )

    is_held_out = col("incident_id").isin(held_out.incident_id.tolist())
    relabelled_outcome = when(is_held_out, "collision").otherwise(col("outcome"))
    assert to_pandas(
        collisions.collision_probability(
            incidents_df.withColumn("outcome", relabelled_outcome), positions_df
        )
    ).equals(predictions)


@pytest.mark.parametrize(("split", "expected"), [("train", 0.25), ("test", 0.5)])
def test_training_without_both_classes_gives_constant_probability(
    spark, split, expected
):
    df = spark.createDataFrame(
        [(1, split, 1.0, False), (2, split, None, False)],
        ["id", "data_split", "x", "label"],
    )
    model = classifier.Classifier.fit(df, "id", ["x"], "label")
    assert collect_records(model.with_probability(df, "p"), "p") == [(expected,)] * 2


def test_episode_risk_ranks_held_out_collisions_highest(spark, sample_dir):
    predictions = to_pandas(queries.learn_episode_risk(spark, sample_dir(0.1)))
    assert len(predictions) == len(
        run_reference_query(sample_dir(0.1), "encounter_episodes")
    )
    connection = connect(sample_dir(0.1))
    connection.register("episodes", predictions)
    held_out = connection.sql("""
        SELECT incident_id, outcome, max(collision_probability) AS probability
        FROM incidents AS i JOIN episodes AS e ON [e.mmsi_1, e.mmsi_2] = list_sort([i.mmsi_1, i.mmsi_2])
        WHERE epoch(event_ts) BETWEEN epoch(start_ts) - 300 AND epoch(end_ts) + 300
            AND start_ts >= '2021-12-21 01:00' AND outcome IS NOT NULL
        GROUP BY ALL
        """).df()
    assert area_under_roc(held_out.outcome == "collision", held_out.probability) >= 0.85


def test_service_craft_model_classifies_held_out_vessels(spark, sample_dir):
    predictions = to_pandas(queries.learn_service_craft(spark, sample_dir(0.01)))
    assert list(predictions.mmsi) == sorted(
        set(run_reference_query(sample_dir(0.01), "remove_jumps")["mmsi"].to_pylist())
    )
    assert (
        predictions.is_service.isna() == (predictions.data_split == "unlabelled")
    ).all()
    held_out = predictions[predictions.data_split == "test"]
    assert set(held_out.mmsi.str[-1]) == set("789")
    assert (
        area_under_roc(held_out.is_service.astype(bool), held_out.service_probability)
        >= 0.75
    )


def test_vessel_features_are_independent_of_year(spark, data_dir):
    reports_df = Study(spark, data_dir).moving
    features_df = service_craft.build_vessel_features(reports_df)
    assert not features_df.dropna(subset="n_episodes").isEmpty()
    assert_same_rows(
        service_craft.build_vessel_features(
            reports_df.withColumn("ts", add_seconds("ts", 365 * SECONDS_PER_DAY))
        ),
        features_df,
    )


def test_twelve_traffic_clusters_explain_most_variance(spark, sample_dir):
    assignments = to_pandas(queries.learn_traffic_patterns(spark, sample_dir(0.01)))
    vectors = assignments.filter(like="_km")
    centroids = vectors.groupby(assignments.pattern_id).mean()
    squared_distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(12))
    assert (
        squared_distances[assignments.index, assignments.pattern_id].sum()
        <= 0.15 * ((vectors - vectors.mean()) ** 2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments.pattern_id).mean() >= 0.9


def test_forecast_beats_stationary_baseline_fivefold_on_held_out_days(
    spark, sample_dir
):
    predictions = to_pandas(queries.learn_position_forecast(spark, sample_dir(0.01)))
    predictions["t"] = predictions.ts.astype("datetime64[s]").astype(int) + 300
    ground_truth = run_reference_query(sample_dir(0.01), "known_positions").to_pandas()
    held_out = predictions[predictions.data_split == "test"].merge(
        ground_truth, on=["mmsi", "t"], suffixes=("", "_true")
    )
    forecast_error_m = metres_between(
        held_out.forecast_latitude,
        held_out.forecast_longitude,
        held_out.latitude_true,
        held_out.longitude_true,
    )
    baseline_error_m = metres_between(
        held_out.latitude,
        held_out.longitude,
        held_out.latitude_true,
        held_out.longitude_true,
    )
    assert len(held_out) >= 100 and np.median(forecast_error_m) <= 0.2 * np.median(
        baseline_error_m
    )


def test_forecast_is_robust_to_random_reported_courses(spark):
    rng = random.Random(4)
    rows = [
        row | {"cog": rng.uniform(0, 359)}
        for n, start in enumerate([0] * 20 + [10 * SECONDS_PER_DAY])
        for row in make_straight_track(
            str(n), range(start - 100, start + 3600, 20), 17 * n, through=(start, 0, 0)
        )
    ]
    predictions = collect_records(
        forecast.forecast_positions(table(spark, rows), table(spark, rows))
    )
    (predicted_position,) = (
        (r["forecast_latitude"], r["forecast_longitude"])
        for r in predictions
        if r["ts"] == at(10 * SECONDS_PER_DAY + 600)
    )
    (true_position,) = (
        (r["latitude"], r["longitude"])
        for r in rows
        if r["ts"] == at(10 * SECONDS_PER_DAY + 900)
    )
    assert metres_between(*predicted_position, *true_position) < 50


def test_forecast_does_not_leak_future_data(spark):
    training_rows = [
        row
        for n in range(5)
        for row in make_straight_track(str(n), range(0, 3600, 20), 50 * n)
    ]
    cutoff = 10 * SECONDS_PER_DAY + 600
    history = training_rows + make_straight_track(
        "late", range(cutoff - 400, cutoff + 1, 20), 0, through=(cutoff, 0, 0)
    )
    forecasts = []
    for course in (0, 170):
        reports_df = table(
            spark,
            history
            + make_straight_track(
                "late",
                range(cutoff + 1, cutoff + 900, 20),
                course,
                25,
                through=(cutoff, 0, 0),
            ),
        )
        forecasts.append(
            forecast.forecast_positions(reports_df, reports_df).where(
                col("ts") == at(cutoff)
            )
        )
    assert forecasts[0].count() == 1
    assert_same_rows(*forecasts)


def test_forecasts_are_valid_at_poles_and_antimeridian(spark, data_dir):
    predictions = to_pandas(queries.learn_position_forecast(spark, data_dir))
    assert (
        predictions.forecast_latitude.between(-90, 90).all()
        and predictions.forecast_longitude.between(-180, 180).all()
    )


def make_parallel_tracks(prefix, course, n_vessels):
    return [
        row
        for n in range(n_vessels)
        for row in make_straight_track(
            f"{prefix}{n}", range(-3600, 3600, 60), course, through=(0, 20 * n, 0)
        )
    ]


def test_wrong_way_and_speeding_vessels_rank_as_top_anomalies(spark):
    anomalous_rows = make_straight_track(
        "wrong way", range(0, 600, 60), 280
    ) + make_straight_track("racing", range(0, 600, 60), 100, knots=30)
    static_messages = [
        {"mmsi": mmsi, "reported_at": at(0), "ship_type": "Cargo"}
        for mmsi in ("racing", "c1", "c2")
    ]
    ranked_df = anomalies.rank_anomalous_segments(
        table(spark, make_parallel_tracks("c", 100, 15) + anomalous_rows),
        table(spark, static_messages, "vessel_statics"),
    )
    assert collect_records(
        ranked_df.where("anomaly_rank <= 2"), "mmsi", "main_aspect"
    ) == [
        ("racing", "speed"),
        ("wrong way", "course"),
    ]


def test_anomaly_scores_separate_near_misses_from_routine_encounters(spark, sample_dir):
    segments = to_pandas(queries.learn_track_anomalies(spark, sample_dir(0.1)))
    vessels = to_pandas(
        get_involved_vessels(read_input(spark, sample_dir(0.1), "incidents"))
    )
    segment_labels = vessels.assign(stretch_start=vessels.event_ts.dt.floor("10min"))[
        ["mmsi", "stretch_start", "outcome"]
    ]
    labelled_segments = segment_labels[
        segment_labels.outcome.isin(["near_miss", "routine"])
    ].merge(segments)
    assert (
        area_under_roc(
            labelled_segments.outcome == "near_miss", labelled_segments.anomaly_bits
        )
        > 0.6
    )


def test_crossing_routes_produce_two_lanes_with_a_junction(spark):
    outlier_track = make_straight_track("stray", range(-3600, 3600, 60), 130)
    network = to_pandas(
        lanes.build_lane_network(
            table(
                spark,
                make_parallel_tracks("a", 80, 15)
                + make_parallel_tracks("b", 260, 15)
                + make_parallel_tracks("c", 179, 6)
                + outlier_track,
            )
        )
    )
    assert sorted(network.groupby("lane_id").axis_degrees.median()) == pytest.approx(
        [80, 179], abs=1
    )
    junctions = network[network.is_junction]
    assert junctions.lane_id.nunique() == 2
    assert (
        metres_between(junctions.latitude, junctions.longitude, 55.225, 14.245).max()
        < 4000
    )


def test_lane_use_distinguishes_following_from_crossing(spark):
    network_df = spark.createDataFrame(
        [("east", 0, 0, 90.0), ("north", 0, 0, 179.0)],
        ["lane_id", "lat_bin", "lon_bin", "axis_degrees"],
    )
    cases = [
        (0.01, 95.0, 268.0, "east", "same_lane"),
        (0.01, 10.0, 90.0, "north", "junction"),
        (0.01, 90.0, 45.0, "east", "crossing_lane"),
        (0.01, 45.0, 225.0, None, "outside_lanes"),
        (0.01, 90.0, None, "east", "unknown"),
        (9.0, 90.0, None, None, "outside_lanes"),
    ]
    courses_df = spark.createDataFrame(
        [("1", "2", minute, 0.01, *case[:3]) for minute, case in enumerate(cases)],
        [
            *CANDIDATE_KEY,
            "collision_longitude",
            "collision_latitude",
            "course_1",
            "course_2",
        ],
    )
    actual = collect_records(
        lanes.lane_use(courses_df, network_df),
        "collision_minute",
        "lane_id_1",
        "lane_use",
    )
    assert [row[1:] for row in actual] == [case[3:] for case in cases]


def test_same_lane_encounters_are_rarely_crossings(spark, sample_dir):
    encounters = to_pandas(queries.lane_encounters(spark, sample_dir(0.01)))
    geometry = run_reference_query(sample_dir(0.01), "encounter_geometry").to_pandas()
    joined = encounters.merge(geometry, on=CANDIDATE_KEY)
    assert len(joined) == len(encounters) == len(geometry)
    crossing_rate = (joined.situation == "crossing").groupby(joined.lane_use).mean()
    assert crossing_rate["same_lane"] < 0.1 and crossing_rate["crossing_lane"] > 0.5


def test_learned_lanes_predict_courses_on_held_out_days(spark, sample_dir):
    tracks_df = Study(spark, sample_dir(0.1)).tracks
    is_training = col("ts") < at(7 * SECONDS_PER_DAY)
    network = to_pandas(lanes.build_lane_network(tracks_df.where(is_training)))
    held_out_df = compute_motion_per_minute(tracks_df.where(~is_training)).dropna(
        subset="course"
    )
    motion = to_pandas(
        held_out_df.select("mmsi", "ts", "course", *map_cell(lanes.LANE_CELL_DEGREES))
    ).merge(network)
    axis_deviation = ((motion.course - motion.axis_degrees + 90) % 180 - 90).abs()
    # A uniformly random course is within 15 degrees of a lane axis with probability 1/6.
    assert (axis_deviation.groupby([motion.mmsi, motion.ts]).min() <= 15).mean() > 0.6
