"""Tests for pairs, candidates and evidence using synthetic scenarios with known results."""

import pytest

from searoom.encounters import candidates, company, evidence, kinematics, pairs, scoring
from tests.builders import (
    SECONDS_TO_MIDNIGHT,
    NOON,
    at,
    collision,
    collect_records,
    report,
    table,
    make_straight_track,
)


def pair(second, distance_m=10.0, ids=("1", "2"), **overrides):
    times = dict.fromkeys(("ts_1", "ts_2", "collision_ts"), at(second))
    return (
        times
        | {
            "mmsi_1": ids[0],
            "mmsi_2": ids[1],
            "distance_m": distance_m,
            "time_diff_seconds": 0,
        }
        | overrides
    )


def make_pairs_df(spark, rows):
    return spark.createDataFrame(rows, pairs.PAIR_SCHEMA)


def make_candidates_df(spark, rows):
    return candidates.get_closest_pairs_per_minute(make_pairs_df(spark, rows))


def test_close_pair_time_distance_and_date_boundaries(spark):
    cases = {
        "in time": (0, 30, 0),
        "too late": (1000, 1031, 0),
        "in range": (2000, 2000, 99.9),
        "too far": (3000, 3000, 100.1),
        "midnight": (SECONDS_TO_MIDNIGHT - 1, SECONDS_TO_MIDNIGHT, 0),
    }
    rows = [
        row
        for name, (a, b, metres) in cases.items()
        for row in (report(name, a), report(f"{name}+", b, metres))
    ]
    assert collect_records(pairs.detect(table(spark, rows)), "mmsi_1") == [
        ("in range",),
        ("in time",),
    ]
    assert collect_records(
        pairs.find_all_close_pairs(table(spark, rows)), "mmsi_1"
    ) == [("in range",), ("in time",), ("midnight",)]


def test_pair_orders_mmsis_lexicographically_and_uses_midpoint(spark):
    rows = [
        report("9", 0, latitude=55.223067, longitude=14.24373),
        report("10", 29, latitude=55.223092, longitude=14.243683),
    ]
    (actual,) = collect_records(pairs.detect(table(spark, rows)))
    assert (actual["mmsi_1"], actual["collision_ts"], actual["event_date"]) == (
        "10",
        at(14),
        NOON.date(),
    )
    assert (
        actual["collision_latitude"],
        actual["collision_longitude"],
    ) == pytest.approx((55.2230795, 14.2437065), abs=1e-9)


def test_rankable_pairs_exclude_out_of_range_values_and_null_timestamps(spark):
    rows = [
        pair(0, 500.0, time_diff_seconds=120),
        pair(1, 500.1),
        pair(2, time_diff_seconds=121),
        pair(3, collision_ts=None),
    ]
    assert collect_records(
        candidates.filter_rankable_pairs(make_pairs_df(spark, rows)), "ts_1"
    ) == [(at(0),)]


def test_distance_ties_are_broken_by_time_difference_then_timestamp(spark):
    rows = [
        pair(1, 5.0001, time_diff_seconds=2),
        pair(3, 5.0002),
        pair(2, 5.0003),
        pair(4, 5.001),
    ]
    assert collect_records(make_candidates_df(spark, rows), "ts_1") == [(at(2),)]
    assert collect_records(
        candidates.add_contact_features(make_pairs_df(spark, rows)), "ts_1"
    ) == [(at(2),)]


def test_contact_window_bounds_are_inclusive_across_midnight(spark):
    distance_by_offset = {
        -601: 1.0,
        -600: 1.0,
        -91: 1.0,
        -90: 2.0,
        0: 5.0,
        90: 9.0,
        91: 99.0,
        601: 1.0,
    }
    pairs_df = make_pairs_df(
        spark,
        [
            pair(SECONDS_TO_MIDNIGHT + offset, metres)
            for offset, metres in distance_by_offset.items()
        ],
    )
    (actual,) = (
        row
        for row in collect_records(candidates.add_contact_features(pairs_df))
        if row["collision_ts"] == at(SECONDS_TO_MIDNIGHT)
    )
    assert [actual[name] for name in candidates.DENSITY_COLUMNS] == [3, 2.0, 9.0]
    assert (actual["close_event_count"], actual["close_duration_seconds"]) == (4, 690)


def test_closest_candidates_are_truncated_to_exact_limit(spark, tiny_batches):
    candidates_df = make_candidates_df(
        spark, [pair(60 * n, (n // 10) * 0.04) for n in range(200)]
    )
    actual = collect_records(
        candidates.get_closest_candidates(candidates_df, limit=35),
        "candidate_id",
        "collision_ts",
    )
    assert actual == [(n + 1, at(60 * n)) for n in range(35)]


def test_speed_windows_exclude_event_time_and_count_duplicates(spark):
    speeds = [
        (-1201, 50),
        (-1200, 1),
        (-601, 1),
        (-600, 12),
        (-1, 6),
        (-1, 6),
        (0, 30),
        (600, 2),
        (601, 1),
        (1201, 50),
    ]
    reports_df = table(
        spark,
        [
            report("2", 0),
            *(report("1", s, north_m=s, sog=float(sog)) for s, sog in speeds),
        ],
    )
    candidates_df = make_candidates_df(spark, [pair(0)])
    assert collect_records(
        evidence.compute_speed_features(candidates_df, reports_df),
        "mmsi",
        *evidence.SPEED_COLUMNS,
    ) == [
        ("1", 3, 1, 8.0, 2.0, 6.0, 0.25),
        ("2", 0, 0, None, None, None, None),
    ]
    assert collect_records(
        evidence.compute_movement_features(candidates_df, reports_df),
        "mmsi",
        *evidence.MOVEMENT_COLUMNS,
    ) == [
        ("1", 8, 59 / 8, pytest.approx(1801)),
        ("2", 1, 10.0, 0.0),
    ]


def test_stored_pair_is_not_scored_when_a_vessel_has_no_reports(spark):
    pairs_df = make_pairs_df(
        spark, [pair(0, ids=("007", "42")), pair(0, ids=("42", "withdrawn"))]
    )
    assert collect_records(
        scoring.score_pairs(pairs_df, table(spark, collision())), "mmsi_2"
    ) == [("42",)]


def test_disappearances_are_classified_as_stopped_garbled_or_silent(spark):
    cases = {
        "stopped": {"sog": 0.0},
        "garbled": {"latitude": 91.0},
        "silent": {"ts": at(601), "sog": 0.0},
    }
    rows = [
        report(name, second, **overrides)
        for name in cases
        for second, overrides in ((-1, {}), (600, cases[name]))
    ]
    candidates_df = make_candidates_df(
        spark, [pair(0, ids=(name, "z")) for name in cases]
    )
    result_df = evidence.classify_disappearances(
        candidates_df, table(spark, [*rows, report("silent", 10**6)])
    )
    assert collect_records(result_df, "mmsi", "fate", "next_moving_ts") == [
        ("garbled", "garbled", None),
        ("silent", "silent", at(10**6)),
        ("stopped", "stopped", None),
    ]


def test_closest_approach_and_angle_of_a_head_on_pass(spark):
    northbound = make_straight_track("1", range(-295, 300, 30), 0)
    tracks_df = table(
        spark,
        northbound
        + make_straight_track("2", range(-283, 300, 30), 180, through=(0, 0, 7)),
    )
    candidates_df = make_candidates_df(spark, [pair(20), pair(9000)])
    assert collect_records(
        kinematics.closest_approach(candidates_df, tracks_df),
        "n_seconds",
        "closest_ts",
        "closest_distance_m",
    ) == [
        (0, None, None),
        (121, at(0), 7.0),
    ]
    assert collect_records(
        kinematics.compute_approach_geometry(candidates_df, tracks_df),
        "course_angle",
        "situation",
    ) == [
        (None, "unknown"),
        (180, "head_on"),
    ]


def test_collision_course_is_detected_minutes_in_advance(spark):
    actual = collect_records(
        kinematics.detect_collision_courses(table(spark, collision())),
        "minute_start",
        "tcpa_seconds",
        "dcpa_m",
    )
    assert actual[0] == (
        at(-240),
        pytest.approx(200.4, abs=0.1),
        pytest.approx(2.8, abs=0.2),
    )


def test_linked_candidates_are_grouped_until_max_gap_is_exceeded(spark):
    linked_pairs = [pair(600 * n, ids=ids) for n, ids in enumerate(["cd", "bc", "ab"])]
    result_df = company.group_linked_candidates(
        make_candidates_df(spark, [*linked_pairs, pair(1801, ids="ae")])
    )
    assert collect_records(result_df, "first_mmsi", "n_candidates", "vessels") == [
        ("c", 3, ["a", "b", "c", "d"])
    ]


def test_contact_features_use_one_shuffle_and_are_independent_of_batch_size(
    spark, configured, capsys
):
    rows = [
        pair(second, 1.0 + (7 * second + n) % 11, ts_2=at(second + n))
        for second in range(150)
        for n in range(3)
    ]
    single_partition_df = make_pairs_df(spark, rows).coalesce(1)
    contact_df = candidates.add_contact_features(single_partition_df)
    closest_pairs = collect_records(
        candidates.get_closest_pairs_per_minute(single_partition_df),
        *candidates.CANDIDATE_COLUMNS,
    )
    assert collect_records(contact_df, *candidates.CANDIDATE_COLUMNS) == closest_pairs
    expected = collect_records(contact_df, *contact_df.columns)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        small_batch_df = candidates.add_contact_features(make_pairs_df(spark, rows))
        assert collect_records(small_batch_df, *contact_df.columns) == expected
        small_batch_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
