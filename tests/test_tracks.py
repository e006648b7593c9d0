"""Tests for cleaning rules on hand-built rows, and for order-dependent rules against row-by-row reference code."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from searoom.study import Study
from searoom.tracks import cleaning, following, interpolation, shaping
from searoom.tracks.cleaning import POSITION_KEY
from tests.builders import (
    SECONDS_TO_MIDNIGHT,
    at,
    distance_m,
    place,
    collect_records,
    report,
    table,
    make_straight_track,
)


def test_deduplication_keeps_smallest_name_and_speed_from_same_row(spark):
    duplicates = [
        report("1", 0, vessel_name=name, sog=sog)
        for name, sog in [(None, 1.0), ("B", 2.0), ("", 9.0), ("", 8.0)]
    ]
    for clean in (
        cleaning.drop_repeats,
        cleaning.remove_jumps,
        following.remove_jumps_anchored,
    ):
        assert collect_records(
            clean(table(spark, duplicates)), "vessel_name", "sog"
        ) == [("", 8.0)]


def test_remove_jumps_handles_edge_cases(spark):
    jump_m = 200_000
    tracks = {
        "jump and return": [(0, 0), (10, jump_m), (20, 0), (30, 0)],
        "checked gap": [(0, 0), (3600, jump_m)],
        "unchecked gap": [(0, 0), (3601, jump_m)],
        "same second": [(0, 0), (0, jump_m), (10, 0), (20, 0)],
        "new day": [(SECONDS_TO_MIDNIGHT - 1, 0), (SECONDS_TO_MIDNIGHT, jump_m)],
    }
    expected = {
        "jump and return": [0, 30],
        "checked gap": [0],
        "unchecked gap": [0, 3601],
        "same second": [0, 20],
        "new day": [SECONDS_TO_MIDNIGHT - 1, SECONDS_TO_MIDNIGHT],
    }
    reports_df = table(
        spark,
        [report(mmsi, *point) for mmsi, points in tracks.items() for point in points],
    )
    assert collect_records(cleaning.remove_jumps(reports_df), "mmsi", "ts") == sorted(
        (m, at(s)) for m in expected for s in expected[m]
    )


def test_resampling_interpolates_short_gaps_only(spark):
    reports_df = table(
        spark, [report("1", second, north_m=second) for second in (-30, 270, 571, 600)]
    )
    actual = collect_records(
        interpolation.resample(reports_df), "ts", "interpolated", "latitude"
    )
    assert actual == [
        (at(s), s != 600, pytest.approx(place(s)[0], abs=1e-12))
        for s in (0, 60, 120, 180, 240, 600)
    ]


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    """Return the edge-case data plus MMSIs shared by vessels that are nearby, far apart with a time gap, or clustered."""
    rng = random.Random(2)
    shared_mmsi_rows = [
        report(
            "shared",
            rng.randrange(400),
            rng.choice([0, 300, 900, 9000]) + rng.randrange(30),
        )
        for _ in range(400)
    ]
    seconds = [start + rng.randrange(7000) for start in (0, 12_000) for _ in range(100)]
    shared_mmsi_rows += [
        report("far apart", second, rng.choice([0, 500_000])) for second in seconds
    ]
    shared_mmsi_rows += [
        report("crowd", rng.randrange(5), rng.randrange(400), rng.randrange(400))
        for _ in range(400)
    ]
    return Study(spark, data_dir).moving.unionByName(table(spark, shared_mmsi_rows))


@pytest.fixture(params=["whole", "tiny", "flooded"])
def any_batches(request, monkeypatch):
    if request.param == "tiny":
        request.getfixturevalue("tiny_batches")
    if request.param == "flooded":
        monkeypatch.setattr(cleaning, "FLOOD_REPORTS", 60)


def group_by_vessel_day(df):
    points = sorted(set(collect_records(df, *POSITION_KEY)))
    return [
        list(day)
        for _, day in groupby(points, lambda point: (point[0], point[1].date()))
    ]


def gap_seconds(a, b):
    return (b[1] - a[1]).total_seconds()


def is_plausible_move(a, b):
    return (
        gap_seconds(a, b) > 0
        and distance_m(a[2:], b[2:]) / gap_seconds(a, b) * 3600 / 1852 <= 80
    )


def test_anchored_cleaning_matches_sequential_reference(reports, any_batches):
    expected = []
    for first, *rest in group_by_vessel_day(reports):
        expected.append(first)
        for point in rest:
            if gap_seconds(expected[-1], point) > 3600 or is_plausible_move(
                expected[-1], point
            ):
                expected.append(point)
    cleaned_df = following.remove_jumps_anchored(reports)
    assert collect_records(cleaned_df, *POSITION_KEY) == expected
    assert following.remove_jumps_anchored(cleaned_df).count() == len(expected)


def test_split_tracks_matches_sequential_reference(reports, any_batches):
    expected = []
    for day in group_by_vessel_day(reports):
        track_ends = {}
        for point in day:
            candidates = [
                n
                for n, end in track_ends.items()
                if gap_seconds(end, point) <= 3600 and is_plausible_move(end, point)
            ]
            track_no = min(
                ((gap_seconds(track_ends[n], point), n) for n in candidates),
                default=(0, len(track_ends) + 1),
            )[1]
            track_ends[track_no] = point
            expected.append((*point, track_no))
    assert (
        collect_records(following.split_tracks(reports), *POSITION_KEY, "track_no")
        == expected
    )


def test_split_tracks_scales_to_many_positions_per_timestamp(spark):
    dense_df = spark.range(200_000).selectExpr(
        "'1' mmsi",
        "timestamp_seconds(id div 100000) ts",
        "id % 100000 * 1e-4 latitude",
        "0d longitude",
    )
    track_sizes_df = (
        following.split_tracks(dense_df)
        .groupBy("track_no")
        .count()
        .toDF("track_no", "n_positions")
    )
    assert collect_records(
        track_sizes_df.groupBy("n_positions").count(), "n_positions", "count"
    ) == [(2, 100_000)]


def test_simplify_matches_recursive_reference(reports, any_batches):
    def select_interior_points(track):
        a, b = track[0], track[-1]
        errors = [
            round(
                distance_m(
                    p[2:],
                    [
                        a[i] + (b[i] - a[i]) * (gap_seconds(a, p) / gap_seconds(a, b))
                        for i in (2, 3)
                    ],
                ),
                3,
            )
            for p in track[1:-1]
        ]
        if max(errors, default=0) <= 50:
            return []
        split_idx = 1 + errors.index(max(errors))
        return [
            *select_interior_points(track[: split_idx + 1]),
            track[split_idx],
            *select_interior_points(track[split_idx:]),
        ]

    tracks_df = cleaning.remove_jumps(reports)
    expected = sorted(
        {
            point
            for day in group_by_vessel_day(tracks_df)
            for point in (day[0], *select_interior_points(day), day[-1])
        }
    )
    assert collect_records(shaping.simplify(tracks_df), *POSITION_KEY) == expected


def test_smoothing_matches_dense_least_squares(reports, any_batches):
    tracks_df = cleaning.remove_jumps(reports)
    expected = []
    vessel_days = group_by_vessel_day(tracks_df)
    for day in vessel_days:
        split_indices = [
            i
            for i, (a, b) in enumerate(pairwise(day), 1)
            if gap_seconds(a, b) > 600 or abs(a[3] - b[3]) > 180
        ]
        for start, stop in pairwise([0, *split_indices, len(day)]):
            t = np.array([gap_seconds(day[0], point) for point in day[start:stop]])
            identity = np.eye(stop - start)
            velocity = np.diff(identity, axis=0) / np.diff(t)[:, None]
            weighted_accel = (
                np.diff(velocity, axis=0) / np.sqrt((t[2:] - t[:-2]) / 2)[:, None]
            )
            expected.extend(
                np.linalg.solve(
                    identity + 1000 * weighted_accel.T @ weighted_accel,
                    [point[2:] for point in day[start:stop]],
                )
            )

    actual = collect_records(
        shaping.smooth(tracks_df), "mmsi", "ts", "smooth_latitude", "smooth_longitude"
    )
    assert [row[:2] for row in actual] == [
        point[:2] for day in vessel_days for point in day
    ]
    np.testing.assert_allclose([row[2:] for row in actual], expected, rtol=0, atol=1e-8)


def test_constant_velocity_track_is_unchanged_by_smoothing_and_simplifies_to_endpoints(
    spark,
):
    rows = make_straight_track("1", range(0, 3000, 7), course=40)
    smoothed = collect_records(shaping.smooth(table(spark, rows)), "smooth_latitude")
    assert [latitude for (latitude,) in smoothed] == pytest.approx(
        [row["latitude"] for row in rows], abs=1e-12
    )
    assert collect_records(shaping.simplify(table(spark, rows)), "ts") == [
        (rows[0]["ts"],),
        (rows[-1]["ts"],),
    ]
