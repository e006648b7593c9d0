"""Tests for the generic operators against brute-force reference implementations."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from searoom.operators import proximity, ranking, skew, timeline
from searoom.operators.components import connected_components
from searoom.operators.intervals import TimeInterval
from tests.builders import at, distance_m, collect_records, report, table

# Latitude and longitude ranges: open sea, both sides of the antimeridian, (0, 0) and both poles.
BOUNDING_BOXES = [
    ((55.22, 55.23), (14.24, 14.26)),
    ((-17.002, -17.0), (179.998, 180.0)),
    ((-17.002, -17.0), (-180.0, -179.998)),
    ((-0.002, 0.002), (-0.002, 0.002)),
    ((89.998, 90.0), (-180.0, 180.0)),
    ((-90.0, -89.99), (-180.0, 180.0)),
]


@pytest.fixture(scope="module")
def scattered():
    rng = random.Random(3)

    def sample_coordinate(bounds):
        return rng.choice([*bounds, *(rng.uniform(*bounds) for _ in range(20))])

    return [
        report(
            str(n),
            rng.randrange(200),
            latitude=sample_coordinate(lat_bounds),
            longitude=sample_coordinate(lon_bounds),
        )
        for n, (lat_bounds, lon_bounds) in enumerate(BOUNDING_BOXES * 100)
    ]


def position(row):
    return row["latitude"], row["longitude"]


def find_nearby_pairs_brute_force(rows, radius_m, max_seconds):
    return sorted(
        (a["mmsi"], b["mmsi"])
        for a in rows
        for b in rows
        if a["mmsi"] < b["mmsi"]
        and abs((a["ts"] - b["ts"]).total_seconds()) <= max_seconds
        and distance_m(position(a), position(b)) <= radius_m
    )


@pytest.mark.parametrize(
    ("radius_m", "max_seconds"), [(0.5, 60), (100, 30), (1852, 0), (3_000_000, 5)]
)
def test_nearby_rows_are_paired_exactly_once(spark, scattered, radius_m, max_seconds):
    actual = collect_records(
        proximity.pair_vessels(table(spark, scattered), radius_m, max_seconds),
        "mmsi_1",
        "mmsi_2",
    )
    assert actual and actual == find_nearby_pairs_brute_force(
        scattered, radius_m, max_seconds
    )


@pytest.mark.parametrize("radius_m", [200_000, 600_000, 1_100_000, 1_600_000])
def test_globally_distributed_rows_are_paired_exactly_once(spark, radius_m):
    rng = random.Random(8)
    rows = [
        report(
            str(n),
            rng.randrange(3),
            latitude=rng.uniform(-90, 90),
            longitude=rng.uniform(-180, 180),
        )
        for n in range(500)
    ]
    actual = collect_records(
        proximity.pair_vessels(table(spark, rows), radius_m, 1), "mmsi_1", "mmsi_2"
    )
    assert actual and actual == find_nearby_pairs_brute_force(rows, radius_m, 1)


@pytest.mark.parametrize(
    ("max_broadcast_rows", "rows_per_shard"), [(500_000, 2000), (0, 2000), (0, 3)]
)
def test_proximity_join_returns_each_match_exactly_once(
    spark, scattered, monkeypatch, max_broadcast_rows, rows_per_shard
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", rows_per_shard)
    left_rows, right_rows = (
        [row for row in scattered if (row["mmsi"] < "4") == is_left]
        for is_left in (True, False)
    )
    actual = collect_records(
        proximity.join_nearby(
            table(spark, left_rows), table(spark, right_rows), 100, 30
        ),
        "mmsi_1",
        "mmsi_2",
    )
    assert actual and actual == [
        (a, b)
        for a, b in find_nearby_pairs_brute_force(scattered, 100, 30)
        if a < "4" <= b
    ]


@pytest.mark.parametrize("max_hot_keys", [1000, 2])
def test_salting_skewed_cells_preserves_pairs(
    spark, scattered, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    actual = collect_records(
        proximity.pair_vessels(table(spark, scattered), 100, 30), "mmsi_1", "mmsi_2"
    )
    assert actual == find_nearby_pairs_brute_force(scattered, 100, 30)


@pytest.mark.parametrize("max_broadcast_rows", [500_000, 0])
def test_area_join_matches_points_to_each_containing_area_once(
    spark, scattered, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    circles = [
        (55.225, 14.25, 300.0),
        (-17.0, 179.999, 150.0),
        (89.9, 10.0, 11_100.0),
        (-89.995, 0.0, 600.0),
        (9.0, 0.0, 1_000_760.0),
    ]
    areas_df = spark.createDataFrame(
        [(n, *circle) for n, circle in enumerate(circles)],
        ["area_id", "center_latitude", "center_longitude", "radius_m"],
    )
    expected = sorted(
        (n, row["mmsi"])
        for n, circle in enumerate(circles)
        for row in scattered
        if distance_m(circle[:2], position(row)) <= circle[2]
    )
    assert (
        collect_records(
            proximity.join_areas(table(spark, scattered), areas_df), "area_id", "mmsi"
        )
        == expected
    )


def test_interval_join_bounds_are_inclusive_for_any_bucket_alignment(spark):
    events_df = spark.createDataFrame(
        [("1", second, at(second)) for second in range(-70, 70)],
        "mmsi string, id int, t timestamp",
    )
    reports_df = table(
        spark, [report(mmsi, second) for mmsi in "12" for second in range(-200, 200)]
    )
    actual = collect_records(
        TimeInterval("t", before=90, after=30).join(events_df, reports_df),
        "id",
        "seconds_from_event",
    )
    assert actual == [
        (event_id, offset) for event_id in range(-70, 70) for offset in range(-90, 31)
    ]


def test_as_of_lookup_matches_across_gaps_of_any_length(spark):
    rng = random.Random(5)
    seconds = [0, 1, 3599, 3600, 3601, 7200, 90_000, 9_000_000]
    history = [
        (rng.choice("ab"), at(rng.choice(seconds)), rng.randrange(5)) for _ in range(14)
    ]
    lookup_keys = [
        (mmsi, at(second + offset))
        for mmsi in "abc"
        for second in seconds
        for offset in (-4000, -1, 0, 1)
    ]
    result_df = timeline.look_up_as_of(
        spark.createDataFrame(lookup_keys, ["mmsi", "ts"]),
        spark.createDataFrame(history, ["mmsi", "ts", "n"]),
    )

    def get_expected_entry(mmsi, time):
        return time and {
            "ts": time,
            "n": min(n for m, t, n in history if (m, t) == (mmsi, time)),
        }

    rows = collect_records(result_df)
    assert len(rows) == len(set(lookup_keys))
    for row in rows:
        times = [time for mmsi, time, _ in history if mmsi == row["mmsi"]]
        assert row["earlier"] == get_expected_entry(
            row["mmsi"], max((t for t in times if t <= row["ts"]), default=None)
        )
        assert row["later"] == get_expected_entry(
            row["mmsi"], min((t for t in times if t > row["ts"]), default=None)
        )


def test_session_continues_when_gap_equals_threshold(spark):
    reports_df = table(
        spark, [report("1", second) for second in (0, 600, 1199, 1800, 1801, 9000)]
    )
    sessions_df = (
        timeline.session_slots(reports_df, ["mmsi"], "ts", 600)
        .groupBy("session_start")
        .agg(F.max("last_ts").alias("end"))
    )
    assert collect_records(sessions_df, "session_start", "end") == [
        (at(0), at(1199)),
        (at(1800), at(1801)),
        (at(9000), at(9000)),
    ]


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, tiny_batches):
    values = random.Random(1).sample(range(10_000), 500)
    numbered_df = ranking.with_global_row_number(
        spark.createDataFrame([(v,) for v in values], "v int"), ["v"], "n"
    )
    assert collect_records(numbered_df, "n", "v") == list(enumerate(sorted(values), 1))


def test_top_k_ranks_rows_in_sort_order(spark):
    assert collect_records(
        ranking.top_k(spark.range(1000), [-col("id")], 3, "n"), "n", "id"
    ) == [(1, 999), (2, 998), (3, 997)]


def test_connected_components_of_path_star_and_isolated_node(spark, tiny_batches):
    expected_components = [range(200), range(1000, 1150), range(2000, 2001)]
    edges = [
        *pairwise(expected_components[0]),
        *((1070, leaf) for leaf in expected_components[1]),
        (2000, 2000),
        (1, 0),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, ["node_1", "node_2"]))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_records(components_df, "nodes") == [
        (list(component),) for component in expected_components
    ]
