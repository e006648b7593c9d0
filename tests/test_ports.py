"""Tests for detecting port-to-port voyages and vessel meetings outside ports."""

import pytest

from searoom.traffic import ports
from tests.builders import at, place, collect_records, report, table


@pytest.fixture
def port_areas(spark):
    """Return the ports among areas 0 to 3, spaced 10 km apart from south to north. Area 2 is not a port."""
    areas = [
        {"area_id": area_id, "area_kind": kind, "radius_m": 1000.0}
        | dict(zip(("center_latitude", "center_longitude"), place(10_000 * area_id)))
        for area_id, kind in enumerate(["harbour", "harbour", "reserve", "anchorage"])
    ]
    return ports.filter_ports(table(spark, areas, "watch_areas"))


def make_stationary_track(mmsi, start, minutes, north_m, sog=0.0):
    return [
        report(mmsi, start + 60 * minute, north_m, sog=sog) for minute in range(minutes)
    ]


def test_voyages_ignore_jumps_non_port_areas_and_round_trips(spark, port_areas):
    stops = [
        (0, 4, 0),
        (1000, 3, 10_000),
        (2000, 4, 20_000),
        (90_000, 4, 30_000),
        (99_000, 4, 30_000),
    ]
    voyages = ports.find_voyages(
        table(
            spark, [row for stop in stops for row in make_stationary_track("1", *stop)]
        ),
        port_areas,
    )
    assert collect_records(voyages, *voyages.columns) == [
        ("1", 0, at(180), 3, at(90_000), 89_820)
    ]


def test_overlapping_and_nested_ports_yield_one_voyage_and_round_trip_yields_none(
    spark,
):
    geofences = {
        1: (0, 1000.0),
        2: (500, 1000.0),
        3: (30_000, 500.0),
        4: (30_000, 5000.0),
    }
    harbours = [
        {"area_id": area_id, "radius_m": radius_m}
        | dict(zip(("center_latitude", "center_longitude"), place(north_m)))
        for area_id, (north_m, radius_m) in geofences.items()
    ]
    stops = {
        "passes": [(0, 5, 200), (9000, 4, 27_000), (9240, 5, 30_000)],
        "returns": [(0, 5, 200), (2000, 5, 9000), (4000, 5, 200)],
    }
    rows = [
        row
        for mmsi in stops
        for stop in stops[mmsi]
        for row in make_stationary_track(mmsi, *stop)
    ]
    voyages = ports.find_voyages(
        table(spark, rows), table(spark, harbours, "watch_areas")
    )
    assert collect_records(voyages, *voyages.columns) == [
        ("passes", 1, at(240), 4, at(9000), 8760)
    ]


def test_meetings_require_low_speed_and_min_duration_outside_ports(spark, port_areas):
    scenarios = {
        "met": (11, 20_000),
        "brief": (10, 5000),
        "in port": (11, 0),
        "under way": (11, 15_000, 2.0),
    }
    rows = [
        row
        for name, scenario in scenarios.items()
        for side in "12"
        for row in make_stationary_track(f"{name} {side}", 0, *scenario)
    ]
    meetings = ports.find_meetings_outside_ports(table(spark, rows * 2), port_areas)
    assert collect_records(meetings, *meetings.columns[:5]) == [
        ("met 1", "met 2", at(0), at(600), 600)
    ]


@pytest.mark.parametrize(("length", "lag"), [(7200, 70), (1440, 0)])
def test_meeting_spans_full_overlap_with_three_minute_reporting_interval(
    spark, port_areas, length, lag
):
    waiting_track = [
        report("1", second, 5000, sog=0.0)
        for second in range(-1800, length + 1801, 180)
    ]
    visiting_track = [
        report("2", second + lag, 5020, sog=0.0) for second in range(0, length + 1, 180)
    ]
    meetings = ports.find_meetings_outside_ports(
        table(spark, waiting_track + visiting_track), port_areas
    )
    assert collect_records(
        meetings, "first_ts", "duration_seconds", "min_distance_m"
    ) == [(at(lag), length, pytest.approx(20))]
