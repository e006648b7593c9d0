"""Tests for catalog queries on small scenarios with hand-computed results: thresholds, ties, nulls and day boundaries."""

import pytest
from pytest import approx

from searoom import catalog
from searoom.sources.inputs import input_path
from tests.builders import (
    SECONDS_PER_DAY,
    SECONDS_TO_MIDNIGHT,
    NOON,
    at,
    collision,
    make_incident,
    place,
    collect_records,
    report,
    table,
    make_straight_track,
)

QUERIES = catalog.queries()
TODAY = NOON.date()
TOMORROW = at(SECONDS_PER_DAY).date()
NOON_BIN = int(NOON.timestamp()) // 30


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given positions and extra tables. Return its sorted rows, optionally selecting columns."""

    def run_query(name, positions, *columns, **extra_tables):
        for table_name, rows in {"ais_positions": positions, **extra_tables}.items():
            table(spark, rows, table_name).coalesce(1).write.parquet(
                input_path(str(tmp_path), table_name)
            )
        result = QUERIES[name](spark, str(tmp_path))
        return collect_records(result, *(columns or result.columns))

    return run_query


def make_area(area_id, radius_m, north_m=0):
    return {"area_id": area_id, "radius_m": float(radius_m)} | dict(
        zip(("center_latitude", "center_longitude"), place(north_m))
    )


def make_side_by_side_reports(ids, seconds, apart_m=10, north_m=0):
    return [
        report(mmsi, second, north_m + side * apart_m)
        for second in seconds
        for side, mmsi in enumerate(ids)
    ]


def named(rows, name):
    return [row | {"vessel_name": name} for row in rows]


def test_pass_requires_two_knots_and_stationary_target_within_time_and_distance(run):
    moving_reports = [
        report("1", SECONDS_TO_MIDNIGHT - 1, sog=2.0),
        report("slow", SECONDS_TO_MIDNIGHT - 1, sog=1.9),
    ]
    stationary_positions = [
        ("2", 119, 99),
        ("2", 119, 99),
        ("2", -1, 50),
        ("late", 120, 0),
        ("far", 0, 101),
        ("1", 5, 0),
    ]
    targets = [
        report(mmsi, SECONDS_TO_MIDNIGHT + second, north_m, sog=0.0)
        for mmsi, second, north_m in stationary_positions
    ]
    actual = run(
        "passes_near_stationary",
        [*moving_reports, *targets, report("drifting", SECONDS_TO_MIDNIGHT, sog=0.5)],
    )
    assert actual == [("1", "2", at(SECONDS_TO_MIDNIGHT - 60), 2, approx(50), 2.0)]


def test_sensitivity_counts_pairs_per_threshold_combination(run):
    rows = [
        report("1", SECONDS_TO_MIDNIGHT - 10),
        report("2", SECONDS_TO_MIDNIGHT, 40),
        report("2", SECONDS_TO_MIDNIGHT + 50, 240),
    ]
    expected = [
        (
            metres,
            seconds,
            (metres >= 50) + (metres >= 250 and seconds >= 60),
            metres >= 50,
        )
        for metres in (25, 50, 100, 250, 500)
        for seconds in (10, 30, 60, 120)
    ]
    assert run("threshold_sensitivity", rows) == expected


def test_rescue_vessel_wins_tiebreak_when_rescue_penalty_is_ablated(run):
    rows = named(collision(ids=("1", "2")), "RESCUE ONE") + collision(
        SECONDS_PER_DAY, ids=("8", "9")
    )
    actual = run(
        "penalty_ablation", rows, "variant_rank", "left_out", "mmsi_1", "base_rank"
    )
    top_ranked = {
        ablated_penalty: (mmsi, base_rank)
        for rank, ablated_penalty, mmsi, base_rank in actual
        if rank == 1
    }
    assert (
        len(actual),
        top_ranked.pop("rescue_penalty"),
        set(top_ranked.values()),
    ) == (16, ("1", 2), {("8", 1)})


def test_top_encounters_lists_three_distinct_pairs_per_area_and_day(run):
    collisions = [
        (0, "ab"),
        (5000, "ab"),
        (10_000, "cd"),
        (15_000, "ef"),
        (20_000, "gh"),
        (SECONDS_TO_MIDNIGHT, "gh"),
    ]
    rows = [row for second, ids in collisions for row in collision(second, tuple(ids))]
    columns = ("area_id", "event_date", "day_rank", "mmsi_1")
    assert run(
        "top_encounters_per_area_day",
        rows,
        *columns,
        watch_areas=[make_area(1, 100), make_area(2, 100, 500)],
    ) == [
        *[(1, TODAY, 1, "a"), (1, TODAY, 2, "c"), (1, TODAY, 3, "e")],
        (1, TOMORROW, 1, "g"),
    ]


def test_nearest_vessel_is_within_one_nautical_mile_with_lexicographic_tiebreak(run):
    north_offsets = {"mid": 0, "9": 100, "10": -100, "edge": 1951, "alone": 3804}
    assert run(
        "nearest_vessel",
        [report(mmsi, 0, north_m) for mmsi, north_m in north_offsets.items()],
    ) == [
        ("10", at(0), 2, "mid", 100),
        ("9", at(0), 3, "mid", 100),
        ("edge", at(0), 1, "9", 1851),
        ("mid", at(0), 2, "10", 100),
    ]


def test_stopping_to_give_way_is_classified_as_slowed(run):
    approach_reports = make_straight_track(
        "1", range(-120, -119), 0
    ) + make_straight_track("2", range(-120, -119), 270)
    actual = run(
        "avoiding_actions",
        [*approach_reports, report("1", -60, sog=0.2)],
        "mmsi",
        "min_sog",
        "action",
    )
    assert actual == [("1", 0.2, "slowed"), ("2", None, "unheard")]


def test_pairs_close_for_ten_minutes_are_grouped_transitively(run):
    seconds_by_pair = {
        ("9", "b"): range(0, 600, 60),
        ("b", "10"): range(6000, 6600, 60),
        ("9", "z"): range(9000, 9540, 60),
    }
    rows = [
        row
        for ids, seconds in seconds_by_pair.items()
        for row in make_side_by_side_reports(ids, seconds)
    ]
    assert run("working_groups", rows) == [
        ("10", 1, "10", 3),
        ("9", 1, "10", 3),
        ("b", 2, "10", 3),
    ]


def test_encounter_profile_breaks_partner_ties_by_mmsi_and_defaults_counts_to_zero(run):
    encounter_reports = make_side_by_side_reports(
        ("a", "9"), [0, 60]
    ) + make_side_by_side_reports(("a", "10"), [6000], apart_m=5)
    assert run(
        "vessel_encounter_profile",
        [
            *encounter_reports,
            report("loner", 900),
            report("january", 30 * SECONDS_PER_DAY),
        ],
    )[2:] == [
        ("a", 3, 2, 2, 60, approx(5), "10", None),
        ("loner", 1, 0, 0, 0, None, None, None),
    ]


def test_episode_spans_midnight_and_splits_on_gaps_over_ten_minutes(run):
    first = SECONDS_TO_MIDNIGHT - 300
    second = SECONDS_TO_MIDNIGHT + 300
    third = SECONDS_TO_MIDNIGHT + 901
    assert run(
        "encounter_episodes", make_side_by_side_reports("12", [first, second, third])
    ) == [
        ("1", "2", at(first), at(second), 600, 2, approx(10), at(first)),
        ("1", "2", at(third), at(third), 0, 1, approx(10), at(third)),
    ]


def test_last_position_can_be_at_incident_time_or_days_earlier(run):
    rows = [
        report("1", 0, 300),
        report("1", 0, 200, sog=None),
        report("1", 5 * SECONDS_PER_DAY),
        report("2", -9 * SECONDS_PER_DAY),
    ]
    incidents = [
        make_incident(1, 0, "1", "unknown"),
        make_incident(2, 0, "2", "2", latitude=91.0),
        make_incident(3, None, "1", "2"),
    ]
    assert run("incident_last_positions", rows, incidents=incidents) == [
        (1, "1", at(0), *place(200), at(5 * SECONDS_PER_DAY), approx(200)),
        (1, "unknown", None, None, None, None, None),
        (2, "2", at(-9 * SECONDS_PER_DAY), *place(), None, None),
    ]


def test_witnesses_are_uninvolved_vessels_within_one_nautical_mile_and_ten_minutes(run):
    observations = [
        ("1", 0, 0),
        ("w", -600, 1851),
        ("w", 600, 9),
        ("w", 600, 9),
        ("late", 601, 0),
        ("far", 0, 1853),
    ]
    rows = [
        report(mmsi, SECONDS_TO_MIDNIGHT + second, north_m, sog=None)
        for mmsi, second, north_m in observations
    ]
    actual = run(
        "incident_witnesses",
        rows,
        incidents=[make_incident(1, SECONDS_TO_MIDNIGHT, None, "1")],
    )
    assert actual == [
        (
            1,
            "w",
            2,
            at(SECONDS_TO_MIDNIGHT - 600),
            at(SECONDS_TO_MIDNIGHT + 600),
            approx(9),
        )
    ]


def test_incidents_match_in_either_mmsi_order_within_five_minutes(run):
    incident_args = [
        (300, "42", "007"),
        (301, "007", "42"),
        (SECONDS_PER_DAY, "8", "9"),
        (0, "42", "42"),
        (None, "007", "42"),
    ]
    incidents = [
        make_incident(incident_id, *args)
        for incident_id, args in enumerate(incident_args)
    ]
    rows = collision() + make_side_by_side_reports("89", [SECONDS_PER_DAY])
    actual = run(
        "incident_matches", rows, "incident_id", "match_status", incidents=incidents
    )
    assert actual == list(
        enumerate(["scored", "missed", "rejected", "incomplete", "incomplete"])
    )


def test_calibration_deduplicates_incidents_for_same_event(run):
    incident_args = [(0, "007", "42"), (60, "42", "007"), (SECONDS_PER_DAY, "8", "9")]
    incidents = [
        make_incident(incident_id, *args, outcome="collision")
        for incident_id, args in enumerate(incident_args)
    ]
    assert run("score_calibration", collision(), incidents=incidents)[-1] == (
        150,
        1,
        1,
        2,
        1.0,
        0.5,
    )


def test_geofence_returns_position_once_per_containing_area(run):
    rows = [
        report("both", 0, 99),
        report("both", 0, 99),
        report("one", 0, 101),
        report("still", 0, sog=0.0),
    ]
    areas = [make_area(1, 100), make_area(2, 500)]
    assert run("geofence_areas", rows, "area_id", "mmsi", watch_areas=areas) == [
        (1, "both"),
        (2, "both"),
        (2, "one"),
    ]


def test_visit_ends_on_area_exit_or_gap_over_one_hour(run):
    track = [(-1800, 0), (1800, 0), (1800, 9000), (5401, 0), (5500, 9000), (5600, 0)]
    rows = [
        report("1", SECONDS_TO_MIDNIGHT + second, north_m) for second, north_m in track
    ]
    assert run("area_visits", rows, watch_areas=[make_area(1, 100)]) == [
        (
            1,
            "1",
            at(SECONDS_TO_MIDNIGHT + start),
            at(SECONDS_TO_MIDNIGHT + end),
            count,
            exit_observed,
        )
        for start, end, count, exit_observed in [
            (-1800, 1800, 2, False),
            (5401, 5401, 1, True),
            (5600, 5600, 1, False),
        ]
    ]


def test_occupancy_floors_cell_indices_and_requires_two_vessels(run):
    observations = [
        ("1", 0, 3.0),
        ("1", 5, 4.0),
        ("2", 29, 5.0),
        ("3", 30, 6.0),
        ("3", 40, 6.0),
    ]
    rows = [
        report(mmsi, second, latitude=-0.001, longitude=0.006, sog=sog)
        for mmsi, second, sog in observations
    ]
    assert run("space_time_occupancy", rows) == [(NOON_BIN, -1, 1, 3, 2, 5.0)]


def test_hotspot_rate_is_candidates_per_vessel_minute_in_period(run):
    rows = [
        *make_side_by_side_reports("12", [0, 10, 120]),
        report("3", 600),
        report("january", 30 * SECONDS_PER_DAY),
    ]
    assert run("encounter_hotspots", rows) == [(1104, 284, 2, 1, approx(10), 5, 0.4)]


def test_diagonally_adjacent_dense_cells_form_one_mooring_zone(run):
    cells = {(0, 1): "12", (1, 0): "12", (2, 0): "11", (3, 0): "123"}
    rows = [
        report(
            mmsi,
            0,
            sog=0.0,
            latitude=0.005 * row + 0.001,
            longitude=0.005 * column + 0.001,
        )
        for (row, column), ids in cells.items()
        for mmsi in ids
    ]
    assert run("mooring_zones", rows) == [
        (0, 1, 2, 0, 1, 2),
        (1, 0, 2, 0, 1, 2),
        (3, 0, 3, 3, 0, 1),
    ]


def test_any_single_criterion_flags_encounter_as_routine(run):
    collision_reports = [
        row
        for i, ids in enumerate(["ab", "cd", "ef", "gh"])
        for row in collision(0, tuple(ids), 9100 * i + 99)
    ]
    moored_reports = [report(mmsi, SECONDS_PER_DAY, 9201, sog=0.0) for mmsi in "xy"]
    companion_reports = make_side_by_side_reports(
        "ef", range(SECONDS_PER_DAY, SECONDS_PER_DAY + 540, 60), north_m=50_000
    )
    statics = [{"mmsi": "h", "reported_at": at(0), "ship_type": "Tug"}]
    columns = (
        "mmsi_1",
        "in_mooring_zone",
        "are_companions",
        "has_service_craft",
        "is_routine",
    )
    assert run(
        "routine_encounters",
        collision_reports + moored_reports + companion_reports,
        *columns,
        vessel_statics=statics,
    ) == [
        ("a", False, False, False, False),
        ("c", True, False, False, True),
        ("e", False, True, False, True),
        ("g", False, False, True, True),
    ]


def test_duplicate_transponders_match_on_time_position_and_speed(run):
    original_track = [report("9", second) for second in range(8)]
    duplicate_track = [
        report("10", 0),
        report("10", 1, sog=10.005),
        report("10", 2, sog=10.02),
        report("10", 3, 0.2),
    ]
    assert run("twin_transponders", original_track + duplicate_track * 2) == [
        ("10", "9", 2, at(0), at(1), 0.5)
    ]


def test_shared_mmsi_requires_ten_jumps_and_twenty_percent_jump_rate(run):
    counts_by_mmsi = {"shared": (10, 50), "too few": (9, 9), "too rare": (10, 51)}
    rows = [
        report(mmsi, step, 5000 * (min(step, n_jumps) % 2))
        for mmsi, (n_jumps, n_steps) in counts_by_mmsi.items()
        for step in range(n_steps + 1)
    ]
    assert run("shared_mmsi_days", rows) == [("shared", TODAY, 50, 10, approx(5000))]


def test_vessel_name_prefers_reported_value_then_forward_fill_then_backfill(run):
    reported_names = {
        ("1", -SECONDS_PER_DAY): None,
        ("1", 0): "@ @",
        ("1", 1): " own ",
        ("1", 9 * SECONDS_PER_DAY): "",
        ("2", 0): "@",
    }
    rows = [
        report(mmsi, second, vessel_name=name)
        for (mmsi, second), name in reported_names.items()
    ]
    name_history = [(at(0), "B"), (at(0), "A"), (at(5), "C"), (at(6), "@"), (None, "D")]
    statics = [
        {"mmsi": "1", "reported_at": reported_at, "vessel_name": name}
        for reported_at, name in name_history
    ]
    actual = [row[4:] for row in run("fill_vessel_names", rows, vessel_statics=statics)]
    assert actual == [
        ("A", "later"),
        ("A", "earlier"),
        (" own ", "own"),
        ("C", "earlier"),
        (None, "none"),
    ]


def test_each_cleaning_funnel_stage_drops_expected_row(run):
    rejected_rows = [
        report(None, 0),
        report("1", 1, sog=0.4),
        report("1", 0),
        report("1", 70, 90_000),
    ]
    rows = [
        report("1", 0),
        report("1", 60),
        *rejected_rows,
        report("1", SECONDS_TO_MIDNIGHT, sog=float("nan")),
        report("1", 0, ts=None),
    ]
    assert run("daily_cleaning_funnel", rows) == [
        (TODAY, 6, 5, 4, 3, 2, 1, NOON_BIN, NOON_BIN + 2),
        (TOMORROW, 1, 1, 0, 0, 0, 0, None, None),
    ]


def test_daily_distance_excludes_segments_spanning_long_gaps_or_midnight(run):
    track = [(-7202, 0, 2.0), (-3602, 100, 4.0), (-1, 300, 9.0), (0, 310, 1.0)]
    rows = [
        report("1", SECONDS_TO_MIDNIGHT + second, north_m, sog=sog)
        for second, north_m, sog in track
    ]
    assert run("vessel_daily_summary", rows) == [
        (
            "1",
            TODAY,
            3,
            at(SECONDS_TO_MIDNIGHT - 7202),
            at(SECONDS_TO_MIDNIGHT - 1),
            5.0,
            9.0,
            approx(100),
        ),
        (
            "1",
            TOMORROW,
            1,
            at(SECONDS_TO_MIDNIGHT),
            at(SECONDS_TO_MIDNIGHT),
            1.0,
            1.0,
            0,
        ),
    ]


def test_reporting_gap_exceeds_ten_minutes_and_starts_at_smallest_position_on_tie(run):
    track = [(-700, 0), (-100, 500), (-100, 0), (3500, 1852)]
    rows = [
        report("1", SECONDS_TO_MIDNIGHT + second, north_m, sog=None)
        for second, north_m in track
    ]
    actual = run("reporting_gaps", rows)
    assert actual == [
        (
            "1",
            at(SECONDS_TO_MIDNIGHT - 100),
            *place(),
            at(SECONDS_TO_MIDNIGHT + 3500),
            3600,
            approx(1852),
            approx(1),
        )
    ]


def test_slowdown_requires_both_thresholds_and_excludes_current_timestamp(run):
    speeds = {
        "at the ratio": (10, 5.5),
        "at the drop": (8, 4),
        "high ratio": (10, 5.6),
        "small drop": (7.9, 4),
    }
    rows = [
        report(mmsi, SECONDS_TO_MIDNIGHT + second, sog=float(sog))
        for mmsi, (before, after) in speeds.items()
        for second, sog in ((-600, before), (0, 60), (600, after))
    ]
    assert run("sudden_slowdowns", rows) == [
        ("at the drop", at(SECONDS_TO_MIDNIGHT), 8, 4, 4, 0.5),
        ("at the ratio", at(SECONDS_TO_MIDNIGHT), 10, 5.5, 4.5, 0.55),
    ]
