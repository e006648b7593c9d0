"""Tests for give-way duties and avoiding actions in standard two-vessel encounters."""

import pytest

from searoom.encounters.giving_way import avoiding_actions
from tests.builders import collect_records, report, table, make_straight_track

APPROACH_SECONDS = range(-180, 1, 20)


@pytest.mark.parametrize(
    ("course", "knots", "situation", "duties"),
    [
        (270, 10, "crossing", ("give_way", "stand_on")),
        (90, 10, "crossing", ("stand_on", "give_way")),
        (180, 10, "head_on", ("give_way", "give_way")),
        (350, 15, "overtaking", ("stand_on", "give_way")),
        (10, 5, "overtaking", ("give_way", "stand_on")),
    ],
)
def test_assigns_duties_in_encounters_with_northbound_vessel(
    spark, course, knots, situation, duties
):
    reports_df = table(
        spark,
        make_straight_track("1", APPROACH_SECONDS, 0)
        + make_straight_track("2", APPROACH_SECONDS, course, knots),
    )
    actual = collect_records(
        avoiding_actions(reports_df), "mmsi", "situation", "duty", "action"
    )
    assert actual == [
        (mmsi, situation, duty, "held_on") for mmsi, duty in zip("12", duties)
    ]


@pytest.mark.parametrize(
    ("second", "changes", "action"),
    [
        (-60, {"cog": 20.0}, "turned_starboard"),
        (-60, {"cog": 340.0}, "turned_port"),
        (-60, {"cog": 19.9, "sog": 7.5}, "slowed"),
        (-60, {"sog": 0.2}, "slowed"),
        (-60, {"cog": 360.0, "sog": 0.0}, "slowed"),
        (-60, {"cog": 360.0}, "kept_speed"),
        (-60, {"sog": 102.3}, "unheard"),
        (5, {"cog": 90.0}, "unheard"),
    ],
)
def test_action_requires_significant_change_before_closest_approach(
    spark, second, changes, action
):
    initial_reports = make_straight_track(
        "1", range(-120, -119), 0
    ) + make_straight_track("2", range(-120, -119), 270)
    reports_df = table(
        spark, [*initial_reports, *initial_reports, report("1", second, **changes)]
    )
    assert collect_records(avoiding_actions(reports_df), "mmsi", "action") == [
        ("1", action),
        ("2", "unheard"),
    ]


def test_turn_angles_use_all_courses_with_same_timestamp(spark):
    initial_reports = make_straight_track(
        "1", range(-120, -119), 0
    ) + make_straight_track("2", range(-120, -119), 270)
    reports_df = table(
        spark,
        [*initial_reports, *(report("1", -60, cog=cog) for cog in (0.0, 40.0, 355.0))],
    )
    assert collect_records(
        avoiding_actions(reports_df), "mmsi", "starboard_turn", "port_turn"
    ) == [("1", 40, 5), ("2", None, None)]
