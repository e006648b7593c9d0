"""Boundary value tests for every validation and scoring threshold."""

import pytest

from searoom.encounters import scoring
from tests.builders import at

DEFAULT_VESSEL_FEATURES = {
    "points": 2,
    "movement_m": 50.0,
    "avg_sog": 0.2,
    "avg_sog_before_10m": 10.0,
    "avg_sog_after_10m": 7.0,
    "sog_drop_10m": 3.0,
    "sog_after_before_ratio": 0.7,
}
DEFAULT_REPORT = {
    "vessel_name": "PLAIN",
    "ts": at(0),
    "latitude": 55.0,
    "longitude": 14.0,
}
# Baseline candidate that just passes validation and incurs no penalties.
PLAIN = {
    **{
        f"vessel_{side}_{name}": value
        for side in (1, 2)
        for name, value in DEFAULT_VESSEL_FEATURES.items()
    },
    **{
        f"{name}_{side}": value
        for side in (1, 2)
        for name, value in DEFAULT_REPORT.items()
    },
    "sog_1": 5.0,
    "sog_2": 5.02,
    "time_diff_seconds": 0,
    "close_event_count": 1,
    "close_duration_seconds": 0,
    "raw_close_event_count": 1,
    "raw_min_distance_m": 0.0,
}
MISSING_SOG_AFTER = dict.fromkeys(
    (
        "vessel_2_avg_sog_after_10m",
        "vessel_2_sog_drop_10m",
        "vessel_2_sog_after_before_ratio",
    )
)
BOTH_MAINTAIN_SPEED = {
    "vessel_1_sog_after_before_ratio": 0.8,
    "vessel_2_sog_after_before_ratio": 0.8,
}
CASES = {
    "verdict": [
        ({}, "valid"),
        ({"vessel_2_points": 1, "vessel_1_movement_m": 0.0}, "too_few_points"),
        ({"vessel_1_movement_m": 49.9}, "too_little_movement"),
        ({"vessel_2_avg_sog": 0.19}, "too_slow"),
        ({"close_event_count": 0}, "too_sparse"),
        ({"raw_close_event_count": 5000}, "valid"),
        ({"raw_close_event_count": 5001}, "too_dense"),
    ],
    "both_continue_after_collision": [
        (BOTH_MAINTAIN_SPEED, True),
        (BOTH_MAINTAIN_SPEED | MISSING_SOG_AFTER, None),
        (MISSING_SOG_AFTER, False),
    ],
    "one_vessel_disappears_after": [
        (MISSING_SOG_AFTER | {"vessel_2_avg_sog_before_10m": sog_before}, expected)
        for sog_before, expected in [(2.0, True), (1.99, False), (None, False)]
    ],
    "duplicate_penalty": [
        ({}, 0),
        ({"sog_2": 5.005}, 100_000),
        ({"sog_2": 5.0, "ts_2": at(1)}, 0),
        ({"sog_2": 5.0, "longitude_2": 14.000002}, 0),
    ],
    "long_close_penalty": [
        ({"close_duration_seconds": n}, penalty)
        for n, penalty in {300: 0, 301: 10, 900: 10, 901: 30, 1801: 80}.items()
    ],
    "raw_density_penalty": [
        ({"raw_close_event_count": n}, penalty)
        for n, penalty in {
            200: 0,
            201: 15,
            500: 15,
            501: 40,
            1000: 40,
            1001: 80,
        }.items()
    ],
    "post_collision_speed_penalty": [
        ({}, 0),
        (MISSING_SOG_AFTER | {"vessel_1_sog_drop_10m": 9.0}, -60),
        (BOTH_MAINTAIN_SPEED | {"vessel_1_sog_drop_10m": 4.0}, 80),
        ({"vessel_1_sog_drop_10m": 4.0}, -10),
        ({"vessel_2_sog_after_before_ratio": 0.55}, -10),
    ],
    "rescue_penalty": [
        ({"vessel_name_1": None, "vessel_name_2": name}, penalty)
        for name, penalty in {
            "XRESCUE 1": 150,
            "LIFEGUARD": 150,
            "Rescue": 0,
            None: 0,
        }.items()
    ],
    "service_vessel_penalty": [
        ({"vessel_name_1": name}, penalty)
        for name, penalty in {
            "SEAPILOT": 80,
            "KBV 1": 80,
            "SOUND SUPPORTER": 80,
            "pilot": 0,
        }.items()
    ],
    "score": [
        ({}, 0),
        ({"vessel_1_points": 1}, None),
        (
            MISSING_SOG_AFTER
            | {
                "raw_min_distance_m": 10.0,
                "time_diff_seconds": 20,
                "vessel_1_movement_m": 800.0,
                "close_duration_seconds": 500,
            },
            4 + 2 + 1 + 0.5 + 2 - 60,
        ),
    ],
}


@pytest.mark.parametrize("column", CASES)
def test_evaluate_candidates_at_threshold_boundaries(spark, column):
    features = spark.createDataFrame(
        [PLAIN, *(PLAIN | overrides for overrides, _ in CASES[column])]
    )
    actual = [
        row[0] for row in scoring.evaluate_candidates(features).select(column).collect()
    ]
    assert actual[1:] == [expected for _, expected in CASES[column]]
