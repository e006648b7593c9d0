"""Tests for incident profiles and the nearest-neighbour search over earlier incidents."""

from unittest.mock import patch

import numpy as np
import pytest

from searoom.incidents import precedents
from tests.builders import make_incident, collect_records, report, table


def test_profile_uses_nearest_report_and_prefers_earlier_on_tie(spark):
    tracks = table(
        spark,
        [report("1", 0), report("2", -30, 100), report("2", 30, 300), report("3", 601)],
    )
    incidents = [
        make_incident(1, 0, "2", "1"),
        make_incident(2, 0, "1", "3"),
        make_incident(3, 0, "1", "1"),
        make_incident(4, None, "1", "2"),
    ]
    profiles = precedents.build_incident_profiles(
        table(spark, incidents, "incidents"), tracks
    )
    assert collect_records(profiles, "incident_id", "profile") == [
        (1, pytest.approx([100] * 11 + [300] * 10))
    ]


def test_nearest_precedents_match_brute_force_search(spark):
    rng = np.random.default_rng(1)
    vectors = np.abs(
        rng.normal(size=(500, 3)) @ rng.normal(size=(3, 21))
    ) * rng.lognormal(6, 2, (500, 1))
    vectors[400:] = vectors[0]
    seconds = 100 * rng.permutation(500)
    outcomes = rng.choice(["collision", "routine", "unclear"], 500)
    rows = zip(
        range(500), seconds.tolist(), outcomes.tolist(), vectors.tolist(), strict=True
    )
    profiles = spark.createDataFrame(
        rows, "incident_id long, second long, outcome string, profile array<double>"
    )

    expected = []
    for incident_id in range(500):
        candidate_ids = np.flatnonzero(
            (seconds < seconds[incident_id] - 1200) & (outcomes != "unclear")
        )
        rms_distances = np.sqrt(
            ((vectors[candidate_ids] - vectors[incident_id]) ** 2).mean(axis=1)
        ).round(3)
        expected += [
            (incident_id, *ranked)
            for ranked in enumerate(
                candidate_ids[np.argsort(rms_distances, kind="stable")[:5]], 1
            )
        ]
    assert (
        collect_records(
            precedents.find_nearest_precedents(profiles),
            "incident_id",
            "precedent_rank",
            "precedent_id",
        )
        == expected
    )


@pytest.mark.parametrize("n_tiles", [1, 3])
def test_skewed_cell_is_pruned_to_top_k_before_sorting(
    spark, monkeypatch, tiny_batches, n_tiles
):
    monkeypatch.setattr(precedents, "PROFILES_PER_TILE", 300 // n_tiles, raising=False)
    profiles = spark.range(300).selectExpr(
        "id AS incident_id",
        "2000 * id AS second",
        "'routine' AS outcome",
        "array_repeat(50d, 21) AS profile",
    )
    with patch.object(
        precedents, "top_per_group", wraps=precedents.top_per_group
    ) as ranking_spy:
        actual = collect_records(
            precedents.find_nearest_precedents(profiles),
            "incident_id",
            "precedent_rank",
            "precedent_id",
        )
    assert actual == [
        (incident_id, precedent_id + 1, precedent_id)
        for incident_id in range(300)
        for precedent_id in range(min(incident_id, 5))
    ]
    assert ranking_spy.call_args.args[0].count() <= 300 * 5 * n_tiles
