"""Tests for the physical plan properties that determine performance at scale."""

import re
from unittest.mock import patch

import pytest

from searoom import catalog
from searoom.encounters import pairs
from searoom.learning import collisions
from searoom.operators import proximity, skew
from searoom.operators.intervals import TimeInterval
from searoom.plans import store
from searoom.settings import Period, Settings
from searoom.tracks import cleaning
from tests.builders import SECONDS_PER_DAY, NOON, report, table


@pytest.fixture
def final_plan(capsys):
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def plan_of(spark, data_dir, configured, final_plan):
    def get_query_plan(name):
        with configured({"spark.sql.maxMetadataStringLength": 10_000}):
            return final_plan(catalog.queries()[name](spark, data_dir))

    return get_query_plan


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "dedup_positions",
        "remove_jumps",
        "remove_jumps_anchored",
        "track_segments",
        "vessel_daily_summary",
        "simplify_tracks",
        "smooth_tracks",
        "geofence_areas",
    ],
)
def test_track_queries_shuffle_once(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


def test_nearest_vessel_aggregates_pairs_without_sorting(plan_of):
    post_join_plan = plan_of("nearest_vessel").split("SortMergeJoin [cell")[0]
    assert "HashAggregate" in post_join_plan
    assert "Sort" not in post_join_plan and "ObjectHashAggregate" not in post_join_plan


@pytest.mark.parametrize(
    "name",
    [
        "encounter_scores",
        "rank_encounters",
        "closest_approach",
        "encounter_hotspots",
        "vessel_encounter_profile",
    ],
)
def test_query_does_not_repeat_hot_key_detection_or_cleaning(spark, data_dir, name):
    with (
        patch.object(skew, "_as_hot_keys", wraps=skew._as_hot_keys) as hot_keys_spy,
        patch.object(
            cleaning, "by_vessel_day", wraps=cleaning.by_vessel_day
        ) as cleaning_spy,
    ):
        catalog.queries()[name](spark, data_dir)
    assert (hot_keys_spy.call_count, cleaning_spy.call_count) == (2, 1)


def test_parsing_does_not_shuffle(plan_of):
    assert count_shuffles(plan_of("parse_reports")) == 0


def test_skewed_cells_add_no_shuffle_to_pair_join(plan_of, monkeypatch):
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", 8)
    plan = plan_of("close_pairs_worldwide")
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 2)
    assert re.search(r"SortMergeJoin \[cell#\w+, tile", plan)


def test_second_scan_for_skewed_days_pushes_down_mmsi_filter(plan_of, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_REPORTS", 60)
    scans = [
        line for line in plan_of("remove_jumps").splitlines() if "FileScan" in line
    ]
    assert ["In(mmsi," in scan for scan in scans] == [False, True]


def test_pair_join_reuses_scan_and_exchange_for_both_sides(plan_of):
    plan = plan_of("close_pairs_worldwide")
    assert (
        plan.count("FileScan"),
        count_shuffles(plan),
        plan.count("ReusedExchange"),
    ) == (1, 2, 1)
    assert "SortMergeJoin [cell" in plan


def test_scan_pushes_down_validity_filters_and_prunes_unused_columns(plan_of):
    (scan,) = (
        line
        for line in plan_of("encounter_episodes").splitlines()
        if "FileScan" in line
    )
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert all(
        f"GreaterThanOrEqual({name}," in pushed_filters
        for name in ("ts", "latitude", "longitude", "sog")
    )
    assert "cog" not in read_schema and "received_at" not in read_schema


def test_evidence_scan_pushes_down_time_range_filter(plan_of):
    (scan,) = (
        line for line in plan_of("speed_behavior").splitlines() if "FileScan" in line
    )
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan


@pytest.mark.parametrize(
    ("max_rows", "join"), [(3000, "BroadcastHashJoin"), (2999, "SortMergeJoin")]
)
def test_stored_events_are_broadcast_only_within_row_limit(
    spark, monkeypatch, final_plan, max_rows, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_rows)
    events = spark.range(1000).selectExpr(
        "string(id) AS mmsi", "timestamp_seconds(id) AS event_ts"
    )
    assert join in final_plan(
        TimeInterval("event_ts", 600, 600).join_stored(
            events, events.toDF("mmsi", "ts")
        )
    )


def test_detection_prunes_partitions_outside_period(spark, tmp_path, final_plan):
    positions = store.with_event_date(
        table(
            spark,
            [report(mmsi, day * SECONDS_PER_DAY) for day in range(3) for mmsi in "12"],
        )
    )
    positions.write.partitionBy("event_date").parquet(f"{tmp_path}/positions")
    settings = Settings(period=Period(NOON.date(), NOON.date()))
    plan = final_plan(
        pairs.detect(
            store.read_reports(spark, f"{tmp_path}/positions", settings.period),
            settings,
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)


@pytest.mark.parametrize("operation", [TimeInterval.join, TimeInterval.prune])
def test_interval_join_splits_skewed_partition(
    spark, configured, final_plan, operation
):
    reports = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS mmsi",
        "timestamp_seconds(0) AS ts",
        "sqrt(id) AS sog",
    )
    events = spark.range(1000).selectExpr(
        "string(id) AS mmsi", "timestamp_seconds(0) AS event_ts"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(skew_join_conf):
        assert "skew=true" in final_plan(
            operation(TimeInterval("event_ts", 600, 600), events, reports)
        )


@pytest.mark.parametrize("n_events", [30, 90])
def test_evidence_sort_partition_count_scales_with_input_size(
    spark, monkeypatch, final_plan, n_events
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20, raising=False)
    vessels = spark.range(2 * n_events).selectExpr(
        "id div 2 AS incident_id",
        "string(id) AS mmsi",
        f"timestamp_seconds({int(NOON.timestamp())}) AS event_ts",
    )
    feed = table(
        spark,
        [
            report(str(mmsi), second)
            for mmsi in range(2 * n_events)
            for second in range(10)
        ],
    )
    plan = final_plan(collisions.build_event_features(vessels, feed))
    window_input_plan = plan.rsplit("Window", 1)[1]
    assert (
        int(
            re.search(r"hashpartitioning\(incident_id#\w+, (\d+)\)", window_input_plan)[
                1
            ]
        )
        >= n_events
    )
    assert len(re.findall(r"Sort \[incident_id#\w+ ASC NULLS FIRST, second", plan)) == 2
