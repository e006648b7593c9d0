"""Tests that hot keys are detected and spread across tasks, and that skew handling does not change results."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from searoom import catalog
from searoom.incidents import trajectories
from searoom.operators import proximity, ranking, skew
from searoom.tracks import cleaning, following, scan
from tests.builders import make_incident, place, collect_records, report, table
from tests.comparing import assert_same_rows, run_reference_query


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: key 0 has 20,000 rows, key 1 has 10,000, and 30,000 other keys have one each."""
    return spark.range(60_000).select(
        "id", expr("if(id < 30000, id div 20000, id)").alias("key")
    )


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the skew thresholds so the busier half of a small sample is hot and nothing qualifies for broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(cleaning, "FLOOD_REPORTS", 60)
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", 8)


def count_rows_per_partition(df):
    return Counter(collect_records(df.withColumn("task", spark_partition_id()), "task"))


def test_finds_hot_keys_and_estimates_shard_counts(lopsided):
    shards_by_key = dict(
        collect_records(
            skew.find_hot_keys(lopsided, skew.SkewLimit(col("key"), 1000)).listed,
            "hot_key",
            "shards",
        )
    )
    assert shards_by_key == {0: pytest.approx(20, abs=3), 1: pytest.approx(10, abs=2)}
    assert (
        skew.find_hot_keys(lopsided, skew.SkewLimit(col("key"), 50_000)).listed is None
    )


def test_profiling_applies_each_skew_limit_independently(lopsided):
    limits = [
        skew.SkewLimit(col("key"), 1000),
        skew.SkewLimit(col("key"), 15_000),
        skew.SkewLimit(col("id"), 1000),
    ]
    strict, lenient, unique = skew.profile_hot_keys(lopsided, *limits)
    assert collect_records(strict.listed, "hot_key") == [(0,), (1,)]
    assert collect_records(lenient.listed, "hot_key", "shards") == [(0, 2)]
    assert unique.listed is None


def test_max_hot_keys_applies_per_skew_limit(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    by_parity, by_key = skew.profile_hot_keys(
        lopsided, skew.SkewLimit(col("id") % 2, 1000), skew.SkewLimit(col("key"), 1000)
    )
    assert (
        collect_records(by_parity.listed, "hot_key")
        == collect_records(by_key.listed, "hot_key")
        == [(0,), (1,)]
    )


def test_keys_beyond_max_hot_keys_keep_all_rows(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    hot_keys = skew.find_hot_keys(lopsided, skew.SkewLimit(col("key"), 1000))
    result_df = hot_keys.treat(
        lopsided, lambda hot_df: hot_df.withColumn("id", lit(-1))
    )
    assert result_df.count() == 60_000
    assert collect_records(
        result_df.filter("id < 0").groupBy("key").count(), "key", "count"
    ) == [(0, 20_000)]


@pytest.mark.parametrize(
    "name",
    [
        "remove_jumps",
        "track_segments",
        "detect_close_pairs",
        "encounter_features",
        "passes_near_stationary",
        "incident_witnesses",
        "area_visits",
        "close_pairs_worldwide",
        "closest_approach",
        "avoiding_actions",
        "meetings_at_sea",
        "nearest_vessel",
        "track_arrows",
    ],
)
def test_query_matches_reference_sql_with_many_hot_keys(
    spark, data_dir, low_limits, name
):
    assert_same_rows(
        catalog.queries()[name](spark, data_dir), run_reference_query(data_dir, name)
    )


def test_anchored_cleaning_is_unchanged_with_many_skewed_days(spark, data_dir, request):
    query = catalog.queries()["remove_jumps_anchored"]
    expected = query(spark, data_dir).toArrow()
    request.getfixturevalue("low_limits")
    assert_same_rows(query(spark, data_dir), expected)


def test_measure_steps_spreads_skewed_day_across_partitions(
    spark, low_limits, tiny_batches
):
    skewed_df = table(
        spark,
        [
            report("1", second, north_m)
            for second in range(0, 6000, 20)
            for north_m in (0, 9000)
        ],
    )
    partition_sizes = count_rows_per_partition(cleaning.measure_steps(skewed_df))
    assert partition_sizes.total() == 600
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_measure_steps_spreads_identical_timestamps_across_partitions(
    spark, low_limits, tiny_batches
):
    steps_df = cleaning.measure_steps(
        table(spark, [report("1", 0, north_m) for north_m in range(600)] * 2)
    )
    assert max(count_rows_per_partition(steps_df).values()) < 600 / 3
    assert collect_records(steps_df, "segment_distance_m") == [
        (None,),
        *[(pytest.approx(1.0),)] * 599,
    ]


def test_anchored_cleaning_spreads_skewed_day_across_partitions(
    spark, low_limits, tiny_batches
):
    skewed_df = table(
        spark,
        [
            report("1", second, north_m)
            for second in range(0, 40_000, 50)
            for north_m in (0, 9000)
        ],
    )
    with patch.object(scan, "map_batches", wraps=scan.map_batches) as map_batches_spy:
        assert following.remove_jumps_anchored(skewed_df).count() == 800
    assert (
        max(
            max(count_rows_per_partition(call.args[0]).values(), default=0)
            for call in map_batches_spy.call_args_list
        )
        < 1600 / 3
    )


def test_trajectory_labels_spread_identical_timestamps_across_partitions(
    spark, tiny_batches
):
    reports_df = table(spark, [report("1", 0, north_m) for north_m in range(600)] * 2)
    with patch.object(
        ranking, "_before_range", wraps=ranking._before_range
    ) as before_range_spy:
        labels_df = trajectories.labels(
            table(spark, [make_incident(1, 0, "1", None)], "incidents"), reports_df
        )
    assert collect_records(labels_df, "idx", "latitude") == [
        (idx, place(idx // 2)[0]) for idx in (0, 400, 800, 1199)
    ]
    assert (
        max(count_rows_per_partition(before_range_spy.call_args.args[0]).values())
        < 600 / 3
    )


def test_pair_vessels_spreads_hot_cell_across_partitions(
    spark, monkeypatch, tiny_batches
):
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", 5)
    partition_sizes = count_rows_per_partition(
        proximity.pair_vessels(
            table(spark, [report(str(n), 0) for n in range(200)]), 100, 30
        )
    )
    assert partition_sizes.total() == 200 * 199 / 2
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_self_join_salting_splits_hot_keys_across_tiles(lopsided):
    hot_keys_df = skew.find_hot_keys(lopsided, skew.SkewLimit(col("key"), 1000)).listed
    tile_sizes_df = (
        skew.salt_for_self_join(lopsided, "key", hot_keys_df, ["id"])
        .groupBy("key", "tile")
        .count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 2500
    assert tile_sizes_df.filter("key > 1").agg(F.sum("count")).first()[0] == 30_000
