"""Accuracy tests comparing approximate queries with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from searoom import catalog
from searoom.traffic import queries, sketches
from tests.builders import NOON, collect_records
from tests.comparing import connect, run_reference_query


def get_estimated_and_exact_vessel_counts(spark, data_dir):
    """Return estimated and exact vessel counts per cell and day, asserting that all other columns match exactly."""
    reference = connect(data_dir).sql(
        f"""SELECT floor(latitude / 0.05), floor(longitude / 0.05), label, count(*), count(DISTINCT mmsi)
        FROM (SELECT *, unnest([ts::DATE::TEXT, 'all']) AS label FROM ({catalog.sql("moving_reports")}))
        GROUP BY ALL ORDER BY ALL"""
    )
    density = queries.approx_traffic_density(spark, data_dir)
    row_pairs = list(
        zip(
            collect_records(density, *density.columns),
            reference.fetchall(),
            strict=True,
        )
    )
    assert all(actual[:4] == expected[:4] for actual, expected in row_pairs)
    return np.array([(actual[4], expected[4]) for actual, expected in row_pairs]).T


def test_low_cardinality_vessel_counts_are_nearly_exact(spark, data_dir):
    estimated, exact = get_estimated_and_exact_vessel_counts(spark, data_dir)
    assert (estimated >= 1).all() and (abs(estimated - exact) <= 2).all()


def test_high_cardinality_vessel_counts_are_within_error_bounds(spark, sample_dir):
    estimated, exact = get_estimated_and_exact_vessel_counts(spark, sample_dir(0.1))
    assert (abs(estimated - exact) <= np.maximum(2, 0.05 * exact)).mean() >= 0.99
    assert (abs(estimated - exact) <= np.maximum(3, 0.15 * exact)).all()


def test_heavy_hitters_include_all_frequent_senders_and_exclude_infrequent_ones(
    spark, sample_dir
):
    reference = connect(sample_dir(0.1)).sql(
        f"""SELECT received_at::DATE AS day, mmsi, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM ({catalog.sql("feed_reports")}) WHERE mmsi IS NOT NULL GROUP BY day, mmsi"""
    )
    senders = queries.approx_heavy_senders(spark, sample_dir(0.1))
    actual = {row[:2]: row[2:] for row in collect_records(senders, *senders.columns)}
    for day, mmsi, n_reports, day_reports in reference.fetchall():
        if (day, mmsi) in actual:
            assert n_reports >= 0.005 * day_reports
            assert actual[day, mmsi] == (
                day_reports,
                pytest.approx(n_reports, abs=0.005 * day_reports),
            )
        else:
            assert n_reports < 0.01 * day_reports


def test_merged_daily_sketches_count_each_vessel_once(spark):
    daily_ids = [
        spark.range(start, start + 100_000).withColumn("day", lit(day))
        for day, start in enumerate((0, 50_000))
    ]
    reports = (
        daily_ids[0]
        .union(daily_ids[1])
        .selectExpr(
            "string(id) mmsi",
            "timestamp_seconds(day * 86400) ts",
            "1d latitude",
            "1d longitude",
        )
    )
    actual = dict(
        collect_records(
            sketches.vessel_density(sketches.daily_vessel_sketches(reports)),
            "day_label",
            "approx_vessels",
        )
    )
    for label, expected in {
        "1970-01-01": 100_000,
        "1970-01-02": 100_000,
        "all": 150_000,
    }.items():
        assert abs(actual[label] - expected) <= 0.05 * expected


def test_quantiles_are_within_rank_error_bound(spark, sample_dir):
    segments = run_reference_query(sample_dir(0.01), "track_segments").to_pandas()
    sorted_values = {
        (day, name): sorted(rows[name].dropna())
        for day, rows in segments.groupby(segments.ts.dt.date)
        for name in sketches.STEP_MEASURES
    }
    actual = {
        row[:2]: row
        for row in queries.approx_segment_quantiles(spark, sample_dir(0.01)).collect()
    }
    assert {key: row.n_values for key, row in actual.items()} == {
        key: len(values) for key, values in sorted_values.items() if values
    }
    for key, row in actual.items():
        for name, quantile in sketches.QUANTILES.items():
            min_rank = math.floor((quantile - 0.002) * row.n_values)
            max_rank = math.ceil((quantile + 0.002) * row.n_values)
            assert sorted_values[key][max(min_rank, 1) - 1] <= row[name] * (1 + 1e-9)
            assert sorted_values[key][max_rank - 1] >= row[name] * (1 - 1e-9)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    mmsi_expr = """CASE WHEN id < 60000 THEN '0' WHEN id < 62000 THEN '' WHEN id < 62999 THEN '00'
        WHEN id < 200000 THEN string(id) END"""
    feed = (
        spark.range(200_500)
        .repartition(4)
        .select(expr(mmsi_expr).alias("mmsi"), lit(NOON).alias("received_at"))
    )
    actual = collect_records(
        sketches.find_heavy_hitters(feed), "mmsi", "day_reports", "approx_reports"
    )
    assert [row[:2] for row in actual] == [("", 200_000), ("0", 200_000)]
    assert abs(actual[0][2] - 2000) <= 1000 and abs(actual[1][2] - 60_000) <= 1000
