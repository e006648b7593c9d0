"""Approximate aggregations using mergeable sketches, whose size stays bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from searoom.functions.clock import utc_date
from searoom.functions.geo import map_cell
from searoom.traffic.maps import COARSE_DEGREES, MAP_CELL

STEP_MEASURES = ["time_gap_seconds", "segment_distance_m", "implied_speed_knots"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^13 HyperLogLog buckets: a standard error of about 1.2%.
_VESSEL_SKETCH_BITS = 13
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Keeps the error in per-MMSI counts well under 0.1% of a day's reports.
_SENDERS_TRACKED = 4000


def daily_vessel_sketches(
    reports: DataFrame, degrees: float = COARSE_DEGREES
) -> DataFrame:
    """Return the report count and an HLL sketch of MMSIs per cell and day. Stored sketches can be merged later."""
    # Hash the MMSI because the sketch ignores empty strings.
    return reports.groupBy(*map_cell(degrees), utc_date("ts").alias("event_date")).agg(
        count("*").alias("n_reports"),
        hll_sketch_agg(xxhash64("mmsi"), _VESSEL_SKETCH_BITS).alias("vessels"),
    )


def vessel_density(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per cell for each day and across all days (labelled 'all')."""
    day_labels = array(col("event_date").cast("string"), lit("all"))
    return (
        daily_sketches.withColumn("day_label", explode(day_labels))
        .groupBy(*MAP_CELL, "day_label")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            hll_sketch_estimate(hll_union_agg("vessels")).alias("approx_vessels"),
        )
    )


def step_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate the daily median and upper quantiles of each metric for the steps between consecutive reports."""
    unpivoted = steps.withColumn("event_date", utc_date("ts")).unpivot(
        "event_date", STEP_MEASURES, "measure_name", "value"
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        unpivoted.dropna(subset="value")
        .groupBy("event_date", "measure_name")
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the MMSIs that account for roughly `min_share` or more of the reports received on a day.

    The threshold is 75% of `min_share`, so that sketch error does not cause false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_senders = call_function(
        "approx_top_k", col("mmsi"), lit(k), lit(max(_SENDERS_TRACKED, 20 * k))
    )
    return (
        feed.dropna(subset="mmsi")
        .groupBy(utc_date("received_at").alias("feed_date"))
        .agg(count("*").alias("day_reports"), top_senders.alias("busiest"))
        .select(
            "feed_date",
            "day_reports",
            inline("busiest").alias("mmsi", "approx_reports"),
        )
        .filter(col("approx_reports") >= threshold * col("day_reports"))
        .select("feed_date", "mmsi", "day_reports", "approx_reports")
    )
