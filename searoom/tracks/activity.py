"""Feed quality metrics and daily vessel activity derived from tracks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    lead,
    min_by,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from searoom.functions.clock import (
    DAY,
    MINUTE,
    seconds_between,
    slot_start,
    time_slot,
    utc_date,
)
from searoom.functions.geo import haversine_m, speed_knots
from searoom.functions.validity import has_required_fields, is_moving
from searoom.operators.timeline import drop_context, assign_time_blocks
from searoom.settings import DEFAULTS, SpeedChangeLimits, Settings
from searoom.tracks.cleaning import jump_reason, measure_steps, with_steps

TIME_BIN_SECONDS = 30
# Round mean speeds to this many decimals so that summation order cannot affect threshold comparisons.
SPEED_DECIMALS = 9


def cleaning_funnel(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows of the unfiltered feed that remain after each cleaning stage, per day."""
    event_date = utc_date("ts").alias("event_date")
    raw_stats = (
        feed.dropna(subset="ts")
        .groupBy(event_date)
        .agg(
            F.count("*").alias("n_rows"),
            count_if(has_required_fields()).alias("n_located"),
            count_if(is_moving(settings.speeds)).alias("n_moving"),
        )
    )
    steps = measure_steps(feed.filter(is_moving(settings.speeds)))
    valid_time_bin = when(
        jump_reason(settings.jumps).isNull(), time_slot("ts", TIME_BIN_SECONDS)
    )
    cleaned_stats = (
        steps.withColumn("kept_bin", valid_time_bin)
        .groupBy(event_date)
        .agg(
            F.count("*").alias("n_distinct"),
            F.count("kept_bin").alias("n_kept"),
            # Jump removal always retains a vessel's first position of the day.
            count_distinct("mmsi").alias("n_vessels"),
            F.min("kept_bin").alias("min_time_bin"),
            F.max("kept_bin").alias("max_time_bin"),
        )
    )
    return raw_stats.join(cleaned_stats, "event_date", "left").fillna(
        0, ["n_distinct", "n_kept", "n_vessels"]
    )


def daily_summary(tracks: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Aggregate tracks by vessel and day. Distance sailed excludes steps longer than `max_gap_seconds`."""
    step_distance = when(
        col("time_gap_seconds") <= max_gap_seconds, col("segment_distance_m")
    ).otherwise(0.0)
    return (
        with_steps(tracks)
        .groupBy("mmsi", "day")
        .agg(
            utc_date(F.min("ts")).alias("event_date"),
            F.count("*").alias("n_points"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg("sog").alias("avg_sog"),
            F.max("sog").alias("max_sog"),
            F.sum(step_distance).alias("sailed_m"),
        )
        .drop("day")
    )


def find_reporting_gaps(reports: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Find each vessel's reporting gaps longer than `threshold_seconds`, with the distance moved during each.

    Such a gap cannot fit inside a time slot of that length, so only each slot's first and last positions are sorted.
    Ties within a second are broken by the smallest latitude, then longitude.
    """
    position = struct("ts", "latitude", "longitude")
    slot_bounds = reports.groupBy(
        "mmsi", time_slot("ts", threshold_seconds).alias("slot")
    ).agg(
        F.min(position).alias("opening"),
        min_by(position, struct(-unix_seconds("ts"), "latitude", "longitude")).alias(
            "start"
        ),
    )
    return (
        slot_bounds.withColumn(
            "end", lead("opening").over(Window.partitionBy("mmsi").orderBy("slot"))
        )
        .select(
            "mmsi",
            col("start.ts").alias("start_ts"),
            col("start.latitude").alias("start_latitude"),
            col("start.longitude").alias("start_longitude"),
            col("end.ts").alias("end_ts"),
            seconds_between("start.ts", "end.ts").alias("gap_seconds"),
            haversine_m(
                "start.latitude", "start.longitude", "end.latitude", "end.longitude"
            ).alias("distance_m"),
        )
        .filter(col("gap_seconds") > threshold_seconds)
        .withColumn("implied_speed_knots", speed_knots("distance_m", "gap_seconds"))
    )


def find_slowdowns(
    reports: DataFrame,
    minutes: int = 10,
    limits: SpeedChangeLimits = DEFAULTS.aftermath,
) -> DataFrame:
    """Find minute boundaries where a vessel's mean speed drops sharply, comparing the `minutes` before and after.

    Reports exactly on the boundary are excluded from both windows, so each minute is aggregated in two
    parts: its first second (`head`) and the remaining seconds (`rest`).
    """
    is_minute_start = col("ts") == slot_start("ts", MINUTE)
    per_minute = reports.groupBy(
        "mmsi", slot_start("ts", MINUTE).alias("minute_start")
    ).agg(
        F.sum(when(is_minute_start, col("sog")).otherwise(0.0)).alias("head_sum"),
        F.sum(when(~is_minute_start, col("sog")).otherwise(0.0)).alias("rest_sum"),
        count_if(is_minute_start).alias("head_count"),
        count_if(~is_minute_start).alias("rest_count"),
    )
    window_spec = Window.partitionBy("mmsi", "block").orderBy("minute")

    def rolling_mean_sog(
        head_range: tuple[int, int], rest_range: tuple[int, int]
    ) -> Column:
        total, count = (
            zeroifnull(
                F.sum(f"head_{metric}").over(window_spec.rangeBetween(*head_range))
            )
            + zeroifnull(
                F.sum(f"rest_{metric}").over(window_spec.rangeBetween(*rest_range))
            )
            for metric in ("sum", "count")
        )
        return try_divide(total, count)

    rolling_means = (
        assign_time_blocks(
            per_minute, "minute_start", DAY, minutes * MINUTE, minutes * MINUTE
        )
        .withColumn("minute", time_slot("minute_start", MINUTE))
        .withColumn(
            "before",
            rolling_mean_sog(head_range=(-minutes, -1), rest_range=(-minutes, -1)),
        )
        .withColumn(
            "after",
            rolling_mean_sog(head_range=(1, minutes), rest_range=(0, minutes - 1)),
        )
    )
    metrics = {
        "avg_sog_before": col("before"),
        "avg_sog_after": col("after"),
        "sog_drop": col("before") - col("after"),
        "sog_ratio": try_divide("after", "before"),
    }
    return (
        drop_context(rolling_means)
        .select(
            "mmsi",
            "minute_start",
            *(
                F.round(expr, SPEED_DECIMALS).alias(name)
                for name, expr in metrics.items()
            ),
        )
        .filter(
            (col("sog_drop") >= limits.slowdown_knots)
            & (col("sog_ratio") <= limits.slowdown_ratio)
        )
    )
