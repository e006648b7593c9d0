"""Linear interpolation of vessel positions between reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    lead,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from searoom.functions.clock import DAY, MINUTE, seconds_between
from searoom.operators.timeline import drop_context, assign_time_blocks
from searoom.tracks.cleaning import FIX, POSITION_KEY

MAX_LEG_SECONDS = 300


def build_legs(tracks: DataFrame) -> DataFrame:
    """Split tracks into legs that cover every second with a reported or interpolated position.

    Returns `mmsi`, `ts` and a `leg` struct spanning from a report to one second before the next.
    If the gap exceeds `MAX_LEG_SECONDS` or the step crosses the antimeridian, the leg is one second long.
    """
    blocks = assign_time_blocks(
        tracks.select(POSITION_KEY), "ts", DAY, look_back=0, look_ahead=MAX_LEG_SECONDS
    )
    window = Window.partitionBy("mmsi", "block").orderBy("ts")
    rows = blocks.withColumns({f"next_{name}": lead(name).over(window) for name in FIX})

    gap = seconds_between("ts", "next_ts")
    lat_delta, lon_delta = (
        zeroifnull(col(f"next_{axis}") - col(axis))
        for axis in ("latitude", "longitude")
    )
    leg_seconds = when(
        (gap <= MAX_LEG_SECONDS) & (F.abs(lon_delta) <= 180), gap
    ).otherwise(1)
    leg = struct(
        unix_seconds("ts").alias("first_second"),
        (unix_seconds("ts") + leg_seconds - 1).alias("last_second"),
        "latitude",
        "longitude",
        lat_delta.alias("north"),
        lon_delta.alias("east"),
    )
    return drop_context(rows).select("mmsi", "ts", leg.alias("leg"))


def position_at(leg: Column, epoch_second: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude interpolated along `leg` at `epoch_second`."""
    fraction = (epoch_second - leg.first_second) / (
        leg.last_second - leg.first_second + 1
    )
    return leg.latitude + leg.north * fraction, leg.longitude + leg.east * fraction


def resample(tracks: DataFrame, interval_seconds: int = MINUTE) -> DataFrame:
    """Resample tracks at a fixed, epoch-aligned interval, skipping timestamps that no leg covers."""
    leg = col("leg")
    epoch_second = col("tick") * interval_seconds
    first_tick = ceil(leg.first_second / interval_seconds)
    last_tick = floor(leg.last_second / interval_seconds)
    latitude, longitude = position_at(leg, epoch_second)
    return (
        build_legs(tracks)
        .filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .select(
            "mmsi",
            timestamp_seconds(epoch_second).alias("ts"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            (epoch_second != leg.first_second).alias("interpolated"),
        )
    )
