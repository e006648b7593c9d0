"""Forecast vessel positions a few minutes ahead.

The forecast is a learned linear blend of three velocity estimates: the reported speed and course, the
velocity over the last step, and the velocity over the last few steps. None of them uses future data.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    greatest,
    hypot,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    radians,
    struct,
    unix_seconds,
    when,
)

from searoom.functions.clock import (
    DAY,
    midnight,
    seconds_between,
    add_seconds,
    time_slot,
)
from searoom.functions.geo import (
    KNOT_M_PER_S,
    METRES_PER_DEGREE,
    signed_angle,
    velocity_m_per_s,
)
from searoom.functions.validity import has_course
from searoom.learning.classifier import TEST, TRAIN
from searoom.operators.intervals import TimeInterval
from searoom.operators.skew import broadcast_or_merge
from searoom.settings import DEFAULTS
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import POSITION_KEY
from searoom.tracks.interpolation import MAX_LEG_SECONDS, build_legs, position_at

HORIZON_SECONDS = 300
FORECAST_INTERVAL_SECONDS = 600
VELOCITY_ESTIMATES = ("reported", "last_step", "recent_steps")
# Initial weights for the fit, and the fallback when there is no training data.
DEAD_RECKONING_WEIGHTS = (1.0, 0.0, 0.0)

_RECENT_STEPS = 6
_IRLS_ITERATIONS = 3
# Errors below this many metres per second all get the same weight in the fit.
_NOISE_M_PER_S = 0.02


def forecast_positions(
    tracks: DataFrame,
    reports: DataFrame,
    first_test_day: date = DEFAULTS.first_test_day,
) -> DataFrame:
    """Forecast a position from each vessel's first report in every ten-minute interval.

    `reports` supplies the course, which `tracks` lacks. Training uses only data before `first_test_day`.
    """
    is_train = col("ts") < midnight(first_test_day)
    origins = materialize(_build_forecast_origins(tracks, reports))
    weights = fit_blend_weights(
        _build_training_examples(origins.filter(is_train), tracks.filter(is_train))
    )

    east, north = (
        _blend_estimates([col(name)[axis] for name in VELOCITY_ESTIMATES], weights)
        for axis in ("east", "north")
    )
    velocity_to_degrees = HORIZON_SECONDS / METRES_PER_DEGREE
    latitude = col("latitude") + north * velocity_to_degrees
    longitude = col("longitude") + east * velocity_to_degrees / cos(radians("latitude"))
    return origins.select(
        *POSITION_KEY,
        when(is_train, TRAIN).otherwise(TEST).alias("data_split"),
        greatest(lit(-90.0), least(latitude, lit(90.0))).alias("forecast_latitude"),
        (pmod(longitude + 180, lit(360.0)) - 180).alias("forecast_longitude"),
    )


def fit_blend_weights(examples: DataFrame) -> tuple[float, ...]:
    """Fit weights for `estimates` that minimise the absolute error against `actual`.

    Ordinary least squares would bias all forecast speeds low because of the few vessels that turn or stop.
    Iteratively reweighted least squares (IRLS) with inverse-error weights is robust to these outliers.
    """
    examples = materialize(examples)
    weights = DEAD_RECKONING_WEIGHTS
    if examples.filter(col("actual") != 0).isEmpty():
        return weights
    regression = LinearRegression(
        labelCol="actual",
        weightCol="trust",
        fitIntercept=False,
        regParam=1e-6,
        solver="normal",
    )
    for _ in range(_IRLS_ITERATIONS):
        error = F.abs(
            col("actual")
            - _blend_estimates(
                [col("estimates")[i] for i in range(len(VELOCITY_ESTIMATES))], weights
            )
        )
        columns = {
            "features": array_to_vector(col("estimates")),
            "trust": 1 / greatest(error, lit(_NOISE_M_PER_S)),
        }
        weights = tuple(
            regression.fit(examples.withColumns(columns))
            .coefficients.toArray()
            .tolist()
        )
    return weights


def _blend_estimates(estimates: list[Column], weights: tuple[float, ...]) -> Column:
    return reduce(operator.add, map(operator.mul, estimates, weights))


def _compute_velocity(start: Column, end: Column) -> Column:
    """Return the `east` and `north` velocity in m/s between two positions; null if the time gap or speed is too large."""
    seconds = seconds_between(start.ts, end.ts)
    east = (
        signed_angle(start.longitude, end.longitude)
        * cos(radians(start.latitude))
        * METRES_PER_DEGREE
        / seconds
    )
    north = (end.latitude - start.latitude) * METRES_PER_DEGREE / seconds
    is_valid = (seconds <= 2 * HORIZON_SECONDS) & (
        hypot(east, north) <= DEFAULTS.jumps.max_knots * KNOT_M_PER_S
    )
    return when(is_valid, struct(east.alias("east"), north.alias("north")))


def _build_forecast_origins(tracks: DataFrame, reports: DataFrame) -> DataFrame:
    """Select the reports to forecast from and add all `VELOCITY_ESTIMATES`. Null estimates fall back to the others."""
    position = struct("ts", "latitude", "longitude")
    vessel_day_window = Window.partitionBy("mmsi", time_slot("ts", DAY)).orderBy("ts")
    is_first_in_slot = ~time_slot("last.ts", FORECAST_INTERVAL_SECONDS).eqNullSafe(
        time_slot("ts", FORECAST_INTERVAL_SECONDS)
    )
    lag_columns = {
        "last": lag(position).over(vessel_day_window),
        "recent": lag(position, _RECENT_STEPS).over(vessel_day_window),
    }
    origins = materialize(
        tracks.select(*POSITION_KEY, "sog")
        .withColumns(lag_columns)
        .filter(is_first_in_slot)
    )
    reports_with_course = reports.filter(has_course()).join(
        broadcast_or_merge(origins), ["ts", "mmsi"], "semi"
    )
    courses = reports_with_course.groupBy("ts", "mmsi").agg(F.min("cog").alias("cog"))
    east, north = velocity_m_per_s("sog", "cog")
    estimates = {
        "reported": when(
            isnotnull("cog"), struct(east.alias("east"), north.alias("north"))
        ),
        "last_step": _compute_velocity(col("last"), position),
        "recent_steps": _compute_velocity(col("recent"), position),
    }
    zero_velocity = struct(lit(0.0).alias("east"), lit(0.0).alias("north"))
    return (
        origins.join(courses, ["ts", "mmsi"], "left")
        .withColumns(estimates)
        .select(
            *POSITION_KEY,
            *(
                coalesce(name, *VELOCITY_ESTIMATES, zero_velocity).alias(name)
                for name in VELOCITY_ESTIMATES
            ),
        )
    )


def _build_training_examples(origins: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build two examples, one per axis, for each origin with a known position at the forecast horizon."""
    target_seconds = unix_seconds("due")
    latitude, longitude = position_at(col("leg"), target_seconds)
    actual_position = struct(
        col("due").alias("ts"), latitude.alias("latitude"), longitude.alias("longitude")
    )
    forecast_inputs = origins.select(
        "mmsi",
        *VELOCITY_ESTIMATES,
        struct("ts", "latitude", "longitude").alias("start"),
        add_seconds("ts", HORIZON_SECONDS).alias("due"),
    )
    axis_examples = (
        struct(
            array(*(col(name)[axis] for name in VELOCITY_ESTIMATES)).alias("estimates"),
            col("truth")[axis].alias("actual"),
        )
        for axis in ("east", "north")
    )
    return (
        TimeInterval("due", before=MAX_LEG_SECONDS, after=0)
        .join(forecast_inputs, build_legs(tracks))
        .filter(col("leg.last_second") >= target_seconds)
        .withColumn("truth", _compute_velocity(col("start"), actual_position))
        .select(inline(array(*axis_examples)))
        .dropna(subset="actual")
    )
