"""Features describing vessel behaviour before and after each candidate.

Features are computed from raw moving reports, including duplicates and GPS jumps. Passing
precomputed `hot_keys` avoids an extra scan of the reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, try_divide, when

from searoom.encounters.candidates import (
    CANDIDATE_COLUMNS,
    CANDIDATE_KEY,
    DENSITY_COLUMNS,
    materialize_candidate_keys,
    add_contact_features,
)
from searoom.functions.clock import HOUR
from searoom.functions.columns import ColumnOrName, column
from searoom.functions.geo import haversine_m
from searoom.functions.validity import is_moving, is_stationary
from searoom.operators.intervals import TimeInterval
from searoom.operators.pairing import explode_by_vessel
from searoom.operators.skew import HotKeys
from searoom.operators.timeline import look_up_as_of
from searoom.settings import DEFAULTS, SpeedChangeLimits, Settings, SpeedRange
from searoom.sources.workspace import materialize, materialize_with_ids
from searoom.tracks.activity import SPEED_DECIMALS
from searoom.tracks.cleaning import find_hot_vessel_days

SPEED_COLUMNS = [
    "points_before_10m",
    "points_after_10m",
    "avg_sog_before_10m",
    "avg_sog_after_10m",
    "sog_drop_10m",
    "sog_after_before_ratio",
]
MOVEMENT_COLUMNS = ["point_count", "avg_sog", "bbox_distance_m"]

# Maps each `vessel_1_` / `vessel_2_` column suffix in the wide output to its source metric.
_VESSEL_FEATURES = {
    "points": "point_count",
    "movement_m": "bbox_distance_m",
    "avg_sog": "avg_sog",
    "avg_sog_before_10m": "avg_sog_before_10m",
    "avg_sog_after_10m": "avg_sog_after_10m",
    "sog_drop_10m": "sog_drop_10m",
    "sog_after_before_ratio": "sog_after_before_ratio",
    "points_before_10m": "points_before_10m",
    "points_after_10m": "points_after_10m",
}
FEATURE_COLUMNS = [
    *(f"vessel_{side}_{name}" for side in (1, 2) for name in _VESSEL_FEATURES),
    "close_event_count",
    "close_duration_seconds",
    *DENSITY_COLUMNS,
]
_VESSEL_TIME_KEY = ["mmsi", "collision_ts"]


def compute_speed_features(
    candidates: DataFrame,
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the `SPEED_COLUMNS` for each vessel, returning two rows per candidate.

    Reports in the same second as the candidate are excluded from both the before and after windows.
    """
    candidate_keys = materialize_candidate_keys(candidates)
    report_stats = _preaggregate_reports(reports, settings.speeds, hot_keys)
    features = _aggregate_reports(
        candidate_keys,
        report_stats,
        settings.windows.speed_seconds,
        _speed_aggregations(settings),
    )
    return _join_candidate_keys(features, candidate_keys).select(
        *CANDIDATE_KEY, *_VESSEL_TIME_KEY, *SPEED_COLUMNS
    )


def compute_movement_features(
    candidates: DataFrame,
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the `MOVEMENT_COLUMNS` for each vessel, returning two rows per candidate.

    Movement is the diagonal of the positions' bounding box, not the path length.
    """
    candidate_keys = materialize_candidate_keys(candidates)
    report_stats = _preaggregate_reports(reports, settings.speeds, hot_keys)
    features = _aggregate_reports(
        candidate_keys,
        report_stats,
        settings.windows.movement_seconds,
        _movement_aggregations(settings),
    )
    return _join_candidate_keys(features, candidate_keys).select(
        *CANDIDATE_KEY, *_VESSEL_TIME_KEY, *MOVEMENT_COLUMNS
    )


def build_candidate_features(
    pairs: DataFrame,
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Derive candidates from the pairs and return one row per candidate with all `FEATURE_COLUMNS`."""
    candidates = materialize_with_ids(add_contact_features(pairs, settings.windows))
    report_stats = _preaggregate_reports(reports, settings.speeds, hot_keys)

    def build_vessel_features(side: int) -> list[Column]:
        offset = when(col("side") == side, col("seconds_from_event"))
        aggregations = _speed_aggregations(settings, offset) | _movement_aggregations(
            settings, offset
        )
        features = {
            name: when(count(offset) > 0, aggregations[source])
            for name, source in _VESSEL_FEATURES.items()
        }
        return [expr.alias(f"vessel_{side}_{name}") for name, expr in features.items()]

    reports_in_window = _join_reports_in_window(
        candidates, report_stats, settings.windows.report_reach_seconds
    )
    vessel_features = reports_in_window.groupBy("row_id").agg(
        *build_vessel_features(1), *build_vessel_features(2)
    )
    return candidates.join(vessel_features, "row_id").select(
        *CANDIDATE_COLUMNS, *FEATURE_COLUMNS
    )


def _aggregate_reports(
    candidates: DataFrame,
    report_stats: DataFrame,
    window_seconds: int,
    aggregations: dict[str, Column],
) -> DataFrame:
    """Aggregate each vessel's moving reports within `window_seconds` of the candidate, by `row_id` and `side`."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        _join_reports_in_window(candidates, report_stats, window_seconds)
        .groupBy("row_id", "side")
        .agg(*agg_exprs)
    )


def _join_reports_in_window(
    candidates: DataFrame, report_stats: DataFrame, window_seconds: int
) -> DataFrame:
    vessels = explode_by_vessel(candidates).select("row_id", "side", *_VESSEL_TIME_KEY)
    return TimeInterval(
        "collision_ts", window_seconds, window_seconds, min_slot=HOUR
    ).join_stored(vessels, report_stats)


def _preaggregate_reports(
    reports: DataFrame, speeds: SpeedRange, hot_keys: HotKeys | None
) -> DataFrame:
    """Return the count, speed sum and bounding box per moving report, or per second for hot vessel-days.

    The bounding box of a single report is a point, so its `north` and `east` are left null.
    """
    stat_exprs = {
        "n_reports": (lit(1), F.sum("n_reports")),
        "south": (col("latitude"), F.min("south")),
        "west": (col("longitude"), F.min("west")),
        "sog_sum": (col("sog"), F.sum("sog_sum")),
        "north": (lit(None).cast("double"), F.max("south")),
        "east": (lit(None).cast("double"), F.max("west")),
    }
    moving_reports = reports.filter(is_moving(speeds))
    per_report = moving_reports.select(
        "mmsi", "ts", *(expr.alias(name) for name, (expr, _) in stat_exprs.items())
    )
    aggregations = [agg_expr.alias(name) for name, (_, agg_expr) in stat_exprs.items()]
    return (hot_keys or find_hot_vessel_days(reports)).treat(
        per_report, lambda hot_rows: hot_rows.groupBy("mmsi", "ts").agg(*aggregations)
    )


def _join_candidate_keys(features: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    return explode_by_vessel(candidate_keys).join(features, ["row_id", "side"])


def _speed_aggregations(
    settings: Settings, offset: ColumnOrName = "seconds_from_event"
) -> dict[str, Column]:
    offset = column(offset)
    window_seconds = settings.windows.speed_seconds
    points_before, sog_before = _points_and_mean_sog(
        offset.between(-window_seconds, -1)
    )
    points_after, sog_after = _points_and_mean_sog(offset.between(1, window_seconds))
    ratio = when(
        sog_before > settings.aftermath.ratio_floor_knots, sog_after / sog_before
    )
    return {
        "points_before_10m": points_before,
        "points_after_10m": points_after,
        "avg_sog_before_10m": F.round(sog_before, SPEED_DECIMALS),
        "avg_sog_after_10m": F.round(sog_after, SPEED_DECIMALS),
        "sog_drop_10m": F.round(sog_before - sog_after, SPEED_DECIMALS),
        "sog_after_before_ratio": F.round(ratio, SPEED_DECIMALS),
    }


def _movement_aggregations(
    settings: Settings, offset: ColumnOrName = "seconds_from_event"
) -> dict[str, Column]:
    is_in_window = F.abs(offset) <= settings.windows.movement_seconds
    point_count, mean_sog = _points_and_mean_sog(is_in_window)
    bounds = (
        col("south"),
        col("west"),
        coalesce("north", "south"),
        coalesce("east", "west"),
    )
    south, west, north, east = (when(is_in_window, bound) for bound in bounds)
    return {
        "point_count": point_count,
        "avg_sog": mean_sog,
        "bbox_distance_m": haversine_m(
            F.min(south), F.min(west), F.max(north), F.max(east)
        ),
    }


def _points_and_mean_sog(condition: Column) -> tuple[Column, Column]:
    point_count = F.sum(when(condition, col("n_reports")).otherwise(0))
    return point_count, try_divide(F.sum(when(condition, col("sog_sum"))), point_count)


def disappears(limits: SpeedChangeLimits, prefix: str = "") -> Column:
    """Return whether the vessel was under way before the candidate and has no moving report after it. Never null."""
    was_under_way = coalesce(
        col(f"{prefix}avg_sog_before_10m") >= limits.under_way_knots, lit(False)
    )
    return was_under_way & col(f"{prefix}avg_sog_after_10m").isNull()


def classify_disappearances(
    candidates: DataFrame,
    feed: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Use the unfiltered feed to classify each vessel that seems to disappear after a candidate.

    `fate` is 'stopped' if the vessel reported being stationary, 'garbled' if it sent only invalid reports,
    and 'silent' if it sent no reports.
    """
    disappearances = compute_speed_features(
        candidates, feed, settings, hot_keys
    ).filter(disappears(settings.aftermath))
    disappearances = materialize(
        disappearances.select(*CANDIDATE_KEY, *_VESSEL_TIME_KEY)
    )
    event_keys = disappearances.select(_VESSEL_TIME_KEY).distinct()
    post_event_stats = (
        TimeInterval("collision_ts", before=-1, after=settings.windows.speed_seconds)
        .join_seconds(
            event_keys,
            feed,
            count("*").alias("n"),
            bool_or(is_stationary(settings.speeds)).alias("stopped"),
        )
        .groupBy(_VESSEL_TIME_KEY)
        .agg(
            F.sum("n").alias("n_reports_after"),
            when(bool_or("stopped"), "stopped").otherwise("garbled").alias("fate"),
        )
    )
    moving_reports = feed.filter(is_moving(settings.speeds)).select("mmsi", "ts")
    next_moving_reports = look_up_as_of(
        event_keys.toDF("mmsi", "ts"), moving_reports
    ).select(
        "mmsi", col("ts").alias("collision_ts"), col("later.ts").alias("next_moving_ts")
    )
    return (
        disappearances.join(post_event_stats, _VESSEL_TIME_KEY, "left")
        .join(next_moving_reports, _VESSEL_TIME_KEY)
        .fillna({"n_reports_after": 0, "fate": "silent"})
        .select(*CANDIDATE_KEY, "mmsi", "n_reports_after", "fate", "next_moving_ts")
    )
