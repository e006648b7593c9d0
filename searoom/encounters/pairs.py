"""Spatiotemporal joins that find close pairs of reports from different vessels."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from searoom.functions.clock import DAY, HOUR, MINUTE, slot_start, time_slot, utc_date
from searoom.functions.columns import difference, first_match
from searoom.functions.validity import in_period, is_moving, is_stationary
from searoom.operators.proximity import (
    hot_cell_limit,
    join_nearby,
    pair_vessels,
    pair_vessels_in_blocks,
    slot_seconds,
)
from searoom.operators.skew import estimate_task_count, profile_hot_keys
from searoom.settings import DEFAULTS, PairRule, Settings
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import (
    POSITION_KEY,
    hot_vessel_day_limit,
    remove_jumps,
    remove_jumps_in_blocks,
    prune_hot_vessel_days,
)

VESSEL_PAIR = ["mmsi_1", "mmsi_2"]
PAIR_KEY = ["mmsi_1", "ts_1", "mmsi_2", "ts_2"]
PAIR_SCHEMA = """event_date date,
    mmsi_1 string, vessel_name_1 string, ts_1 timestamp, latitude_1 double, longitude_1 double, sog_1 double,
    mmsi_2 string, vessel_name_2 string, ts_2 timestamp, latitude_2 double, longitude_2 double, sog_2 double,
    time_diff_seconds bigint, distance_m double,
    collision_ts timestamp, collision_latitude double, collision_longitude double"""
PAIR_COLUMNS = [field.split()[0] for field in PAIR_SCHEMA.split(",")]

# Time blocks default to one hour and shrink proportionally if the busiest hour exceeds this report count.
REPORTS_PER_BLOCK = 1_000_000


class TrafficDataset:
    """Reports of moving vessels, profiled for hot keys and cleaned once for reuse by downstream steps.

    With `store_tracks`, the cleaned tracks are materialized in the shared folder for plans that read them twice.
    """

    def __init__(
        self,
        reports: DataFrame,
        settings: Settings = DEFAULTS,
        store_tracks: bool = False,
    ) -> None:
        self.settings = settings
        self.reports = reports.filter(is_moving(settings.speeds))
        cell_limit = hot_cell_limit(
            settings.pairs.max_distance_m, settings.pairs.max_seconds
        )
        self.floods, self._crowded = profile_hot_keys(
            self.reports, hot_vessel_day_limit(), cell_limit
        )
        tracks = remove_jumps(self.reports, settings.jumps, self.floods)
        self.tracks = materialize(tracks) if store_tracks else tracks

    @property
    def tracks_in_period(self) -> DataFrame:
        """The tracks filtered to the study period."""
        return self.tracks.filter(in_period(self.settings.period))

    def close_pairs(self, all_days: bool = False) -> DataFrame:
        """Return close pairs (see `detect`) for the study period, or for every day if `all_days` is set."""
        rule = self.settings.pairs
        tracks = self.tracks if all_days else self.tracks_in_period
        conditions = _pair_conditions(rule)
        pairs = pair_vessels(
            tracks,
            rule.max_distance_m,
            rule.max_seconds,
            *conditions,
            crowded=self._crowded,
        )
        return _add_midpoint(pairs)

    def close_pairs_by_day(self) -> DataFrame:
        """Return the study period's close pairs, partitioned by time range so that writing needs no repartition.

        Cleaning, pairing and writing share a single shuffle, at the cost of extra scans of the reports.
        """
        rule = self.settings.pairs
        reports = self.reports.filter(in_period(self.settings.period))
        hourly_counts = (
            self.floods.part(reports)[0].groupBy(time_slot("ts", HOUR)).count()
        )
        n_reports, peak_count = (
            n or 0 for n in hourly_counts.agg(F.sum("count"), F.max("count")).first()
        )
        if self.floods.listed is not None:
            n_reports += 2 * DAY * self.floods.listed.count()
        slot_length = slot_seconds(rule.max_seconds)
        block_length = slot_length * max(
            1,
            HOUR
            * REPORTS_PER_BLOCK
            // max(peak_count, REPORTS_PER_BLOCK)
            // slot_length,
        )
        pruned = prune_hot_vessel_days(reports, self.floods)
        n_tasks = estimate_task_count(reports.sparkSession, n_reports)
        tracks = remove_jumps_in_blocks(
            pruned, self.settings.jumps, block_length, rule.max_seconds, n_tasks
        )
        pairs = pair_vessels_in_blocks(
            tracks,
            block_length,
            rule.max_distance_m,
            rule.max_seconds,
            *_pair_conditions(rule),
            crowded=self._crowded,
        )
        return _add_midpoint(pairs)


def _pair_conditions(rule: PairRule) -> list[Column]:
    return [time_slot("ts_1", DAY) == time_slot("ts_2", DAY), within_box(rule)]


def _add_midpoint(pairs: DataFrame) -> DataFrame:
    midpoint_columns = {
        "event_date": utc_date("ts_1"),
        "collision_ts": timestamp_seconds(
            floor((unix_seconds("ts_1") + unix_seconds("ts_2")) / 2)
        ),
        "collision_latitude": (col("latitude_1") + col("latitude_2")) / 2,
        "collision_longitude": (col("longitude_1") + col("longitude_2")) / 2,
    }
    return pairs.withColumns(midpoint_columns).select(PAIR_COLUMNS)


def detect(
    reports: DataFrame, settings: Settings = DEFAULTS, by_day: bool = False
) -> DataFrame:
    """Detect close pairs in the study period from typed but uncleaned reports.

    The midpoint of each pair is the location of a possible collision. Both reports must fall on the same UTC
    day, so that days can be computed and overwritten independently. `find_all_close_pairs` also finds
    pairs across midnight, across the antimeridian and near the poles.
    With `by_day`, the pairs are partitioned for writing; see `TrafficDataset.close_pairs_by_day`.
    """
    traffic = TrafficDataset(reports.filter(in_period(settings.period)), settings)
    return traffic.close_pairs_by_day() if by_day else traffic.close_pairs()


def within_box(rule: PairRule) -> Column:
    """Check that a pair's latitude and longitude differences are within the rule's bounding box."""
    return (difference("latitude") <= rule.max_latitude_diff) & (
        difference("longitude") <= rule.max_longitude_diff
    )


def find_all_close_pairs(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all pairs within the distance and time thresholds, regardless of location or day."""
    pairs = _clean_and_pair_reports(
        reports, settings, settings.pairs.max_distance_m, settings.pairs.max_seconds
    )
    return pairs.select(*PAIR_KEY, "time_diff_seconds", "distance_m")


def _clean_and_pair_reports(
    reports: DataFrame,
    settings: Settings,
    radius_m: float,
    max_seconds: int,
    *conditions: Column,
) -> DataFrame:
    moving = reports.filter(is_moving(settings.speeds))
    hot_vessel_days, hot_cells = profile_hot_keys(
        moving, hot_vessel_day_limit(), hot_cell_limit(radius_m, max_seconds)
    )
    tracks = remove_jumps(moving, settings.jumps, hot_vessel_days)
    return pair_vessels(tracks, radius_m, max_seconds, *conditions, crowded=hot_cells)


def find_stationary_vessel_passes(
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    radius_m: float = 100.0,
    max_seconds: int = 120,
    min_knots: float = 2.0,
) -> DataFrame:
    """Find moving vessels that pass close to stationary ones, aggregated by vessel pair and minute."""
    moving = reports.filter(is_moving(settings.speeds))
    stationary = reports.filter(is_stationary(settings.speeds))
    tracks = (
        remove_jumps(moving, settings.jumps)
        .filter(col("sog") >= min_knots)
        .select(*POSITION_KEY, "sog")
    )
    stationary_positions = stationary.select(POSITION_KEY).distinct()
    mmsi_differs = col("mmsi_1") != col("mmsi_2")
    return (
        join_nearby(
            tracks,
            stationary_positions,
            radius_m,
            max_seconds,
            mmsi_differs,
            sources=(moving, stationary),
        )
        .groupBy(
            col("mmsi_1").alias("moving_mmsi"),
            col("mmsi_2").alias("stationary_mmsi"),
            slot_start("ts_1", MINUTE).alias("minute_start"),
        )
        .agg(
            count("*").alias("n_pairs"),
            F.min("distance_m").alias("min_distance_m"),
            F.max("sog_1").alias("max_sog"),
        )
    )


def count_pairs_by_threshold(
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    distances_m: Sequence[int] = (25, 50, 100, 250, 500),
    time_diffs_seconds: Sequence[int] = (10, 30, 60, 120),
) -> DataFrame:
    """Count report pairs and vessel pairs for each combination of distance and time thresholds.

    A single join at the largest thresholds covers every combination. Pairs are bucketed by the smallest
    thresholds they satisfy and counted map-side, so individual pairs are never shuffled.
    """

    def bucketize(name: str, thresholds: Sequence[int]) -> Column:
        return first_match(
            (col(name) <= threshold, threshold) for threshold in sorted(thresholds)
        ).alias(name)

    bucket_counts = (
        _clean_and_pair_reports(
            reports, settings, max(distances_m), max(time_diffs_seconds)
        )
        .groupBy(
            *VESSEL_PAIR,
            bucketize("distance_m", distances_m),
            bucketize("time_diff_seconds", time_diffs_seconds),
        )
        .count()
    )
    threshold_grid = {
        f"within_{m}_{s}": (m, s) for m, s in product(distances_m, time_diffs_seconds)
    }
    vessel_pair_counts = bucket_counts.groupBy(*VESSEL_PAIR).agg(
        *(
            F.sum(
                when(
                    (col("distance_m") <= m) & (col("time_diff_seconds") <= s),
                    col("count"),
                )
            ).alias(name)
            for name, (m, s) in threshold_grid.items()
        )
    )
    totals = (
        struct(
            lit(metres).alias("max_distance_m"),
            lit(seconds).alias("max_time_diff_seconds"),
            zeroifnull(F.sum(name)).alias("n_pairs"),
            count(name).alias("n_vessel_pairs"),
        )
        for name, (metres, seconds) in threshold_grid.items()
    )
    return vessel_pair_counts.agg(array(*totals).alias("totals")).select(
        inline("totals")
    )
