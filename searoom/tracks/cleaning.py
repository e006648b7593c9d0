"""Deduplicate position reports and remove GPS jumps.

Positions are partitioned by vessel and UTC day, and ordered by timestamp, latitude and longitude.
Throughout the library, `reports` may still contain duplicates and jumps, while `tracks` are
the output of `remove_jumps`. Tracks have at most one row per vessel and second, which limits a
vessel-day window partition to 86,400 rows regardless of how many reports the vessel sends.

Reports have no such limit: a stuck relay or an id shared by a fleet can make a vessel-day a *hot key*.
Hot vessel-days are pruned or split into chunks before windowing; all others are shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from searoom.functions.clock import (
    DAY,
    seconds_between,
    add_seconds,
    overlapping_slots,
    time_slot,
)
from searoom.functions.geo import haversine_m, speed_knots
from searoom.operators.ranking import best_per_group, with_global_row_number
from searoom.operators.skew import HotKeys, SkewLimit, find_hot_keys
from searoom.settings import DEFAULTS, JumpRule

FIX = ["ts", "latitude", "longitude"]
POSITION_KEY = ["mmsi", *FIX]
REPORT_COLUMNS = ["mmsi", "ts", "vessel_name", "latitude", "longitude", "sog"]
STEP_COLUMNS = [
    "prev_ts",
    "time_gap_seconds",
    "segment_distance_m",
    "implied_speed_knots",
]

# A transponder sends at most once every two seconds, so a vessel-day with more reports than this is a hot key.
FLOOD_REPORTS = 50_000
# `measure_steps` splits a vessel-day at the hot-key threshold into this many chunks, and larger ones into more.
_STRETCHES_AT_LIMIT = 10


def hot_vessel_day_limit() -> SkewLimit:
    """Return the skew threshold above which a vessel-day is a hot key."""
    return SkewLimit(
        xxhash64("mmsi", time_slot("ts", DAY)), FLOOD_REPORTS, owner="mmsi"
    )


def find_hot_vessel_days(reports: DataFrame) -> HotKeys:
    """Find hot vessel-days. The result can be reused for any subset of the reports.

    Only ids and timestamps are read, so this is cheapest before filtering on positions and speeds,
    which account for most of a table's size.
    """
    return find_hot_keys(reports.dropna(subset=["mmsi", "ts"]), hot_vessel_day_limit())


def transform_hot_vessel_days(
    reports: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to reports from hot vessel-days, leaving the rest unchanged."""
    return find_hot_vessel_days(reports).treat(reports, transform)


def by_vessel_day(rows: DataFrame) -> DataFrame:
    """Repartition by vessel and day so that downstream operations on those keys avoid another shuffle."""
    return rows.repartition("mmsi", time_slot("ts", DAY))


def deduplication_order() -> list[Column | str]:
    """Return the tie-break order for duplicate positions: name ascending with nulls last, then speed ascending."""
    return [isnull("vessel_name"), "vessel_name", "sog"]


def drop_repeats(reports: DataFrame, *within: str) -> DataFrame:
    """Deduplicate reports by vessel, timestamp and position, keeping the first by `deduplication_order`.

    The `within` columns are retained and prefix the key, so input already partitioned by them needs no shuffle.
    """
    columns, keys = (
        list(dict.fromkeys(names))
        for names in ([*REPORT_COLUMNS, *within], [*within, *FIX, "mmsi"])
    )
    return best_per_group(reports.select(columns), keys, deduplication_order())


def remove_jumps(
    reports: DataFrame, rule: JumpRule = DEFAULTS.jumps, floods: HotKeys | None = None
) -> DataFrame:
    """Drop duplicates and any position that is unreachable from the previous one.

    The previous position is used even if it is itself dropped, so a jump also removes the next report.
    No separate deduplication step is needed, because a duplicate has a zero time gap from its original.
    Passing precomputed hot keys as `floods` saves a pass over the reports.
    """
    return _filter_jumps(
        by_vessel_day(
            prune_hot_vessel_days(reports, floods or find_hot_vessel_days(reports))
        ),
        rule,
    )


def remove_jumps_in_blocks(
    reports: DataFrame, rule: JumpRule, length: int, look_back: int, n_partitions: int
) -> DataFrame:
    """Like `remove_jumps`, but range-partitioned by time. Expects the output of `prune_hot_vessel_days`.

    Each `block` of `length` seconds also includes the preceding `look_back` seconds, which must not exceed `length`.
    To validate a vessel's first report in a block, the previous report is copied in, regardless of its age.
    """
    blocks = overlapping_slots("ts", 0, look_back, length)
    block = col("block")
    last_block = time_slot(add_seconds("ts", look_back), length)
    last_positions = reports.groupBy("mmsi", last_block.alias("block")).agg(
        F.max(struct(*FIX)).alias("last")
    )
    target_blocks = sequence(greatest(block + 1, col("next_block") - 1), "next_block")
    context_rows = (
        last_positions.withColumn(
            "next_block", lead(block).over(Window.partitionBy("mmsi").orderBy(block))
        )
        .dropna(subset="next_block")
        .select("mmsi", "last.*", explode(target_blocks).alias("block"))
    )
    # Sorting by vessel and timestamp improves shuffle compression.
    block_rows = reports.sortWithinPartitions("mmsi", "ts").select(
        explode(blocks).alias("block"), "*"
    )
    combined = block_rows.unionByName(context_rows, allowMissingColumns=True)
    return _filter_jumps(
        combined.repartitionByRange(n_partitions, block), rule, "block"
    ).filter(last_block >= block)


def _filter_jumps(reports: DataFrame, rule: JumpRule, *within: str) -> DataFrame:
    window_spec = Window.partitionBy("mmsi", time_slot("ts", DAY), *within).orderBy(
        *FIX, *deduplication_order()
    )
    return (
        _with_step(reports, window_spec)
        .filter(jump_reason(rule).isNull())
        .select(*REPORT_COLUMNS, *within)
    )


def prune_hot_vessel_days(reports: DataFrame, floods: HotKeys) -> DataFrame:
    """Reduce hot vessel-days to the reports that affect jump detection."""
    return floods.treat(reports.select(REPORT_COLUMNS), _keep_first_and_last_per_second)


def _keep_first_and_last_per_second(reports: DataFrame) -> DataFrame:
    """Keep each second's first report (the only one that can be valid) and last (the next second's predecessor)."""
    report = struct("latitude", "longitude", *deduplication_order())
    per_second = reports.groupBy("ts", "mmsi").agg(
        array(F.min(report), F.max(report)).alias("ends")
    )
    return per_second.select("mmsi", "ts", inline("ends")).select(REPORT_COLUMNS)


def jump_reason(rule: JumpRule = DEFAULTS.jumps) -> Column:
    """Return the reason a step is a jump ('same_time' or 'too_fast'), or null if the step is valid."""
    gap = col("time_gap_seconds")
    too_fast = (gap <= rule.max_gap_seconds) & (
        col("implied_speed_knots") > rule.max_knots
    )
    return when(gap == 0, "same_time").when(too_fast, "too_fast")


def measure_steps(reports: DataFrame) -> DataFrame:
    """Return each distinct position with the time gap, distance and implied speed from the previous one that day."""
    positions = reports.select(
        *POSITION_KEY, lit(0).alias("stretch"), lit(False).alias("is_borrowed")
    )
    window_spec = Window.partitionBy("mmsi", time_slot("ts", DAY), "stretch").orderBy(
        FIX
    )
    is_duplicate = expr(
        "ts <=> prev_ts AND latitude <=> prev_latitude AND longitude <=> prev_longitude"
    )
    steps = _with_step(
        transform_hot_vessel_days(positions, _split_into_chunks), window_spec
    )
    return steps.filter(~is_duplicate & ~col("is_borrowed")).select(
        *POSITION_KEY, *STEP_COLUMNS
    )


def _split_into_chunks(positions: DataFrame) -> DataFrame:
    """Split distinct positions into chunks, each including the previous chunk's last position as context.

    Chunks are sized by row count rather than time, because a stuck clock can put any number of positions in one second.
    """
    chunk_size = FLOOD_REPORTS // _STRETCHES_AT_LIMIT
    chunk_id, next_row_chunk_id = (
        floor((col("number") + offset) / chunk_size) for offset in (0, 1)
    )
    return (
        with_global_row_number(
            positions.select(POSITION_KEY).distinct(), POSITION_KEY, "number"
        )
        .withColumn("stretch", explode(sequence(chunk_id, next_row_chunk_id)))
        .select(
            *POSITION_KEY, "stretch", (col("stretch") != chunk_id).alias("is_borrowed")
        )
    )


def with_steps(tracks: DataFrame) -> DataFrame:
    """Add `day`, the previous position within that day and the step metrics to cleaned tracks."""
    return _with_step(
        tracks.withColumn("day", time_slot("ts", DAY)),
        Window.partitionBy("mmsi", "day").orderBy("ts"),
    )


def _with_step(rows: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Add `prev_latitude`, `prev_longitude` and the `STEP_COLUMNS`."""
    step_metrics = {
        "time_gap_seconds": seconds_between("prev_ts", "ts"),
        "segment_distance_m": haversine_m(
            "prev_latitude", "prev_longitude", "latitude", "longitude"
        ),
    }
    return (
        rows.withColumns({f"prev_{name}": lag(name).over(window_spec) for name in FIX})
        .withColumns(step_metrics)
        .withColumn(
            "implied_speed_knots", speed_knots("segment_distance_m", "time_gap_seconds")
        )
    )
