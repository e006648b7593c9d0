"""Stateful, sequential processing of vessel reports, where each result depends on the previous ones.

Vessel-days are streamed rather than collected: the only state kept between batches is the endpoints of open
tracks. Steps that directly continue a track are checked with vectorized operations, so Python only loops over
the discontinuities. Hot vessel-days are split into chunks and spread across tasks without changing the result.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds, zeroifnull

from searoom.functions.clock import DAY, time_slot
from searoom.functions.geo import KNOT_M_PER_S, METRES_PER_DEGREE
from searoom.operators.batches import Batches
from searoom.operators.skew import broadcast_or_merge
from searoom.operators.timeline import session_slots
from searoom.settings import DEFAULTS, JumpRule
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import (
    FIX,
    POSITION_KEY,
    REPORT_COLUMNS,
    deduplication_order,
    drop_repeats,
    find_hot_vessel_days,
)
from searoom.tracks.scan import (
    STRETCH_KEY,
    Fixes,
    metres_between,
    map_vessel_day_chunks,
    map_vessel_days,
)

# Chunk length used by `remove_jumps_anchored` to split hot vessel-days. Must divide a day evenly.
_CHUNK_SECONDS = 1800
_NUMBERED_SCHEMA = (
    "mmsi string, ts timestamp, latitude double, longitude double, track_no bigint"
)


def remove_jumps_anchored(
    reports: DataFrame, rule: JumpRule = DEFAULTS.jumps
) -> DataFrame:
    """Drop duplicates and positions that are unreachable from the vessel-day's last accepted position (the anchor).

    Unlike `cleaning.remove_jumps`, this keeps the valid report after a jump and drops an entire run of
    consecutive outliers.
    """
    filter_reachable = partial(_filter_reachable_batches, rule=rule)
    regular_df, hot_df = find_hot_vessel_days(reports).part(
        reports.select(REPORT_COLUMNS)
    )
    # No explicit deduplication is needed: a duplicate either has a zero time delta or is rejected with its original.
    accepted = map_vessel_days(
        regular_df, filter_reachable, regular_df.schema, deduplication_order()
    )
    return (
        accepted
        if hot_df is None
        else accepted.unionByName(
            _filter_reachable_in_chunks(drop_repeats(hot_df), filter_reachable)
        )
    )


def split_tracks(reports: DataFrame, rule: JumpRule = DEFAULTS.jumps) -> DataFrame:
    """Assign each distinct position a `track_no` per MMSI and day, so that every track is physically plausible.

    A position is appended to the most recently extended track that can reach it. Otherwise it starts a new track.
    """
    number_tracks = partial(_number_tracks, rule=rule)
    regular_df, hot_df = find_hot_vessel_days(reports).part(
        reports.select(POSITION_KEY)
    )
    numbered = map_vessel_days(regular_df.distinct(), number_tracks, _NUMBERED_SCHEMA)
    return (
        numbered
        if hot_df is None
        else numbered.unionByName(
            _number_tracks_in_chunks(hot_df.distinct(), number_tracks, rule)
        )
    )


def _filter_reachable_in_chunks(
    hot_df: DataFrame, filter_reachable: Callable[[Batches], Batches]
) -> DataFrame:
    """Filter all chunks in parallel, then reprocess them with anchors from preceding chunks until convergence.

    The first pass anchors each chunk on its own first row. Two passes over a chunk agree from the first row
    that both accept, so its last accepted row rarely changes. When it does, the next chunk is reprocessed.
    Each iteration finalizes at least one more chunk per vessel-day.
    """
    rows = materialize(hot_df.withColumn("stretch", time_slot("ts", _CHUNK_SECONDS)))
    chunks = materialize(
        rows.select(*STRETCH_KEY, time_slot("ts", DAY).alias("day")).distinct()
    )
    accepted = materialize(map_vessel_day_chunks(rows, filter_reachable, rows.schema))
    prev_anchors = None
    while True:
        last_accepted = accepted.groupBy(STRETCH_KEY).agg(
            F.max(struct(*FIX)).alias("last")
        )
        anchor = F.max("last").over(_preceding_chunks_window())
        anchors = chunks.join(last_accepted, STRETCH_KEY, "left").withColumn(
            "last", anchor
        )
        anchors = materialize(
            anchors.dropna(subset="last").select(*STRETCH_KEY, "last.*")
        )
        changed_anchors = (
            anchors
            if prev_anchors is None
            else materialize(anchors.subtract(prev_anchors))
        )
        prev_anchors = anchors
        if changed_anchors.isEmpty():
            return accepted.select(REPORT_COLUMNS)
        stale_keys = broadcast_or_merge(changed_anchors.select(STRETCH_KEY))
        anchored = rows.join(stale_keys, STRETCH_KEY, "semi").unionByName(
            changed_anchors, allowMissingColumns=True
        )
        reprocessed = map_vessel_day_chunks(
            anchored, filter_reachable, anchored.schema
        ).filter(time_slot("ts", _CHUNK_SECONDS) == col("stretch"))
        accepted = materialize(
            accepted.join(stale_keys, STRETCH_KEY, "anti")
            .unionByName(reprocessed)
            .hint("rebalance")
        )


def _number_tracks_in_chunks(
    hot_df: DataFrame, number_tracks: Callable[[Batches], Batches], rule: JumpRule
) -> DataFrame:
    """Number tracks per session, then offset the numbers so that they are sequential within each vessel-day.

    Sessions can be processed independently because no track spans a gap longer than `rule.max_gap_seconds`.
    """
    join_keys = ["mmsi", "day", "slot"]
    rows = materialize(
        hot_df.withColumns(
            {"day": time_slot("ts", DAY), "slot": time_slot("ts", rule.max_gap_seconds)}
        )
    )
    slots = session_slots(rows, ["mmsi", "day"], "ts", rule.max_gap_seconds)
    chunked = rows.join(
        broadcast_or_merge(
            slots.select(*join_keys, unix_seconds("session_start").alias("stretch"))
        ),
        join_keys,
    )
    chunked = chunked.select("day", "stretch", *POSITION_KEY)
    numbered = materialize(
        map_vessel_day_chunks(
            chunked, number_tracks, f"day bigint, stretch bigint, {_NUMBERED_SCHEMA}"
        )
    )
    counts = numbered.groupBy("day", *STRETCH_KEY).agg(
        F.max("track_no").alias("n_tracks")
    )
    offsets = counts.select(
        *STRETCH_KEY,
        zeroifnull(F.sum("n_tracks").over(_preceding_chunks_window())).alias("offset"),
    )
    track_no = (col("track_no") + col("offset")).alias("track_no")
    return numbered.join(broadcast_or_merge(offsets), STRETCH_KEY).select(
        *POSITION_KEY, track_no
    )


def _preceding_chunks_window() -> WindowSpec:
    return (
        Window.partitionBy("mmsi", "day")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _is_reachable(start, end, rule: JumpRule) -> bool:
    """Return whether `end` is reachable from `start` at the maximum speed. Both are (second, latitude, longitude)."""
    max_distance_m = (end[0] - start[0]) * rule.max_knots * KNOT_M_PER_S
    if (
        max_distance_m <= 0
        or abs(end[1] - start[1]) * METRES_PER_DEGREE > max_distance_m
    ):
        return False
    return metres_between(start[1], start[2], end[1], end[2], math) <= max_distance_m


def _steps(fixes: Fixes, rule: JumpRule) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the seconds since the previous row and whether it is reachable from that row."""
    gap = np.diff(fixes.second)
    distance_m = metres_between(
        fixes.latitude[:-1],
        fixes.longitude[:-1],
        fixes.latitude[1:],
        fixes.longitude[1:],
    )
    return (
        np.r_[0, gap],
        np.r_[False, (gap > 0) & (distance_m <= gap * rule.max_knots * KNOT_M_PER_S)],
    )


def _as_tuples(fixes: Fixes) -> list[tuple[int, float, float]]:
    return list(
        zip(
            fixes.second.tolist(),
            fixes.latitude.tolist(),
            fixes.longitude.tolist(),
            strict=True,
        )
    )


def _filter_reachable_batches(batches: Batches, rule: JumpRule) -> Batches:
    carryover = []
    for batch in batches:
        # Prepend the last accepted row as the initial anchor for this batch.
        rows = pa.concat_batches([*carryover, batch])
        accepted = rows.filter(_reachable_mask(Fixes.of(rows), rule))
        yield accepted.slice(len(carryover))
        carryover = [accepted.slice(len(accepted) - 1)]


def _reachable_mask(fixes: Fixes, rule: JumpRule) -> np.ndarray:
    """Return a mask of rows to keep. After a jump, rows are dropped until one is reachable from the anchor."""
    points = _as_tuples(fixes)
    accepted = np.ones(len(points), bool)
    row = 0
    for jump_row in np.flatnonzero(~_steps(fixes, rule)[1]).tolist():
        if jump_row <= row:
            continue
        anchor, row = points[jump_row - 1], jump_row
        while row < len(points) and not fixes.opens_day[row]:
            if points[row][0] - anchor[0] > rule.max_gap_seconds or _is_reachable(
                anchor, points[row], rule
            ):
                break
            accepted[row] = False
            row += 1
    return accepted


class _TrackEndpoints:
    """Endpoints of the tracks that end in the same second, indexed by latitude and by track number."""

    def __init__(self, second: int) -> None:
        self.second = second
        self.by_latitude: list[tuple[float, float, int]] = []
        self.by_number: list[tuple[int, float, float]] = []

    def add(self, latitude: float, longitude: float, track_no: int) -> None:
        insort(self.by_latitude, (latitude, longitude, track_no))
        insort(self.by_number, (track_no, latitude, longitude))

    def take(self, point: tuple, rule: JumpRule) -> int | None:
        """Remove the lowest-numbered track that can reach `point` and return its number, or None if none can.

        Only endpoints within a latitude band can match. When many match, one is likely to have a low track
        number, so the lowest numbers are checked before scanning the band.
        """
        max_lat_delta = (
            point[0] - self.second
        ) * rule.max_knots * KNOT_M_PER_S / METRES_PER_DEGREE + 1e-9
        low, high = (
            bisect_left(self.by_latitude, (point[1] + offset,))
            for offset in (-max_lat_delta, max_lat_delta)
        )
        if low == high:
            return None

        def can_reach_point(endpoint: tuple) -> bool:
            return _is_reachable((self.second, *endpoint[1:]), point, rule)

        endpoint = next(
            filter(can_reach_point, islice(self.by_number, high - low)), None
        ) or min(
            filter(
                can_reach_point,
                (
                    (track_no, *position)
                    for *position, track_no in self.by_latitude[low:high]
                ),
            ),
            default=None,
        )
        if endpoint is None:
            return None
        del self.by_number[bisect_left(self.by_number, endpoint)]
        del self.by_latitude[
            bisect_left(self.by_latitude, (*endpoint[1:], endpoint[0]))
        ]
        return endpoint[0]


class _OpenTracks:
    """The tracks of one vessel-day that can still be extended, grouped by the second of their last position."""

    def __init__(self, rule: JumpRule) -> None:
        self.rule = rule
        self.seconds: list[_TrackEndpoints] = []
        self.started = 0

    def extend(self, first: tuple, last: tuple) -> int:
        """Append a run of positions to the latest track that can reach `first`, or start one. Return its number."""
        while (
            self.seconds
            and first[0] - self.seconds[0].second > self.rule.max_gap_seconds
        ):
            del self.seconds[0]
        for index in reversed(range(len(self.seconds))):
            endpoints = self.seconds[index]
            if endpoints.second < first[0] and (
                track_no := endpoints.take(first, self.rule)
            ):
                if not endpoints.by_number:
                    del self.seconds[index]
                break
        else:
            track_no = self.started = self.started + 1
        if not self.seconds or self.seconds[-1].second < last[0]:
            self.seconds.append(_TrackEndpoints(last[0]))
        self.seconds[-1].add(*last[1:], track_no)
        return track_no


def _number_tracks(batches: Batches, rule: JumpRule) -> Batches:
    """Append a `track_no` column, assigned once per run of consecutive rows that continue the same track."""
    last_row, open_tracks = None, None
    for batch in batches:
        fixes = Fixes.of(batch)
        if last_row is not None:
            fixes.opens_day[0] = Fixes.of(
                pa.concat_batches([last_row, batch[:1]])
            ).opens_day[1]
        points, last_row = _as_tuples(fixes), batch[-1:]
        gap, reachable = _steps(fixes, rule)
        # A reachable row continues the previous row's track, unless that row ties with another on timestamp.
        continues_track = (
            reachable
            & (gap <= rule.max_gap_seconds)
            & ~fixes.opens_day
            & (np.roll(gap, 1) != 0)
        )
        track_no = np.empty(len(points), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(~continues_track).tolist(), len(points)]
        ):
            if fixes.opens_day[start]:
                open_tracks = _OpenTracks(rule)
            track_no[start:stop] = open_tracks.extend(points[start], points[stop - 1])
        yield batch.append_column("track_no", pa.array(track_no))
