"""Exact distance joins: spatiotemporal point-to-point joins and point-in-circle joins.

Points have `ts`, `latitude` and `longitude`, and are joined on a space-time cell. The columns of a
pair are suffixed `_1` and `_2`, and `time_diff_seconds` and `distance_m` are added.

The work per cell is quadratic in its row count, so a hot cell causes a straggler task long before it
reaches the byte threshold at which AQE would split it. Hot cells are therefore detected up front and
salted. If the points are expensive to compute, pass the reports they were selected from as `source`,
and those are counted instead.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    shiftleft,
    struct,
)

from searoom.functions.clock import seconds_between, overlapping_slots, time_slot
from searoom.functions.columns import all_of, difference
from searoom.functions.geo import haversine_m
from searoom.operators import skew
from searoom.operators.grid import (
    CELL_BITS,
    LATER,
    Grid,
    latitude_half_extent,
    overflow_bit,
)

# Cell size as a multiple of the search limit. Larger cells mean less replication but more comparisons.
CELL_FACTOR = 6
# A cell with more rows than this is salted across several join keys.
ROWS_PER_SHARD = 2000
AREA_GRID = Grid(cell_m=10_000.0)

_JOIN_KEYS = ("cell", "tile")


def pair_vessels(
    points: DataFrame,
    radius_m: float,
    max_seconds: int,
    *conditions: Column,
    source: DataFrame | None = None,
    crowded: skew.HotKeys | None = None,
) -> DataFrame:
    """Return each pair of rows from different vessels within `radius_m` and `max_seconds` once, lower `mmsi` first.

    Each row is replicated to the cells within half those limits (1.6 on average), so matching rows share a cell.
    Both sides of the join are then identical, so Spark computes and shuffles them only once.
    Callers that have already detected hot keys with `hot_cell_limit` can pass the result as `crowded`.
    """
    search = _ProximitySearch(radius_m, max_seconds)
    replicas = search.cover(points, radius_m / 2, before=0, after=max_seconds)
    hot_cells = (
        crowded.listed
        if crowded
        else search.crowded_cells(points if source is None else source)
    )
    return search.vessel_pairs(_self_join(replicas, hot_cells), *conditions)


def pair_vessels_in_blocks(
    points: DataFrame,
    length: int,
    radius_m: float,
    max_seconds: int,
    *conditions: Column,
    crowded: skew.HotKeys,
) -> DataFrame:
    """Like `pair_vessels`, for points already partitioned by time `block`. Only hot cells are shuffled.

    The block `length` must be a multiple of `slot_seconds`, and each block must include the preceding `max_seconds`.
    """
    search = _ProximitySearch(radius_m, max_seconds)
    in_block = floor(col("slot") / (length // slot_seconds(max_seconds))) == col(
        "block"
    )
    replicas = search.cover(
        points, radius_m / 2, before=0, after=max_seconds, only_slots=in_block
    )
    regular_rows, hot_rows = skew.HotKeys(col("cell"), crowded.listed, lit(True)).part(
        replicas
    )
    columns = replicas.drop("block", "cell").columns
    candidates = (
        regular_rows.groupBy("cell", "block")
        .agg(
            collect_list(struct(*columns)).alias("points"),
            (F.min("mmsi") < F.max("mmsi")).alias("is_shared"),
        )
        .filter("is_shared")
        .select("points", inline("points").alias(*(f"{name}_1" for name in columns)))
        .select("*", inline("points").alias(*(f"{name}_2" for name in columns)))
    )
    pairs = search.vessel_pairs(candidates.drop("points"), *conditions)
    if hot_rows is None:
        return pairs
    return pairs.unionByName(
        search.vessel_pairs(
            _self_join(hot_rows.drop("block"), crowded.listed), *conditions
        )
    )


def _self_join(replicas: DataFrame, hot_cells: DataFrame | None) -> DataFrame:
    if hot_cells is None:
        return _add_side_suffix(replicas, 1).join(
            _add_side_suffix(replicas, 2).hint("merge"), "cell"
        )
    replicas = skew.salt_for_self_join(
        replicas, "cell", hot_cells, ["mmsi", "ts", "latitude", "longitude"]
    )
    candidates = _add_side_suffix(replicas, 1).join(
        _add_side_suffix(replicas, 2).hint("merge"), ["cell", "tile"]
    )
    return candidates.filter("corner_1 + corner_2 = 0")


def slot_seconds(max_seconds: int) -> int:
    """Return the time slot length in seconds for a join within `max_seconds`."""
    return max(1, CELL_FACTOR * max_seconds)


def hot_cell_limit(radius_m: float, max_seconds: int) -> skew.SkewLimit:
    """Return the skew threshold above which a cell needs salting in a join within these limits."""
    return skew.SkewLimit(
        _ProximitySearch(radius_m, max_seconds).home_cell(), ROWS_PER_SHARD
    )


def join_nearby(
    first: DataFrame,
    second: DataFrame,
    radius_m: float,
    max_seconds: int,
    *conditions: Column,
    sources: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join rows of two DataFrames that are within `radius_m` and `max_seconds`, returning each pair once.

    Rows of `first` map to their home cell, and rows of `second` are replicated to every cell in range
    (2.4 on average), so pass the larger DataFrame as `first`. It is not shuffled at all if the replicated
    `second` is small enough to broadcast.
    """
    search = _ProximitySearch(radius_m, max_seconds)
    sources = sources or (first, second)
    replicate = partial(
        search.cover, radius_m=radius_m, before=max_seconds, after=max_seconds
    )
    left = _add_side_suffix(first.withColumn("cell", search.home_cell()), 1)
    right = _add_side_suffix(replicate(second), 2)
    if skew.is_broadcastable(replicate(sources[1])):
        candidates = left.join(broadcast(right), "cell")
    else:
        candidates = _join_cells(left, right, *map(search.crowded_cells, sources))
    return search.measure(candidates.filter(search.is_near(*conditions)))


@dataclass(frozen=True)
class _ProximitySearch:
    """The distance and time limits of a proximity join, and the space-time grid derived from them."""

    radius_m: float
    max_seconds: int

    def home_cell(self) -> Column:
        """Return the key of the space-time cell that contains a point."""
        return _cell_slot_key(
            self._grid.home_cell(col("latitude"), col("longitude")),
            time_slot("ts", self._slot),
        )

    def cover(
        self,
        points: DataFrame,
        radius_m: float,
        before: int,
        after: int,
        only_slots: Column | None = None,
    ) -> DataFrame:
        """Explode each point into one row per `cell` within its radius and time range, with `overflow` flags."""
        slots = posexplode(overlapping_slots("ts", before, after, self._slot)).alias(
            "slot_step", "slot"
        )
        cell = _cell_slot_key(col("cell"), col("slot"))
        overflow = col("overflow") + overflow_bit("slot_step", LATER)
        return (
            self._grid.cover(points, col("latitude"), col("longitude"), radius_m)
            .select("*", slots)
            .filter(lit(True) if only_slots is None else only_slots)
            .select(*points.columns, cell.alias("cell"), overflow.alias("overflow"))
        )

    def crowded_cells(self, points: DataFrame) -> DataFrame | None:
        """Return the hot cells that need salting, or None if there are none."""
        return skew.find_hot_keys(
            points, hot_cell_limit(self.radius_m, self.max_seconds)
        ).listed

    def is_near(self, *conditions: Column) -> Column:
        """Return a predicate that checks whether a pair is within the limits and satisfies `conditions`."""
        predicates_by_cost = [
            _seconds_apart() <= self.max_seconds,
            difference("latitude") <= latitude_half_extent(self.radius_m),
            *conditions,
            _metres_apart() <= self.radius_m,
        ]
        return all_of(predicates_by_cost)

    def vessel_pairs(self, met: DataFrame, *conditions: Column) -> DataFrame:
        """Filter same-cell candidates to unique in-range pairs of different vessels, adding time gap and distance."""
        is_canonical = expr("(overflow_1 & overflow_2) = 0")
        return self.measure(
            met.filter(
                is_canonical & self.is_near(col("mmsi_1") < col("mmsi_2"), *conditions)
            )
        )

    def measure(self, pairs: DataFrame) -> DataFrame:
        """Drop the join's helper columns and add `time_diff_seconds` and `distance_m`."""
        metrics = {"time_diff_seconds": _seconds_apart(), "distance_m": _metres_apart()}
        return pairs.drop(
            *_JOIN_KEYS, "overflow_1", "overflow_2", "corner_1", "corner_2"
        ).withColumns(metrics)

    @property
    def _grid(self) -> Grid:
        return Grid(CELL_FACTOR * self.radius_m)

    @property
    def _slot(self) -> int:
        return slot_seconds(self.max_seconds)


def _seconds_apart() -> Column:
    return F.abs(seconds_between("ts_1", "ts_2"))


def _metres_apart() -> Column:
    return haversine_m("latitude_1", "longitude_1", "latitude_2", "longitude_2")


def _cell_slot_key(cell: Column, slot: Column) -> Column:
    """Pack a time slot into the unused high bits of a cell ID. Slots millions apart collide, which is harmless."""
    return shiftleft(slot, CELL_BITS).bitwiseOR(cell)


def _add_side_suffix(rows: DataFrame, side: int) -> DataFrame:
    return rows.toDF(
        *(name if name in _JOIN_KEYS else f"{name}_{side}" for name in rows.columns)
    )


def _join_cells(
    first: DataFrame,
    second: DataFrame,
    first_hot_cells: DataFrame | None,
    second_hot_cells: DataFrame | None,
) -> DataFrame:
    """Join on `cell`, salting each side's hot cells.

    Uses a sort-merge join because it can spill, and because size estimates ignore row replication.
    """
    salt_columns = []
    if first_hot_cells is not None:
        first, second = skew.salt(first, second, "cell", first_hot_cells, "shard_1")
        salt_columns.append("shard_1")
    if second_hot_cells is not None:
        second, first = skew.salt(second, first, "cell", second_hot_cells, "shard_2")
        salt_columns.append("shard_2")
    return first.join(second.hint("merge"), ["cell", *salt_columns]).drop(*salt_columns)


def join_areas(
    points: DataFrame,
    areas: DataFrame,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> DataFrame:
    """Join each point to every circular area that contains it. `points` may be a streaming DataFrame.

    Adds `area_id`, `center_latitude`, `center_longitude`, `radius_m` and `distance_from_center_m`.
    The points are not shuffled as long as the areas' cells are few enough to broadcast.
    """
    circles = areas.select("area_id", "center_latitude", "center_longitude", "radius_m")
    cells = AREA_GRID.cover(
        circles, col("center_latitude"), col("center_longitude"), col("radius_m")
    )
    in_latitude_band = F.abs(
        col(latitude) - col("center_latitude")
    ) <= latitude_half_extent(col("radius_m"))
    return (
        points.withColumn("cell", AREA_GRID.home_cell(col(latitude), col(longitude)))
        .join(skew.broadcast_or_merge(cells), "cell")
        .withColumn(
            "distance_from_center_m", distance_from_center_m(latitude, longitude)
        )
        .filter(in_latitude_band & (col("distance_from_center_m") <= col("radius_m")))
        .drop("cell", "overflow")
    )


def distance_from_center_m(latitude: str, longitude: str) -> Column:
    """Return the distance in metres from a position to the area centre added by `join_areas`."""
    return haversine_m(latitude, longitude, "center_latitude", "center_longitude")
