"""A global grid of roughly square cells that turns distance joins into equi-joins.

The globe is divided into latitude rings of equal height, and each ring into as many sectors as fit;
each polar cap is a single cell. A point maps to one home cell, and a circle covers every cell that its
bounding box intersects. A point inside a circle therefore matches it in exactly one cell, even at the
antimeridian and the poles.

Two circles can share several cells. To deduplicate matches, each replica of a circle records in `overflow`
whether it lies north or east of the circle's first cell. The south-western shared cell is the only one in
which the two replicas have no overflow bit in common.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    radians,
    sequence,
    shiftleft,
    sin,
    when,
)

from searoom.functions.geo import METRES_PER_DEGREE

# A cell ID packs the ring (high bits) and sector (low bits), because Spark sorts one number far faster than two.
# The ID fits in CELL_BITS as long as cells are at least MIN_CELL_M wide.
MIN_CELL_M = 20.0
CELL_BITS = 41
_SECTOR_BITS = 21

# Bit flags for `overflow`. LATER is for joins that also bucket by time slot.
NORTHWARD, EASTWARD, LATER = 1, 2, 4


def latitude_half_extent(radius_m: Column | float) -> Column | float:
    """Return half a circle's height in degrees, padded by a millimetre to absorb floating-point error."""
    return (radius_m + 0.001) / METRES_PER_DEGREE


def longitude_half_extent(latitude: Column, radius_m: Column | float) -> Column:
    """Return half a circle's width in degrees. A circle that contains a pole spans all longitudes."""
    radius_deg = lit(latitude_half_extent(radius_m))
    half_width = degrees(asin(sin(radians(radius_deg)) / cos(radians(latitude))))
    return when(
        F.abs(latitude) + radius_deg < 90, nanvl(half_width, lit(180.0))
    ).otherwise(180.0)


def overflow_bit(step_column: str, bit: int) -> Column:
    """Return `bit` if `step_column`, the replica's zero-based index along one axis, is positive, otherwise 0."""
    return expr(f"if({step_column} > 0, {bit}, 0)")


@dataclass(frozen=True)
class Grid:
    """A spatial grid whose cells are about `cell_m` metres on a side."""

    cell_m: float

    def home_cell(self, latitude: Column, longitude: Column) -> Column:
        """Return the ID of the cell that contains a point."""
        ring = self._ring(latitude)
        n_sectors = self._sectors(ring)
        return _cell_id(ring, _sector_index(longitude, n_sectors), n_sectors)

    def cover(
        self,
        circles: DataFrame,
        latitude: Column,
        longitude: Column,
        radius_m: Column | float,
    ) -> DataFrame:
        """Explode each circle into one row per `cell` that it may intersect, with `overflow` flags."""
        half_height = latitude_half_extent(radius_m)
        half_width = col("half_width")
        ring, n_sectors = col("ring"), col("sectors")
        rings = sequence(
            self._ring(latitude - half_height), self._ring(latitude + half_height)
        )
        west = _sector_index(longitude - half_width, n_sectors)
        east = least(
            _sector_index(longitude + half_width, n_sectors), west + n_sectors - 1
        )
        overflow = overflow_bit("ring_step", NORTHWARD) + overflow_bit(
            "sector_step", EASTWARD
        )
        return (
            circles.select("*", posexplode(rings).alias("ring_step", "ring"))
            .withColumns(
                {
                    "half_width": longitude_half_extent(latitude, radius_m),
                    "sectors": self._sectors(ring),
                }
            )
            .select(
                "*", posexplode(sequence(west, east)).alias("sector_step", "sector")
            )
            .select(
                *circles.columns,
                _cell_id(ring, col("sector"), n_sectors).alias("cell"),
                overflow.alias("overflow"),
            )
        )

    @property
    def _n_rings(self) -> int:
        return max(1, int(180 * METRES_PER_DEGREE / max(self.cell_m, MIN_CELL_M)))

    def _ring(self, latitude: Column) -> Column:
        ring = floor((latitude + 90) * (self._n_rings / 180))
        return greatest(lit(0), least(ring, lit(self._n_rings - 1)))

    def _sectors(self, ring: Column) -> Column:
        # Approximate the cosine with a parabola: plain arithmetic gives the same count on every machine.
        rings_to_the_north = self._n_rings - 1 - ring
        return greatest(floor(ring * rings_to_the_north * (8 / self._n_rings)), lit(1))


def _sector_index(longitude: Column, n_sectors: Column) -> Column:
    return floor((longitude + 180) / 360 * n_sectors)


def _cell_id(ring: Column, sector: Column, n_sectors: Column) -> Column:
    return shiftleft(ring, _SECTOR_BITS) + pmod(sector, n_sectors)
