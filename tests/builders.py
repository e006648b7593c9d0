"""Builders for small test inputs. All vessels, names and MMSIs in the tests are fictional."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.inputs import SCHEMAS

NOON = datetime(2021, 12, 13, 12, tzinfo=UTC)
SECONDS_TO_MIDNIGHT = 12 * 3600
SECONDS_PER_DAY = 86_400
CENTRE = (55.225, 14.245)
METRES_PER_DEGREE = math.radians(6_371_000)


def at(seconds: int) -> datetime:
    """Return the timestamp `seconds` after noon UTC on 13 December 2021."""
    return NOON + timedelta(seconds=seconds)


def place(north_m: float = 0.0, east_m: float = 0.0) -> tuple[float, float]:
    """Convert offsets in metres from the centre of the study region to (latitude, longitude)."""
    lon_scale = math.cos(math.radians(CENTRE[0]))
    return (
        CENTRE[0] + north_m / METRES_PER_DEGREE,
        CENTRE[1] + east_m / METRES_PER_DEGREE / lon_scale,
    )


def distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def report(
    mmsi: str | None,
    second: int,
    north_m: float = 0.0,
    east_m: float = 0.0,
    delay: int = 1,
    **changes,
) -> dict:
    latitude, longitude = place(north_m, east_m)
    values = {
        "mmsi": mmsi,
        "ts": at(second),
        "latitude": latitude,
        "longitude": longitude,
        "sog": 10.0,
        "cog": 0.0,
    }
    return (
        values
        | {"vessel_name": f"BOAT {mmsi}", "received_at": at(second + delay)}
        | changes
    )


def make_straight_track(
    mmsi: str,
    seconds: range,
    course: float,
    knots: float = 10.0,
    through=(0, 0.0, 0.0),
    **changes,
) -> list[dict]:
    """Build a constant-velocity track. `through` is a (second, north_m, east_m) point on the track."""
    second, north_m, east_m = through
    north_mps, east_mps = (
        knots * 1852 / 3600 * trig_fn(math.radians(course))
        for trig_fn in (math.cos, math.sin)
    )
    overrides = {"sog": float(knots), "cog": float(course)} | changes
    return [
        report(
            mmsi,
            s,
            north_m + north_mps * (s - second),
            east_m + east_mps * (s - second),
            **overrides,
        )
        for s in seconds
    ]


def collision(
    second: int = 0, ids: tuple[str, str] = ("007", "42"), north_m: float = 0.0
) -> list[dict]:
    """Build tracks for two vessels that cross 4 m apart. The first stops reporting and the second continues."""
    struck_track = make_straight_track(
        ids[0], range(second - 900, second + 1, 20), 0, through=(second, north_m, 0)
    )
    return struck_track + make_straight_track(
        ids[1],
        range(second - 900, second + 901, 20),
        90,
        through=(second, north_m + 4, 0),
    )


def make_incident(
    incident_id: int,
    second: int | None,
    mmsi_1: str | None,
    mmsi_2: str | None,
    **changes,
) -> dict:
    values = {
        "incident_id": incident_id,
        "mmsi_1": mmsi_1,
        "mmsi_2": mmsi_2,
        "latitude": CENTRE[0],
        "longitude": CENTRE[1],
    }
    return values | {"event_ts": None if second is None else at(second)} | changes


def to_raw_csv_row(row: dict, source_file: str = "day.csv") -> dict:
    """Convert a report to the raw CSV archive format."""
    numeric_fields = {
        name: repr(row[name])
        for name in ("latitude", "longitude", "sog", "cog")
        if row[name] is not None
    }
    timestamp_raw = row["ts"] and row["ts"].strftime("%d/%m/%Y %H:%M:%S")
    return numeric_fields | {
        "timestamp_raw": timestamp_raw,
        "mmsi": row["mmsi"],
        "vessel_name": row["vessel_name"],
        "source_file": source_file,
    }


def table(
    spark: SparkSession, rows: list[dict], table_name: str = "ais_positions"
) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def collect_records(df: DataFrame, *columns: str) -> list:
    """Collect rows as dicts, or as sorted tuples if `columns` are given. Timestamps are in UTC."""
    if not columns:
        return df.toArrow().to_pylist()
    records = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
