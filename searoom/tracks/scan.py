"""Helpers for processing sorted tracks as NumPy arrays, where each row depends on earlier results.

Spark partitions the data by vessel-day and sorts within partitions. Each Arrow batch holds many
vessel-days, which avoids the overhead of one Python call per group.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from searoom.functions.clock import DAY
from searoom.functions.geo import EARTH_RADIUS_M
from searoom.operators.batches import Batches, map_batches
from searoom.operators.ranking import Order
from searoom.tracks.cleaning import FIX, POSITION_KEY, by_vessel_day

STRETCH_KEY = ["mmsi", "stretch"]


def map_vessel_days(
    df: DataFrame,
    function: Callable[[Batches], Batches],
    schema: StructType | str,
    tie_breakers: Order = (),
) -> DataFrame:
    """Apply `function` to batches in track order. A vessel-day stays in one partition but may span batches."""
    return map_batches(
        by_vessel_day(df).sortWithinPartitions(*POSITION_KEY, *tie_breakers),
        function,
        schema,
    )


def map_vessel_day_chunks(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Like `map_vessel_days`, but treat each chunk, identified by the `stretch` column, as a separate day."""
    sorted_df = df.repartition(*STRETCH_KEY).sortWithinPartitions(*STRETCH_KEY, *FIX)
    return map_batches(sorted_df, function, schema)


class Fixes(NamedTuple):
    """The timestamps and positions of one batch. `opens_day` flags row 0 and the first row of each vessel-day."""

    second: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray
    opens_day: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Fixes":
        """Build `Fixes` from a batch sorted in track order."""
        epoch_seconds = batch["ts"].cast(pa.int64()).to_numpy() // 1_000_000
        mmsi_codes = batch["mmsi"].dictionary_encode().indices.to_numpy()
        day = (
            batch["stretch"].to_numpy()
            if "stretch" in batch.schema.names
            else epoch_seconds // DAY
        )
        is_day_start = np.r_[True, (np.diff(mmsi_codes) != 0) | (np.diff(day) != 0)]
        return cls(
            epoch_seconds,
            batch["latitude"].to_numpy(),
            batch["longitude"].to_numpy(),
            is_day_start,
        )


def rebatch_by_vessel_day(batches: Batches) -> Batches:
    """Rebatch so that no vessel-day spans batches. Use only on cleaned tracks, where vessel-day size is bounded."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_day_start = np.flatnonzero(Fixes.of(rows).opens_day)[-1]
        if last_day_start:
            yield rows.slice(0, last_day_start)
        pending = [rows.slice(last_day_start)]
    yield from pending


def metres_between(lat_1, lon_1, lat_2, lon_2, backend=np):
    """Return the haversine distance in metres between position arrays. For scalars, `backend=math` is faster."""
    lat_delta = backend.radians(lat_2 - lat_1)
    lon_delta = backend.radians(lon_2 - lon_1)
    cos_product = backend.cos(backend.radians(lat_1)) * backend.cos(
        backend.radians(lat_2)
    )
    haversine = (
        backend.sin(lat_delta / 2) ** 2 + cos_product * backend.sin(lon_delta / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * backend.atan2(backend.sqrt(haversine), backend.sqrt(abs(1 - haversine)))
    )
