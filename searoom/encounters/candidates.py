"""Reducing close pairs to candidates and episodes, and measuring the contact around each candidate."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, struct, unix_seconds

from searoom.encounters.pairs import PAIR_COLUMNS, VESSEL_PAIR
from searoom.functions.clock import HOUR, MINUTE, seconds_between, time_slot
from searoom.functions.geo import millimetres
from searoom.operators.batches import Batches, map_batches
from searoom.operators.ranking import best_per_group, with_global_row_number
from searoom.operators.timeline import drop_context, assign_time_blocks, session_slots
from searoom.settings import DEFAULTS, Validation, Windows
from searoom.sources.workspace import materialize, materialize_with_ids

CANDIDATE_KEY = [*VESSEL_PAIR, "collision_minute"]
CANDIDATE_COLUMNS = [
    *CANDIDATE_KEY,
    *(name for name in PAIR_COLUMNS if name not in VESSEL_PAIR),
]
DENSITY_COLUMNS = ["raw_close_event_count", "raw_min_distance_m", "raw_max_distance_m"]
DURATION_COLUMNS = [
    "close_event_count",
    "first_close_ts",
    "last_close_ts",
    "close_duration_seconds",
]

# What decides between pairs that are equally far apart.
_TIE_BREAKERS = ["time_diff_seconds", "ts_1", "ts_2"]
# Two vessels that stay together for weeks are windowed in blocks of this length.
_BLOCK_SECONDS = 3 * HOUR


def filter_rankable_pairs(
    pairs: DataFrame, limits: Validation = DEFAULTS.validation
) -> DataFrame:
    """Leave out stored pairs that are too loose to rank, as a detection with wider limits writes them."""
    return pairs.filter(
        col("collision_ts").isNotNull()
        & (col("distance_m") <= limits.max_pair_distance_m)
        & (col("time_diff_seconds") <= limits.max_pair_seconds)
    )


def get_closest_pairs_per_minute(pairs: DataFrame) -> DataFrame:
    """The candidates: for each two vessels and minute, their closest pair."""
    return best_per_group(
        _add_collision_minute(pairs),
        ["collision_minute", *VESSEL_PAIR],
        _distance_sort_keys(),
    )


def materialize_candidate_keys(candidates: DataFrame, *carried: str) -> DataFrame:
    """The key and the time of each candidate, materialized with a `row_id` under which to gather evidence."""
    return materialize_with_ids(
        candidates.select(*CANDIDATE_KEY, "collision_ts", *carried)
    )


def _add_collision_minute(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "collision_minute", time_slot("collision_ts", MINUTE)
    ).select(CANDIDATE_COLUMNS)


def _distance_sort_keys() -> list[Column | str]:
    return [millimetres("distance_m"), *_TIE_BREAKERS]


def add_contact_features(
    pairs: DataFrame, windows: Windows = DEFAULTS.windows
) -> DataFrame:
    """The candidates with the density of the pairs, and the duration of the candidates, around each.

    One shuffle, by vessel pair and block of time, serves both frames and the choice of candidates between
    them. Pairs are reduced to one row per second, which bounds the frames, mostly before that shuffle.
    """
    key = [
        *VESSEL_PAIR,
        "block",
        "second",
        "collision_ts",
        "collision_minute",
        "is_context",
    ]
    details = (name for name in CANDIDATE_COLUMNS if name not in [*key, *_TIE_BREAKERS])
    # Context comes in whole minutes, or a block could choose another candidate than its neighbour.
    context = math.ceil(windows.pair_reach_seconds / MINUTE) * MINUTE
    blocks = assign_time_blocks(
        _preaggregate_pairs(pairs), "collision_ts", _BLOCK_SECONDS, context, context
    )
    times = {
        "second": unix_seconds("collision_ts"),
        "collision_minute": time_slot("collision_ts", MINUTE),
    }
    seconds = (
        blocks.repartition(*VESSEL_PAIR, "block")
        .withColumns(times)
        .groupBy(key)
        .agg(
            F.min(struct(*_distance_sort_keys(), *details)).alias("closest"),
            F.sum("n_pairs").alias("n_pairs"),
            F.min("nearest_m").alias("nearest_m"),
            F.max("farthest_m").alias("farthest_m"),
        )
    )
    in_order = Window.partitionBy(*VESSEL_PAIR, "block").orderBy("second")
    pairs_around = in_order.rangeBetween(
        -windows.density_seconds, windows.density_seconds
    )
    candidates_around = in_order.rangeBetween(
        -windows.duration_seconds, windows.duration_seconds
    )
    closest_first = Window.partitionBy(
        *VESSEL_PAIR, "block", "collision_minute"
    ).orderBy(*_distance_sort_keys())
    density = {
        "raw_close_event_count": F.sum("n_pairs").over(pairs_around),
        "raw_min_distance_m": F.min("nearest_m").over(pairs_around),
        "raw_max_distance_m": F.max("farthest_m").over(pairs_around),
    }
    duration = {
        "close_event_count": F.count("*").over(candidates_around),
        "first_close_ts": F.min("collision_ts").over(candidates_around),
        "last_close_ts": F.max("collision_ts").over(candidates_around),
    }
    return (
        seconds.select("*", "closest.*")
        .withColumns(density)
        .withColumn("place", row_number().over(closest_first))
        .filter(col("place") == 1)
        .withColumns(duration)
        .transform(drop_context)
        .withColumn(
            "close_duration_seconds", seconds_between("first_close_ts", "last_close_ts")
        )
        .select(*CANDIDATE_COLUMNS, *DENSITY_COLUMNS, *DURATION_COLUMNS)
    )


def _preaggregate_pairs(pairs: DataFrame) -> DataFrame:
    """In each Arrow batch, the closest pair of two vessels and a second, with their number and range of distances.

    An aggregate would shuffle its partial results by second, where no window can use them. A pair that is beaten
    within its minute is no candidate, so it keeps only the columns that say how close it is.
    """
    pairs = pairs.select(PAIR_COLUMNS)
    schema = f"{pairs.schema.toNullable().toDDL()}, n_pairs long, nearest_m double, farthest_m double"
    helpers = {
        "millimetres": millimetres("distance_m"),
        "collision_minute": time_slot("collision_ts", MINUTE),
    }
    return map_batches(pairs.withColumns(helpers), _aggregate_batches_by_second, schema)


def _aggregate_batches_by_second(batches: Batches) -> Batches:
    key = [*CANDIDATE_KEY, "collision_ts"]
    always_kept = {*key, "distance_m", *_TIE_BREAKERS}
    closest_first = [
        (name, "ascending")
        for name in ("millimetres", *_TIE_BREAKERS, *CANDIDATE_COLUMNS)
    ]
    totals = {
        "n_pairs": "row_count",
        "nearest_m": "distance_m_min",
        "farthest_m": "distance_m_max",
    }
    for batch in batches:
        rows = pa.table(batch).sort_by(closest_first, null_placement="at_start")
        groups = rows.append_column("row", [np.arange(len(rows))]).group_by(
            key, use_threads=False
        )
        seconds = groups.aggregate(
            [
                ("row", "min"),
                ("row", "count"),
                ("distance_m", "min"),
                ("distance_m", "max"),
            ]
        )
        seconds = seconds.sort_by([(name, "ascending") for name in key])
        minutes = seconds.group_by(CANDIDATE_KEY, use_threads=False).aggregate(
            [("row_min", "min")]
        )
        closest = seconds["row_min"]
        if_unbeaten = pc.if_else(
            pc.is_in(closest, minutes["row_min_min"]), closest, None
        )
        columns = {
            name: rows[name].take(closest if name in always_kept else if_unbeaten)
            for name in PAIR_COLUMNS
        }
        yield from pa.table(
            columns | {name: seconds[source] for name, source in totals.items()}
        ).to_batches()


def get_closest_candidates(candidates: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """The `limit` closest candidates, numbered in `candidate_id`.

    That is too many for one task. A count per decimetre shows how far out the limit falls, and only
    the candidates up to there are sorted, in parallel.
    """
    narrow = materialize(
        candidates.select(
            *CANDIDATE_KEY, "collision_ts", "time_diff_seconds", "distance_m"
        )
    )
    decimetre = floor(millimetres("distance_m") / 100)
    n_nearer, farthest = 0, 0
    for farthest, count in sorted(narrow.groupBy(decimetre).count().collect()):
        n_nearer += count
        if n_nearer >= limit:
            break
    order = [millimetres("distance_m"), "time_diff_seconds", *CANDIDATE_KEY]
    return with_global_row_number(
        narrow.filter(decimetre <= farthest), order, "candidate_id"
    ).filter(col("candidate_id") <= limit)


def episodes(pairs: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Each unbroken spell of closeness of two vessels, however long it lasts."""
    slots = session_slots(
        pairs,
        VESSEL_PAIR,
        "collision_ts",
        max_gap_seconds,
        F.count("*").alias("n_pairs"),
        F.min("distance_m").alias("min_distance_m"),
        F.min(struct(millimetres("distance_m"), "collision_ts")).alias("closest"),
    )
    return slots.groupBy(*VESSEL_PAIR, col("session_start").alias("start_ts")).agg(
        F.max("last_ts").alias("end_ts"),
        seconds_between(F.min("first_ts"), F.max("last_ts")).alias("duration_seconds"),
        F.sum("n_pairs").alias("n_pairs"),
        F.min("min_distance_m").alias("min_distance_m"),
        F.min("closest").collision_ts.alias("closest_ts"),
    )
