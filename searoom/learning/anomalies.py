"""Rank track segments by how anomalous they are for their location and ship type.

The baseline is three histograms (speed, course and turn) per grid cell and ship type. Sparse
histograms are smoothed by backing off to the cell, ship type and finally global histogram.
Scoring is leave-one-out, so a segment cannot lower its own anomaly score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    size,
    when,
)

from searoom.functions.clock import slot_start
from searoom.functions.columns import first_match
from searoom.functions.geo import map_cell
from searoom.learning.moves import compute_motion_per_minute
from searoom.operators.ranking import with_global_row_number
from searoom.sources.workspace import materialize
from searoom.traffic.maps import COARSE_DEGREES, MAP_CELL
from searoom.vessels.register import entries

SEGMENT_SECONDS = 600
MOTION_FEATURES = ("speed", "course", "turn")

_N_BINS = 12
# Grouping keys from coarsest to finest; each level uses the previous one as its prior.
_CONTEXT_KEYS = ([], ["ship_type"], MAP_CELL, [*MAP_CELL, "ship_type"])
# Weight of the prior, as an equivalent number of segments.
_PRIOR_PSEUDOCOUNT = 5.0
_SEGMENT_COLUMNS = [
    "mmsi",
    "stretch_start",
    "ship_type",
    "latitude",
    "longitude",
    "n_minutes",
    "avg_knots",
    "max_turn_degrees",
]


def rank_anomalous_segments(tracks: DataFrame, statics: DataFrame) -> DataFrame:
    """Rank all ten-minute track segments, most anomalous first.

    Each row has the start position, mean speed, sharpest turn, per-feature and total surprisal in
    bits, and `main_aspect`, the feature that contributes most to the score.
    """
    observations = materialize(_build_observations(tracks, statics))
    # Mean surprisal per minute, shrunk towards zero for segments with few minutes.
    surprisal = (
        -col("share")
        * log2(_smoothed_likelihood())
        * col("n_minutes")
        / (col("n_minutes") + 1)
    )
    feature_aggs = [
        F.round(
            F.sum(when(col("aspect") == feature, col("bits")).otherwise(0.0)), 6
        ).alias(f"{feature}_bits")
        for feature in MOTION_FEATURES
    ]
    bits = {feature: col(f"{feature}_bits") for feature in MOTION_FEATURES}
    top_feature = first_match(
        (value == greatest(*bits.values()), feature) for feature, value in bits.items()
    )
    scored = (
        observations.join(
            _build_histograms(observations), [*_CONTEXT_KEYS[-1], "aspect", "bin"]
        )
        .withColumn("bits", surprisal)
        .groupBy(_SEGMENT_COLUMNS)
        .agg(*feature_aggs)
        .withColumns({"anomaly_bits": sum(bits.values()), "main_aspect": top_feature})
    )
    return with_global_row_number(
        materialize(scored),
        [-col("anomaly_bits"), "mmsi", "stretch_start"],
        "anomaly_rank",
    )


def _smoothed_likelihood() -> Column:
    """Return the leave-one-out likelihood of a row's bin, smoothed from the coarsest context to the finest."""
    likelihood = lit(1 / _N_BINS)
    for level in range(len(_CONTEXT_KEYS)):
        bin_count = greatest(col(f"alike_{level}") - col("share"), lit(0.0))
        total_count = col(f"all_{level}") - 1
        likelihood = (bin_count + _PRIOR_PSEUDOCOUNT * likelihood) / (
            total_count + _PRIOR_PSEUDOCOUNT
        )
    return likelihood


def _bin_features() -> dict[str, Column]:
    """Return the bin index of each motion feature. Speed and turn use logarithmic bins."""
    return {
        "speed": least(floor(2 * log2(1 + col("knots"))), lit(_N_BINS - 1)),
        "course": floor(col("course") / (360 / _N_BINS)),
        "turn": floor(log2(1 + col("turn") / 5)),
    }


def _build_observations(tracks: DataFrame, statics: DataFrame) -> DataFrame:
    """Return one row per segment, feature and bin, with the `share` of the segment's minutes in that bin."""
    segments = (
        compute_motion_per_minute(tracks)
        .groupBy("mmsi", slot_start("ts", SEGMENT_SECONDS).alias("stretch_start"))
        .agg(
            min_by("latitude", "ts").alias("latitude"),
            min_by("longitude", "ts").alias("longitude"),
            count("*").alias("n_minutes"),
            F.round(avg("knots"), 2).alias("avg_knots"),
            F.round(F.max("turn"), 1).alias("max_turn_degrees"),
            # One element per minute of the segment.
            *(
                collect_list(bin_index).alias(feature)
                for feature, bin_index in _bin_features().items()
            ),
        )
    )
    minutes_in_bin = size("bins") - size(array_remove("bins", col("bin")))
    return (
        segments.join(entries(statics).select("mmsi", "ship_type"), "mmsi", "left")
        .fillna({"ship_type": "Undefined"})
        .unpivot(_SEGMENT_COLUMNS, list(MOTION_FEATURES), "aspect", "bins")
        .withColumn("bin", explode(array_distinct("bins")))
        .select(
            *_SEGMENT_COLUMNS,
            *map_cell(COARSE_DEGREES),
            "aspect",
            "bin",
            (minutes_in_bin / size("bins")).alias("share"),
        )
    )


def _build_histograms(observations: DataFrame) -> DataFrame:
    """For each cell, ship type, feature and bin, compute the bin and total segment counts at every context level."""
    finest_counts = materialize(
        observations.groupBy(*_CONTEXT_KEYS[-1], "aspect", "bin").agg(
            F.sum("share").alias("share")
        )
    )
    histograms = finest_counts.drop("share")
    for level, group_keys in enumerate(_CONTEXT_KEYS):
        counts = finest_counts.groupBy(*group_keys, "aspect", "bin").agg(
            F.sum("share").alias(f"alike_{level}")
        )
        counts = counts.withColumn(
            f"all_{level}",
            F.sum(f"alike_{level}").over(Window.partitionBy(*group_keys, "aspect")),
        )
        histograms = histograms.join(counts, [*group_keys, "aspect", "bin"])
    return histograms
