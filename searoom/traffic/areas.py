"""Geofencing: vessel positions and visits in watch areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lag, lead, lit, when

from searoom.functions.clock import DAY, seconds_between
from searoom.functions.columns import is_false_or_null
from searoom.operators.proximity import distance_from_center_m, join_areas
from searoom.operators.ranking import best_per_group
from searoom.operators.timeline import drop_context, assign_time_blocks
from searoom.tracks.cleaning import FIX, POSITION_KEY, transform_hot_vessel_days


def extract_area_positions(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per distinct position and area that contains it."""
    area_positions = join_areas(reports.select(POSITION_KEY).distinct(), areas)
    return area_positions.select("area_id", *POSITION_KEY, "distance_from_center_m")


def visits(
    reports: DataFrame, areas: DataFrame, max_gap_seconds: int = 3600
) -> DataFrame:
    """Sessionize each vessel's consecutive positions inside an area into visits.

    For positions in the same second, the smallest (latitude, longitude) is used. `seen_leaving`
    distinguishes an observed departure from a reporting gap. Visits are computed per day, and only
    segments of visits that span midnight are then sorted and merged.
    """
    segments = _daily_visit_segments(
        join_areas(_with_adjacent_positions(reports, max_gap_seconds), areas),
        max_gap_seconds,
    )
    # A segment with both a start and an end is a complete visit and gets its own window partition.
    complete_visit_key = when(isnotnull("seen_leaving"), col("first_ts"))
    window = Window.partitionBy("area_id", "mmsi", complete_visit_key).orderBy(
        "last_ts"
    )
    return (
        segments.withColumn("first_ts", F.max("first_ts").over(window))
        .groupBy("area_id", "mmsi", "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("n_positions").alias("n_positions"),
            F.max("seen_leaving").alias("seen_leaving"),
        )
    )


def _daily_visit_segments(area_positions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Aggregate positions into one segment per visit and day.

    `first_ts` is null if the visit began on an earlier day. `seen_leaving` is null if it ends on a later day.
    """

    def is_within_max_gap(neighbour: str) -> Column:
        return coalesce(
            F.abs(seconds_between("ts", f"{neighbour}_ts")) <= max_gap_seconds,
            lit(False),
        )

    def is_same_visit(neighbour: str) -> Column:
        distance = distance_from_center_m(
            f"{neighbour}_latitude", f"{neighbour}_longitude"
        )
        return is_within_max_gap(neighbour) & (distance <= col("radius_m"))

    window = Window.partitionBy("mmsi", "block", "area_id").orderBy("ts")
    return (
        area_positions.withColumn("entered_at", when(~is_same_visit("prev"), col("ts")))
        .withColumn(
            "seen_leaving", when(~is_same_visit("next"), is_within_max_gap("next"))
        )
        .withColumn("first_ts", F.max("entered_at").over(window))
        .groupBy("mmsi", "block", "area_id", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            count("*").alias("n_positions"),
            F.max("seen_leaving").alias("seen_leaving"),
        )
    )


def _with_adjacent_positions(reports: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Keep the first position per vessel and second, and add the previous and next positions using daily blocks."""
    positions = transform_hot_vessel_days(
        reports.select(POSITION_KEY),
        lambda hot_df: best_per_group(
            hot_df, ["ts", "mmsi"], ["latitude", "longitude"]
        ),
    )
    window = Window.partitionBy("mmsi", "block").orderBy(FIX)
    prev_columns = {f"prev_{name}": lag(name).over(window) for name in FIX}
    next_columns = {f"next_{name}": lead(name).over(window) for name in FIX}
    return (
        assign_time_blocks(positions, "ts", DAY, max_gap_seconds, max_gap_seconds)
        .withColumn(
            "opens_second", is_false_or_null(lag("ts").over(window) == col("ts"))
        )
        .filter("opens_second")
        .withColumns(prev_columns | next_columns)
        .transform(drop_context)
    )
