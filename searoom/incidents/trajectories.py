"""Extract vessel tracks around incidents and compute their plot markers.

An incident is any row with `incident_id`, `event_ts`, and the `mmsi` and `vessel_name` of vessels
1 and 2. A track is a vessel's reports near that time, including duplicates, indexed from 0 by time,
latitude and longitude. Only `extract_trajectories` and `get_plot_markers` return every report; the other
functions pre-aggregate per second to limit skew from vessels with very high report volumes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from searoom.functions.clock import format_utc_time
from searoom.functions.columns import is_false_or_null
from searoom.functions.text import display_name
from searoom.operators.intervals import TimeInterval
from searoom.operators.ranking import with_global_row_number, with_running_total
from searoom.operators.skew import broadcast_or_merge
from searoom.settings import DEFAULTS, Windows
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import FIX, POSITION_KEY

TRACK_KEY = ["incident_id", "mmsi"]
_VESSEL_SECOND_KEY = ["mmsi", "ts"]

ARROWS_PER_TRACK = 6
MARGIN_FRACTION = 0.15
MIN_MARGIN_DEGREES = 0.01


def get_event_span(windows: Windows) -> TimeInterval:
    """Return the time interval covered by an incident's tracks."""
    return TimeInterval(
        "event_ts", windows.trajectory_seconds, windows.trajectory_seconds
    )


DEFAULT_EVENT_SPAN = get_event_span(DEFAULTS.windows)


def as_incidents(ranked_encounters: DataFrame) -> DataFrame:
    """Convert ranked encounters to the incident schema, using the rank as the ID."""
    return ranked_encounters.withColumnsRenamed(
        {
            "score_rank": "incident_id",
            "collision_ts": "event_ts",
            "collision_latitude": "latitude",
            "collision_longitude": "longitude",
        }
    )


def get_involved_vessels(incidents: DataFrame) -> DataFrame:
    """Explode timestamped incidents into one row per distinct vessel, with its `mmsi` and `display_name`."""
    second_mmsi = when(is_false_or_null(col("mmsi_1") == col("mmsi_2")), col("mmsi_2"))
    vessels = (
        struct(mmsi.alias("mmsi"), display_name(name, mmsi).alias("display_name"))
        for mmsi, name in (
            (col("mmsi_1"), "vessel_name_1"),
            (second_mmsi, "vessel_name_2"),
        )
    )
    return incidents.select("*", inline(array(*vessels))).dropna(
        subset=["event_ts", "mmsi"]
    )


def get_track_keys(incidents: DataFrame) -> DataFrame:
    """Return the incident ID, MMSI and event timestamp of each track."""
    return get_involved_vessels(incidents).select(*TRACK_KEY, "event_ts")


def extract_trajectories(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Return all reports from the involved vessels within `span` of each incident."""
    vessels = get_involved_vessels(incidents).select(
        *TRACK_KEY, "event_ts", "display_name"
    )
    return span.join(vessels, reports).select(
        *TRACK_KEY,
        "display_name",
        "ts",
        "seconds_from_event",
        "latitude",
        "longitude",
        "sog",
    )


def get_track_endpoints(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Return the point count and the first and last report of each track."""
    per_second_stats = span.join_seconds(
        get_track_keys(incidents),
        reports,
        count("*").alias("n_points"),
        F.min(struct(*FIX)).alias("start"),
        F.max(struct(*FIX)).alias("end"),
    )
    return per_second_stats.groupBy(TRACK_KEY).agg(
        F.sum("n_points").alias("n_points"),
        *(F.min("start")[name].alias(f"start_{name}") for name in FIX),
        *(F.max("end")[name].alias(f"end_{name}") for name in FIX),
    )


def compute_map_bounds(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Compute the padded bounding box of each incident's tracks."""
    per_second_bounds = span.join_seconds(
        get_track_keys(incidents),
        reports,
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )
    return per_second_bounds.groupBy("incident_id").agg(
        *padded_axis_bounds("lat", F.min("south"), F.max("north")),
        *padded_axis_bounds("lon", F.min("west"), F.max("east")),
    )


def padded_axis_bounds(axis: str, low: Column, high: Column) -> list[Column]:
    """Return `min_<axis>` and `max_<axis>` columns in degrees, padded by the margin."""
    margin = greatest((high - low) * MARGIN_FRACTION, lit(MIN_MARGIN_DEGREES))
    return [(low - margin).alias(f"min_{axis}"), (high + margin).alias(f"max_{axis}")]


def label_indexes(length: Column) -> Column:
    """Return the indexes at a track's start, one third, two thirds and end, or null for four points or fewer."""
    return when(
        length > 4, array(lit(0), floor(length / 3), floor(2 * length / 3), length - 1)
    )


def arrow_indexes(length: Column) -> Column:
    """Return evenly spaced track indexes, excluding the last point, or null for fewer than two points."""
    step = greatest(floor(length / ARROWS_PER_TRACK), lit(1))
    return when(length > 1, sequence(lit(0), length - 2, step))


def labels(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Return the reports at each track's `label_indexes`, with a formatted time label."""
    selected_reports = _select_reports_by_index(
        incidents, reports, span, label_indexes, run_length=1
    )
    return selected_reports.select(
        *TRACK_KEY, "idx", *FIX, format_utc_time("ts").alias("time_label")
    )


def get_direction_arrows(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Return the segment from each of a track's `arrow_indexes` to the next report, showing direction of travel."""
    endpoint_aggs = (
        F.max(when(col("number") == col("idx") + offset, col(axis))).alias(
            f"{prefix}_{axis}"
        )
        for offset, prefix in enumerate(("from", "to"))
        for axis in ("latitude", "longitude")
    )
    return (
        _select_reports_by_index(incidents, reports, span, arrow_indexes, run_length=2)
        .groupBy(*TRACK_KEY, "idx")
        .agg(*endpoint_aggs)
    )


def get_plot_markers(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Return one row per plot marker: every 'point', plus the 'start', 'end', 'time' and 'arrow' markers."""
    points = span.join(get_track_keys(incidents), reports).select(*TRACK_KEY, *FIX)
    numbered_points = with_global_row_number(points, [*TRACK_KEY, *FIX], "number")
    track_stats = numbered_points.groupBy(TRACK_KEY).agg(
        F.min("number").alias("first_number"), count("*").alias("length")
    )
    next_points = numbered_points.select(col("number") - 1, *FIX[1:]).toDF(
        "number", "to_latitude", "to_longitude"
    )
    idx = col("number") - col("first_number")
    length = col("length")
    marker_type = col("mark")
    marker_conditions = {
        "point": lit(True),
        "start": idx == 0,
        "end": idx == length - 1,
        "time": array_contains(label_indexes(length), idx),
        "arrow": array_contains(arrow_indexes(length), idx),
    }
    markers = array_compact(
        array(*(when(condition, name) for name, condition in marker_conditions.items()))
    )
    return (
        numbered_points.join(broadcast_or_merge(track_stats), TRACK_KEY)
        .join(next_points, "number", "left")
        .withColumn("mark", explode(markers))
        .select(
            "mark",
            *TRACK_KEY,
            idx.alias("idx"),
            "latitude",
            "longitude",
            *(
                when(marker_type == "arrow", col(name)).alias(name)
                for name in ("to_latitude", "to_longitude")
            ),
            when(~marker_type.isin("point", "arrow"), format_utc_time("ts")).alias(
                "time_label"
            ),
        )
    )


def _select_reports_by_index(
    incidents: DataFrame,
    reports: DataFrame,
    span: TimeInterval,
    get_indexes: Callable[[Column], Column],
    run_length: int,
) -> DataFrame:
    """Select `run_length` consecutive reports, with their `number`, from each `idx` in `get_indexes(length)`.

    Avoids numbering every report in a track: cumulative counts per second locate the second containing an index,
    and counts per position locate the report within it. Only those seconds are sorted, using a distributed sort,
    because a stuck clock can give an unbounded number of positions the same timestamp.
    """
    track_keys = get_track_keys(incidents)
    position_counts = materialize(
        span.prune(track_keys, reports)
        .groupBy(POSITION_KEY)
        .agg(count("*").alias("copies"))
    )
    per_second_counts = position_counts.groupBy(_VESSEL_SECOND_KEY).agg(
        F.sum("copies").alias("n_reports")
    )

    track_window = Window.partitionBy(TRACK_KEY)
    target_seconds = materialize(
        span.join(track_keys, per_second_counts)
        .withColumn(
            "reports_through", F.sum("n_reports").over(track_window.orderBy("ts"))
        )
        .withColumn("length", F.sum("n_reports").over(track_window))
        .withColumn("idx", explode(get_indexes(col("length"))))
        .withColumn(
            "number",
            explode(array(*(col("idx") + offset for offset in range(run_length)))),
        )
        .withColumn("later_in_second", col("reports_through") - 1 - col("number"))
        .filter(col("later_in_second").between(0, col("n_reports") - 1))
    )
    running_totals = materialize(
        with_running_total(
            position_counts.join(target_seconds, _VESSEL_SECOND_KEY, "semi"),
            POSITION_KEY,
            "copies",
            "through",
        )
    )
    end_offsets = running_totals.groupBy(_VESSEL_SECOND_KEY).agg(
        F.max("through").alias("second_through")
    )
    targets = target_seconds.join(end_offsets, _VESSEL_SECOND_KEY).withColumn(
        "target", col("second_through") - col("later_in_second")
    )
    is_target = (col("through") - col("target")).between(0, col("copies") - 1)
    return running_totals.join(
        broadcast_or_merge(materialize(targets)), _VESSEL_SECOND_KEY
    ).filter(is_target)
