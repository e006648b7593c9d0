"""Streaming jobs that update tables incrementally. Each takes the feed and an output and returns its active queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    min_by,
    session_window,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from searoom.encounters.pairs import within_box
from searoom.functions.validity import has_speed, has_required_fields, is_moving
from searoom.ingest.reports import clean_reports
from searoom.operators.batches import drop_nearby_duplicates
from searoom.operators.proximity import join_areas, pair_vessels
from searoom.operators.ranking import best_per_group
from searoom.plans.store import with_event_date
from searoom.settings import DEFAULTS, Settings
from searoom.sources.tables import VesselTable
from searoom.streaming.feed import (
    is_end_of_feed,
    is_on_time,
    filter_on_time_or_end_of_feed,
    with_watermark,
)
from searoom.streaming.lookback import MicroBatch, LookbackJob
from searoom.streaming.output import StreamOutput, starting_with
from searoom.tracks.cleaning import POSITION_KEY, REPORT_COLUMNS

_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_LATEST_SCHEMA = "mmsi string, ts timestamp, latitude double, longitude double, received_at timestamp, n_reports bigint"


def preprocess(
    raw_df: DataFrame, output: StreamOutput, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Clean the CSV archive stream and append it to the `positions` table, which the batch search can read."""
    return [
        output.append(
            with_event_date(clean_reports(raw_df, settings)),
            "positions",
            partition_by=["event_date"],
        )
    ]


def deduplicate(
    feed: DataFrame, output: StreamOutput, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Deduplicate on-time moving reports into `distinct_positions` and route early or late ones to `untimely`."""
    # State keys are compared as bytes; adding zero normalizes -0.0 to 0.0.
    normalized_coords = {axis: col(axis) + 0.0 for axis in ("latitude", "longitude")}
    on_time_df = filter_on_time_or_end_of_feed(
        feed, is_moving(settings.speeds), settings.live
    )
    # On a stream, dropDuplicates alone would shuffle every duplicate to the task that holds its state.
    pre_deduped = drop_nearby_duplicates(
        on_time_df.select(REPORT_COLUMNS).withColumns(normalized_coords), POSITION_KEY
    )
    return [
        output.append(
            with_watermark(pre_deduped, settings.live).dropDuplicates(POSITION_KEY),
            "distinct_positions",
        ),
        output.append(
            feed.filter(is_moving(settings.speeds) & ~is_on_time(settings.live)),
            "untimely",
        ),
    ]


def close_pairs(
    feed: DataFrame, output: StreamOutput, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Write each pair of nearby positions to `close_pairs` as soon as both have arrived."""
    rule = settings.pairs

    def find_new_pairs(batch: MicroBatch) -> DataFrame:
        positions = batch.reports.groupBy(POSITION_KEY).agg(
            bool_and("is_new").alias("is_new")
        )
        pair_filter = (col("is_new_1") | col("is_new_2")) & within_box(rule)
        pairs = pair_vessels(
            positions,
            rule.max_distance_m,
            rule.max_seconds,
            pair_filter,
            source=batch.reports,
        )
        return pairs.drop("is_new_1", "is_new_2")

    on_time_df = filter_on_time_or_end_of_feed(
        feed, is_moving(settings.speeds), settings.live
    )
    job = LookbackJob(
        output, "close_pairs", settings.live, rule.max_seconds, find_new_pairs
    )
    return [job.start(on_time_df.select(*POSITION_KEY, "received_at"))]


def area_traffic(
    feed: DataFrame,
    output: StreamOutput,
    areas: DataFrame,
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Write traffic metrics per watch area to `area_traffic` as each hourly window closes.

    Aggregating by vessel first gives exact distinct counts without storing a set of ids in any state row.
    """
    on_time_df = filter_on_time_or_end_of_feed(
        feed, is_moving(settings.speeds), settings.live
    )
    per_vessel = (
        join_areas(with_watermark(on_time_df, settings.live), areas)
        .groupBy("area_id", window("ts", "1 hour"), "mmsi")
        .agg(
            count("*").alias("n_reports"),
            F.sum("sog").alias("sog_sum"),
            F.max("sog").alias("max_sog"),
        )
    )
    metrics = {
        "n_reports": F.sum("n_reports"),
        "n_vessels": count("*"),
        "avg_sog": F.sum("sog_sum") / F.sum("n_reports"),
        "max_sog": F.max("max_sog"),
    }
    per_area = per_vessel.groupBy("area_id", "window").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    hourly_traffic = per_area.select(
        "area_id", col("window.start").alias("hour_start"), *metrics
    )
    return [output.append(hourly_traffic, "area_traffic")]


def track_sessions(
    feed: DataFrame, output: StreamOutput, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Sessionize each vessel's reports and write each session to `sessions` once it closes."""
    on_time_df = filter_on_time_or_end_of_feed(
        feed, has_speed(settings.speeds), settings.live
    )
    sessions = (
        with_watermark(on_time_df, settings.live)
        .groupBy(
            "mmsi", session_window("ts", f"{settings.live.session_gap_seconds} seconds")
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_reports"),
            F.max(struct("ts", "sog")).sog.alias("last_sog"),
        )
        .drop("session_window")
        .withColumn(
            "ended_under_way", col("last_sog") >= settings.aftermath.under_way_knots
        )
    )
    # Without local merging, every report for a hot key would be shuffled to the one task that holds its state.
    with starting_with(feed.sparkSession, {_MERGE_SESSIONS_BEFORE_SHUFFLE: True}):
        return [output.append(sessions, "sessions")]


def latest_positions(feed: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Upsert each vessel's latest position into `latest_positions`, no matter how late its reports arrive."""
    latest_first = struct(
        -unix_micros("ts"), -unix_micros("received_at"), "latitude", "longitude"
    )
    updates = (
        feed.filter(
            has_required_fields()
            & (col("ts") <= col("received_at"))
            & ~is_end_of_feed()
        )
        .groupBy("mmsi")
        .agg(
            min_by(
                struct("ts", "latitude", "longitude", "received_at"), latest_first
            ).alias("newest"),
            count("*").alias("n_reports"),
        )
        .select("mmsi", "newest.*", "n_reports")
    )
    table = latest_table(feed.sparkSession, output)
    return [
        output.for_each_batch(
            updates,
            "latest_positions",
            lambda batch, _: table.upsert(batch),
            mode="update",
        )
    ]


def latest_table(spark: SparkSession, output: StreamOutput) -> VesselTable:
    """Return the target table of `latest_positions`."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        # Counts are cumulative, so the highest count identifies the latest row and batch retries are idempotent.
        return best_per_group(df, ["mmsi"], [-col("n_reports")])

    return VesselTable(
        spark, output.path("latest_positions"), _LATEST_SCHEMA, get_latest_records
    )
