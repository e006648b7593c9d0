"""Predefined queries that run the streaming jobs.

Each query backfills its job from a data directory's recorded feed, using bounded micro-batches and one
restart halfway through, and returns the job's output table.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searoom.plans.store import cleaned_table
from searoom.sources.archive import add_to_archive, read_archive_stream
from searoom.sources.workspace import new_run_folder
from searoom.streaming import alerts, jobs
from searoom.streaming.feed import replay
from searoom.streaming.lookback import read_results
from searoom.streaming.output import SHUFFLE_PARTITIONS, StreamOutput, await_queries
from searoom.study import Study

Job = Callable[[DataFrame, StreamOutput], list[StreamingQuery]]

# Small enough for the default on-heap state store to hold one key per report.
_REPORTS_PER_STATE_PARTITION = 150_000


def stream_preprocess_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned position table incrementally from archive CSV files that arrive in two out-of-order loads."""
    study = Study(spark, data_dir)
    output = StreamOutput(new_run_folder(spark, "stream"))
    reports = study.table("ais_reports")
    landing_dir = output.path("landing")
    in_first_load = F.hash("source_file") < 0
    for load_filter in (in_first_load, ~in_first_load):
        add_to_archive(reports.filter(load_filter), landing_dir)
        await_queries(
            jobs.preprocess(
                read_archive_stream(spark, landing_dir, multiline=True),
                output,
                study.settings,
            )
        )
    return cleaned_table(spark, output.path("positions")).read().drop("event_date")


def stream_dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's on-time moving reports, deduplicated."""
    study = Study(spark, data_dir)
    output = _backfill(study, partial(jobs.deduplicate, settings=study.settings))
    return spark.read.parquet(output.path("distinct_positions"))


def stream_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position pairs from different vessels within 100 m and 30 s, matched as they arrive."""
    study = Study(spark, data_dir)
    output = _backfill(study, partial(jobs.close_pairs, settings=study.settings))
    return read_results(spark, output, "close_pairs")


def stream_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts, vessel counts and speed statistics per watch area and hour."""
    study = Study(spark, data_dir)
    output = _backfill(
        study,
        partial(
            jobs.area_traffic, areas=study.table("watch_areas"), settings=study.settings
        ),
    )
    return spark.read.parquet(output.path("area_traffic"))


def stream_track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's reporting sessions, flagging those that ended while it was under way."""
    study = Study(spark, data_dir)
    output = _backfill(study, partial(jobs.track_sessions, settings=study.settings))
    return spark.read.parquet(output.path("sessions"))


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position and report count for each vessel."""
    return jobs.latest_table(
        spark, _backfill(Study(spark, data_dir), jobs.latest_positions)
    ).read()


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPS jump alerts, evaluated in event-time order even when reports arrive out of order."""
    study = Study(spark, data_dir)
    return _backfill_alerts(study, alerts.jump_rule(study.settings))


def stream_collision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for likely collisions, each raised once the following twenty minutes of data are complete."""
    study = Study(spark, data_dir)
    return _backfill_alerts(study, alerts.collision_rule(study.settings))


def _backfill(study: Study, job: Job) -> StreamOutput:
    """Run a job on the recorded feed, limiting state partitions based on the feed size and core count."""
    spark = study.spark
    target = max(
        math.ceil(study.feed.count() / _REPORTS_PER_STATE_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    n_partitions = min(target, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    output = StreamOutput(
        new_run_folder(spark, "stream"), state_partitions=n_partitions
    )

    def run_job(feed: DataFrame) -> None:
        await_queries(job(feed, output))

    replay(
        study.feed,
        output.path("feed"),
        run_job,
        _REPORTS_PER_STATE_PARTITION,
        files_per_batch=max(n_partitions, 2),
    )
    return output


def _backfill_alerts(study: Study, rule: alerts.AlertRule) -> DataFrame:
    output = _backfill(
        study, partial(alerts.raise_alerts, rule=rule, settings=study.settings)
    )
    return alerts.read_alerts(study.spark, output, rule)
