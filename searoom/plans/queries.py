"""Query entry points for the batch jobs. Each reads a data folder and writes its tables to a new run folder."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from searoom.incidents.trajectories import (
    get_event_span,
    as_incidents,
    extract_trajectories,
)
from searoom.plans import compaction, corrections, search
from searoom.plans.daily import DailyDetection
from searoom.plans.store import Outputs, corrected_table, pair_table
from searoom.sources.archive import add_to_archive
from searoom.sources.inputs import input_path
from searoom.sources.tables import Table
from searoom.sources.workspace import new_run_folder
from searoom.study import Study


def find_collision_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full search pipeline on the CSV archive and return the report of the most likely collision."""
    study = Study(spark, data_dir)
    folder = new_run_folder(spark, "search")
    archive_path = _export_archive(study, folder)
    return search.find_collision(
        spark, archive_path, Outputs.inside(folder), study.settings, multiline=True
    )


def plot_best_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full search pipeline and return the plot marks for the most likely collision."""
    study = Study(spark, data_dir)
    folder = new_run_folder(spark, "search")
    outputs = Outputs.inside(folder)
    search.find_collision(
        spark, _export_archive(study, folder), outputs, study.settings, multiline=True
    )
    return search.get_plot_marks(spark, outputs, study.settings)


def preprocess_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of moving-vessel reports for the study's month and region from the CSV archive."""
    study = Study(spark, data_dir)
    folder = new_run_folder(spark, "preprocess")
    archive_path = _export_archive(study, folder)
    return search.preprocess(
        spark, archive_path, Outputs.inside(folder), study.settings, multiline=True
    )


def detect_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all same-day report pairs from two moving vessels within 100 m and 30 s of each other."""
    study = Study(spark, data_dir)
    return search.detect(spark, _outputs_for_feed(study), study.settings)


def rank_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the shortlist of the 100 most likely collisions."""
    return _build_shortlist(Study(spark, data_dir))


def extract_best_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return both vessels' reports within ten minutes of the most likely collision."""
    study = Study(spark, data_dir)
    return search.extract_trajectory(spark, _run_ranking(study), study.settings)


def export_best_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a human-readable description of the most likely collision."""
    return search.export_report(spark, _run_ranking(Study(spark, data_dir)))


def shortlist_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' reports within ten minutes of each of the 100 most likely collisions."""
    study = Study(spark, data_dir)
    tracks = extract_trajectories(
        as_incidents(_build_shortlist(study)),
        study.moving,
        get_event_span(study.settings.windows),
    )
    return tracks.withColumnRenamed("incident_id", "score_rank")


def resume_daily_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-month failure with one day written but not marked complete, resume, and summarize daily pairs."""
    study = Study(spark, data_dir)
    table = pair_table(spark, new_run_folder(spark, "daily-pairs"))
    days = study.settings.period.days()
    midpoint = len(days) // 2
    interrupted = DailyDetection(study.feed, table, study.settings)
    interrupted.run(days[:midpoint])
    interrupted.store([days[midpoint]])

    resumed = DailyDetection(study.feed, table, study.settings)
    resumed.run()
    return resumed.summary()


def merge_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries of corrections and return the resulting table of moving-vessel positions."""
    study = Study(spark, data_dir)
    positions, _ = _build_corrected_positions(study, new_run_folder(spark, "merge"))
    return positions.read().drop("event_date")


def refresh_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections, refresh the stored close pairs and return the differences."""
    study = Study(spark, data_dir)
    folder = new_run_folder(spark, "refresh")
    stored_pairs = pair_table(spark, f"{folder}/close_pairs")
    stored_pairs.overwrite(study.traffic.close_pairs_by_day(), regroup=False)
    positions, affected_days = _build_corrected_positions(study, folder)
    return corrections.refresh_pairs(
        positions, stored_pairs, affected_days, study.settings
    )


def redetect_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one output folder's state after each of: a search, redetection on corrected positions, and reranking."""
    study = Study(spark, data_dir)
    outputs = _outputs_for_feed(study)
    settings = study.settings
    search.detect_and_rank(spark, outputs, settings)
    runs = [search.try_to_publish(spark, outputs)]

    corrected, _ = _build_corrected_positions(study, new_run_folder(spark, "merge"))
    outputs = replace(outputs, positions=corrected.path)
    for stage in (search.detect, search.rank):
        stage(spark, outputs, settings)
        runs.append(search.try_to_publish(spark, outputs))
    first, second, third = (
        run.select(lit(run_no).alias("run_no"), "*")
        for run_no, run in enumerate(runs, 1)
    )
    return first.union(second).union(third)


def compact_position_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the position table's hourly files and return daily statistics with file counts before and after."""
    table = compaction.position_table(spark, new_run_folder(spark, "positions"))
    compaction.append_by_hour(Study(spark, data_dir).moving, table)
    before = compaction.compact(table).select(
        "event_date", col("n_files").alias("files_before")
    )
    after = compaction.describe_file_layout(table).select(
        "event_date", col("n_files").alias("files_after")
    )
    per_day = (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("mmsi").alias("n_vessels"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return per_day.join(before, "event_date").join(after, "event_date")


def _export_archive(study: Study, folder: str) -> str:
    """Export the reports as CSV. Each file fits in one task, so reading with `multiline` loses no parallelism."""
    add_to_archive(study.table("ais_reports"), f"{folder}/csv")
    return f"{folder}/csv"


def _outputs_for_feed(study: Study) -> Outputs:
    """Return output paths that use the feed, already a typed position table, in place of the first stage's output."""
    outputs = Outputs.inside(new_run_folder(study.spark, "search"))
    return replace(outputs, positions=input_path(study.data_dir, "ais_positions"))


def _run_ranking(study: Study) -> Outputs:
    outputs = _outputs_for_feed(study)
    search.detect_and_rank(study.spark, outputs, study.settings)
    return outputs


def _build_shortlist(study: Study) -> DataFrame:
    return search.read_shortlist(study.spark, _run_ranking(study))


def _build_corrected_positions(study: Study, folder: str) -> tuple[Table, list[date]]:
    positions = corrected_table(study.spark, f"{folder}/positions")
    speeds = study.settings.speeds
    corrections.initialize_table(study.feed, positions, speeds)
    changes = study.table("position_changes")
    return positions, corrections.merge_changes(
        changes, positions, f"{folder}/rejected_changes", speeds
    )
