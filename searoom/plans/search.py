"""Five-stage batch pipeline that turns raw CSV files into a report of the most likely collision.

Each stage reads the persisted output of upstream stages and overwrites its own, so any stage can be rerun
independently, e.g. to rank the same pairs with different weights. Writing new pairs invalidates the existing
ranking, so a stale ranking is never published.
"""

import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    first,
    lit,
    timestamp_seconds,
    trim,
    unix_seconds,
)

from searoom.encounters import pairs, scoring
from searoom.encounters.candidates import filter_rankable_pairs
from searoom.errors import EmptyResultError, NotRankedError
from searoom.functions.clock import utc_date, format_utc_timestamp, format_utc_time
from searoom.functions.columns import first_match
from searoom.functions.text import display_name, null_if_empty
from searoom.functions.validity import is_moving
from searoom.incidents.plots import EMPTY_SVG, plot_incidents
from searoom.incidents.trajectories import (
    get_event_span,
    as_incidents,
    get_plot_markers,
)
from searoom.ingest.reports import clean_reports
from searoom.operators.skew import HotKeys
from searoom.plans.store import (
    Outputs,
    cleaned_table,
    pair_table,
    read_reports,
    event_date_column,
    with_event_date,
)
from searoom.settings import DEFAULTS, Period, Settings, Windows
from searoom.sources import files
from searoom.sources.archive import read_archive
from searoom.sources.results import read_csv_file, write_csv_file
from searoom.sources.tables import partition_values, read_parquet, table_exists
from searoom.sources.workspace import materialize
from searoom.tracks.cleaning import POSITION_KEY

log = logging.getLogger(__name__)

# Pair table metadata entry and flag, set when ranking ran but found no valid candidate.
_RANKING = "ranking"
_FOUND_NOTHING = "no_valid_candidate"
_RANKED_SCHEMA = """score_rank int, mmsi_1 string, mmsi_2 string, collision_minute bigint, event_date date,
    vessel_name_1 string, ts_1 timestamp, latitude_1 double, longitude_1 double, sog_1 double,
    vessel_name_2 string, ts_2 timestamp, latitude_2 double, longitude_2 double, sog_2 double,
    time_diff_seconds bigint, distance_m double,
    collision_ts timestamp, collision_latitude double, collision_longitude double, score double"""


def find_collision(
    spark: SparkSession,
    csv_dir: str,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    multiline: bool = False,
) -> DataFrame:
    """Run all five stages and render the plot. Return the report row, if any, with per-stage row counts."""
    positions = preprocess(spark, csv_dir, outputs, settings, multiline)
    n_valid_candidates = detect_and_rank(spark, outputs, settings)
    trajectory = extract_trajectory(spark, outputs, settings)
    report = export_report(spark, outputs)
    _publish_plot(spark, outputs, trajectory, settings)
    row_counts = {
        "n_positions": positions.count(),
        "n_pairs": pair_table(spark, outputs.pairs).read().count(),
        "n_valid_candidates": n_valid_candidates,
        "n_trajectory_rows": trajectory.count(),
    }
    return report.withColumns(
        {name: lit(count).cast("long") for name, count in row_counts.items()}
    )


def preprocess(
    spark: SparkSession,
    csv_dir: str,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    multiline: bool = False,
) -> DataFrame:
    """Stage 1: write and return the reports of moving vessels within the study period and region."""
    cleaned = clean_reports(read_archive(spark, csv_dir, multiline), settings)
    table = cleaned_table(spark, outputs.positions)
    # The input files are already split by day, so the largest stage can skip the shuffle.
    table.overwrite(with_event_date(cleaned), regroup=False)
    if files.has_data(spark, table.path):
        log.info("Stored the cleaned positions at %s", table.path)
    else:
        log.warning(
            "%s has no moving report within %s and %s",
            csv_dir,
            settings.period,
            settings.region,
        )
    return table.read().drop("event_date")


def detect(
    spark: SparkSession, outputs: Outputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage 2: write and return all close pairs in the stored positions, invalidating any existing ranking."""
    _store_pairs(spark, outputs, settings, settings.period)
    return pair_table(spark, outputs.pairs).read().select(pairs.PAIR_COLUMNS)


def rank(
    spark: SparkSession,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    floods: HotKeys | None = None,
) -> int:
    """Stage 3: write the shortlist with all evidence columns, and export the top-ranked row as CSV.

    Return the number of valid candidates. If zero, the previous ranking is invalidated and no new one is written.
    """
    table = pair_table(spark, outputs.pairs)
    stored_pairs = table.read()
    reports = read_reports(
        spark, outputs.positions, _get_evidence_period(stored_pairs, settings.windows)
    )
    invalidate_ranking(spark, outputs)
    rankable_pairs = filter_rankable_pairs(stored_pairs, settings.validation)
    scored = materialize(scoring.score_pairs(rankable_pairs, reports, settings, floods))
    if not (n_valid := scored.count()):
        table.write_note(_RANKING, {_FOUND_NOTHING: True})
        log.warning("No candidate passed validation")
        return 0
    scoring.shortlist(scored, settings.shortlist_size).write.mode("overwrite").parquet(
        outputs.shortlist
    )
    write_csv_file(
        spark.read.parquet(outputs.shortlist).filter(col("score_rank") == 1),
        outputs.best,
    )
    log.info("Stored the best of %d valid candidates at %s", n_valid, outputs.shortlist)
    return n_valid


def detect_and_rank(
    spark: SparkSession, outputs: Outputs, settings: Settings = DEFAULTS
) -> int:
    """Run stages 2 and 3, detecting hot keys once for both to avoid an extra scan of the positions."""
    traffic = _store_pairs(
        spark,
        outputs,
        settings,
        settings.period.widened(settings.windows.report_reach_seconds),
    )
    return rank(spark, outputs, settings, traffic.floods)


def invalidate_ranking(spark: SparkSession, outputs: Outputs) -> None:
    """Clear the best encounter, shortlist and plot if they exist. Call this before modifying the pairs."""
    if files.exists(spark, outputs.best):
        files.write_text(spark, outputs.best, "")
    if table_exists(spark, outputs.shortlist):
        _empty_ranking(spark).write.mode("overwrite").parquet(outputs.shortlist)
    if files.exists(spark, outputs.plot):
        files.write_text(spark, outputs.plot, EMPTY_SVG)
    if (table := pair_table(spark, outputs.pairs)).note(_RANKING):
        table.write_note(_RANKING, {})


def read_shortlist(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Read the ranked encounters without evidence columns. The result is empty if there is no current ranking."""
    if not table_exists(spark, outputs.shortlist):
        return _empty_ranking(spark)
    return read_parquet(spark, outputs.shortlist, _RANKED_SCHEMA)


def _store_pairs(
    spark: SparkSession, outputs: Outputs, settings: Settings, period: Period
) -> pairs.TrafficDataset:
    traffic = pairs.TrafficDataset(
        read_reports(spark, outputs.positions, period), settings
    )
    invalidate_ranking(spark, outputs)
    pair_table(spark, outputs.pairs).overwrite(
        traffic.close_pairs_by_day(), regroup=False
    )
    log.info("Stored the close pairs at %s", outputs.pairs)
    return traffic


def _get_evidence_period(stored_pairs: DataFrame, windows: Windows) -> Period | None:
    """Return the date range of reports needed to score the pairs, to avoid a full scan of a multi-year table."""
    event_dates = partition_values(stored_pairs, "event_date")
    return (
        Period(event_dates[0], event_dates[-1]).widened(windows.report_reach_seconds)
        if event_dates
        else None
    )


def extract_trajectory(
    spark: SparkSession,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Stage 4: publish and return both vessels' reports around the best encounter.

    If there is no encounter or track, write a header-only file, then log a warning or, if `strict`, raise.
    """
    reports = read_reports(spark, outputs.positions)
    best = _read_best(spark, outputs)
    track = _filter_encounter_reports(best, reports, settings)
    empty_message = (
        _no_encounter_message(outputs)
        if best.isEmpty()
        else f"{outputs.positions} has no track for {outputs.best}"
    )
    return _publish(
        track, outputs.trajectory, empty_message, strict, order_by=POSITION_KEY
    )


def _filter_encounter_reports(
    encounter: DataFrame, reports: DataFrame, settings: Settings
) -> DataFrame:
    """Return both vessels' in-motion reports within the encounter's time window, with a `display_name` column.

    Filtering on literals enables partition pruning and lets predicate pushdown skip most row groups.
    """
    name_entries = [
        (col(f"mmsi_{n}"), display_name(trim(f"vessel_name_{n}"), f"mmsi_{n}"))
        for n in (1, 2)
    ]
    epoch_seconds, names = encounter.select(
        unix_seconds("collision_ts"), create_map(*chain(*name_entries))
    ).first() or (0, {})
    window_seconds = settings.windows.trajectory_seconds
    start, end = (
        timestamp_seconds(lit(epoch_seconds + offset))
        for offset in (-window_seconds, window_seconds)
    )
    name_col = first_match(
        (col("mmsi") == mmsi, name) for mmsi, name in names.items()
    ).cast("string")
    return (
        reports.filter(
            event_date_column(reports).between(utc_date(start), utc_date(end))
        )
        .filter(
            col("mmsi").isin(*names)
            & col("ts").between(start, end)
            & is_moving(settings.speeds)
        )
        .select(
            "ts",
            "mmsi",
            "vessel_name",
            "latitude",
            "longitude",
            "sog",
            name_col.alias("display_name"),
        )
    )


def export_report(
    spark: SparkSession, outputs: Outputs, strict: bool = False
) -> DataFrame:
    """Stage 5: publish and return the best encounter in human-readable form.

    If there is no encounter, write a header-only file, then log a warning or, if `strict`, raise.
    """
    return _publish(
        format_ranking(_read_best(spark, outputs)),
        outputs.report,
        _no_encounter_message(outputs),
        strict,
    )


def try_to_publish(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Run stage 5 if there is a current ranking. Return a one-row summary with row counts and a `published` flag."""
    try:
        report = export_report(spark, outputs)
    except NotRankedError as exc:
        log.warning("%s", exc)
        report = format_ranking(_empty_ranking(spark))
    dfs_to_count = {
        "n_pairs": pair_table(spark, outputs.pairs).read(),
        "n_ranked": read_shortlist(spark, outputs),
    }
    return report.agg(
        *(
            lit(df.count()).cast("long").alias(name)
            for name, df in dfs_to_count.items()
        ),
        (F.count("*") > 0).alias("published"),
        *(
            first(name).alias(name)
            for name in ("mmsi_1", "mmsi_2", "collision_time", "collision_score")
        ),
    )


def plot(spark: SparkSession, outputs: Outputs, settings: Settings = DEFAULTS) -> None:
    """Publish an SVG plot of the best encounter, or a blank plot if there is none."""
    reports = read_reports(spark, outputs.positions)
    _publish_plot(
        spark,
        outputs,
        _filter_encounter_reports(_read_best(spark, outputs), reports, settings),
        settings,
    )


def get_plot_marks(
    spark: SparkSession, outputs: Outputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per plot marker, covering both tracks and the 'collision' point."""
    best = _read_best(spark, outputs)
    track = _filter_encounter_reports(
        best, read_reports(spark, outputs.positions), settings
    )
    collision_marker = best.select(
        lit("collision").alias("mark"),
        col("mmsi_1").alias("mmsi"),
        lit(0).alias("idx"),
        *(col(f"collision_{axis}").alias(axis) for axis in ("latitude", "longitude")),
        format_utc_time("collision_ts").alias("time_label"),
    )
    track_markers = get_plot_markers(
        as_incidents(best), track, get_event_span(settings.windows)
    ).drop("incident_id")
    return track_markers.unionByName(collision_marker, allowMissingColumns=True)


def _publish_plot(
    spark: SparkSession, outputs: Outputs, track: DataFrame, settings: Settings
) -> None:
    plot_row = plot_incidents(
        as_incidents(_read_best(spark, outputs)),
        track,
        get_event_span(settings.windows),
    ).first()
    files.write_text(spark, outputs.plot, plot_row.svg if plot_row else EMPTY_SVG)
    log.info("Published %s", outputs.plot)


def format_ranking(ranked: DataFrame) -> DataFrame:
    """Format ranked encounters with UTC time strings, numbers rounded to meaningful precision and readable names."""

    def vessel_columns(side: int) -> list[Column]:
        return [
            null_if_empty(trim(f"vessel_name_{side}")).alias(f"vessel_name_{side}"),
            col(f"mmsi_{side}"),
            format_utc_timestamp(f"ts_{side}").alias(f"vessel_{side}_ais_time"),
            *(
                F.round(f"{axis}_{side}", 6).alias(f"vessel_{side}_{axis}")
                for axis in ("latitude", "longitude")
            ),
            F.round(f"sog_{side}", 2).alias(f"vessel_{side}_speed_knots"),
        ]

    return ranked.select(
        format_utc_timestamp("collision_ts").alias("collision_time"),
        *(
            F.round(name, 6).alias(name)
            for name in ("collision_latitude", "collision_longitude")
        ),
        *vessel_columns(1),
        *vessel_columns(2),
        F.round("distance_m", 2).alias("distance_between_vessels_m"),
        "time_diff_seconds",
        F.round("score", 2).alias("collision_score"),
    )


def _read_best(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """The stored best row, or none if the current pairs were ranked and have no valid candidate."""
    if pair_table(spark, outputs.pairs).note(_RANKING).get(_FOUND_NOTHING):
        return _empty_ranking(spark)
    if not files.read_text(spark, outputs.best):
        raise NotRankedError(
            f"{outputs.best} is missing or was withdrawn by a new detection: rank the pairs first"
        )
    best = materialize(read_csv_file(spark, outputs.best, _RANKED_SCHEMA))
    if not best.filter(col("collision_ts").isNull()).isEmpty():
        raise EmptyResultError(f"The encounter in {outputs.best} has no collision time")
    return best


def _empty_ranking(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _RANKED_SCHEMA).limit(0)


def _no_encounter_message(outputs: Outputs) -> str:
    return f"There is no encounter to publish: the ranking of {outputs.pairs} found no valid candidate"


def _publish(
    df: DataFrame,
    path: str,
    empty_message: str,
    strict: bool,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` as a single CSV file and return it. If it is empty, log a warning or, if `strict`, raise."""
    # Materialize first; otherwise the single write task would also run the entire upstream scan.
    df = materialize(df)
    write_csv_file(df, path, order_by)
    if not df.isEmpty():
        log.info("Published %s", path)
    elif strict:
        raise EmptyResultError(empty_message)
    else:
        log.warning(empty_message)
    return df
