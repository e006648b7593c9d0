"""Tables shared by the batch jobs. All are partitioned by UTC date and sorted by vessel and time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from searoom.encounters.pairs import PAIR_SCHEMA
from searoom.functions.clock import utc_date
from searoom.settings import Period
from searoom.sources.tables import Table, read_parquet

REPORT_SCHEMA = "mmsi string, ts timestamp, vessel_name string, latitude double, longitude double, sog double"
CLEANED_SCHEMA = """ts timestamp, time_bucket bigint, mmsi string, vessel_name string, latitude double,
    longitude double, sog double, distance_from_center_km double"""


@dataclass(frozen=True)
class Outputs:
    """Output paths for the stages of the search pipeline."""

    positions: str
    pairs: str
    shortlist: str
    best: str
    trajectory: str
    report: str
    plot: str

    @classmethod
    def inside(cls, base_dir: str) -> "Outputs":
        """Return the default output paths under `base_dir`."""
        return cls(
            positions=f"{base_dir}/positions",
            pairs=f"{base_dir}/close_pairs",
            shortlist=f"{base_dir}/shortlist",
            best=f"{base_dir}/best_encounter.csv",
            trajectory=f"{base_dir}/best_trajectory.csv",
            report=f"{base_dir}/collision_report.csv",
            plot=f"{base_dir}/collision_plot.svg",
        )


def with_event_date(reports: DataFrame) -> DataFrame:
    """Add the partition column `event_date`."""
    return reports.withColumn("event_date", utc_date("ts"))


def event_date_column(reports: DataFrame) -> Column:
    """Return the report date, using the partition column when available to enable partition pruning."""
    return reports["event_date"] if "event_date" in reports.columns else utc_date("ts")


def cleaned_table(spark: SparkSession, path: str) -> Table:
    """Return the table of the study's cleaned moving-vessel reports, including duplicates."""
    return Table(
        spark, path, f"{CLEANED_SCHEMA}, event_date date", "event_date", ("mmsi", "ts")
    )


def corrected_table(spark: SparkSession, path: str) -> Table:
    """Return the table of moving-vessel reports, unique by vessel, time and position, with their last change ID."""
    return Table(
        spark,
        path,
        f"{REPORT_SCHEMA}, last_change_id bigint, event_date date",
        "event_date",
        ("mmsi", "ts"),
    )


def pair_table(spark: SparkSession, path: str) -> Table:
    """Return the table of detected close pairs."""
    return Table(
        spark, path, PAIR_SCHEMA, "event_date", ("mmsi_1", "mmsi_2", "collision_ts")
    )


def read_reports(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read the report columns from any typed position table, plus its partition column if present.

    If `period` is given, filter to those dates, pruning partitions when the table is partitioned by date.
    """
    table = Table(spark, path, f"{REPORT_SCHEMA}, event_date date", "event_date", ())
    reports = (
        table.read()
        if table.is_mid_update()
        else read_parquet(spark, path, REPORT_SCHEMA)
    )
    return (
        reports.filter(
            event_date_column(reports).between(period.first_day, period.last_day)
        )
        if period
        else reports
    )
