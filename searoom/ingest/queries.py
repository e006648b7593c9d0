"""Predefined queries over the raw text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.ingest import loading, reports
from searoom.sources.workspace import new_run_folder
from searoom.study import Study


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive records into typed columns. Unparseable values become null and no rows are dropped."""
    return reports.type_reports(
        Study(spark, data_dir).table("ais_reports"), "source_file"
    )


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load relay station CSV lines into a Parquet table of typed reports, each with its parse status."""
    study = Study(spark, data_dir)
    output_dir = new_run_folder(spark, "relay-lines")
    loading.load_relay_lines(
        study.table("ais_csv_lines"),
        f"{output_dir}/reports",
        f"{output_dir}/quarantine",
    )
    return spark.read.parquet(f"{output_dir}/reports")


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return accepted and rejected counts by file and reason."""
    study = Study(spark, data_dir)
    return loading.quarantine(
        study.table("ais_reports"), new_run_folder(spark, "quarantine"), study.settings
    )
