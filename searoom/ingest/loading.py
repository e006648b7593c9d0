"""Loaders that write accepted records and quarantine rejected ones for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from searoom.functions.text import null_if_empty
from searoom.ingest.relay import BAD_QUOTES, parse_lines
from searoom.ingest.reports import KEPT, add_verdict
from searoom.settings import DEFAULTS, Settings
from searoom.sources.workspace import materialize


def load_relay_lines(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Write all lines as typed reports and quarantine the raw text of those that could not be split into fields."""
    is_malformed = col("line_status") == BAD_QUOTES
    parsed_lines = materialize(
        parse_lines(lines).withColumn("line_text", when(is_malformed, col("line_text")))
    )
    parsed_lines.drop("line_text").write.mode("overwrite").parquet(reports_path)
    malformed_lines = parsed_lines.filter(is_malformed).select(
        "source_file", "line_no", "line_text"
    )
    malformed_lines.hint("rebalance").write.mode("overwrite").parquet(quarantine_path)


def quarantine(
    raw_reports: DataFrame, quarantine_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write rejected reports unchanged, with their verdict, and return counts by file and verdict.

    Accepted counts are computed as total minus quarantined rows, which avoids parsing the archive twice.
    """
    rejected_reports = add_verdict(raw_reports, settings).filter(col("verdict") != KEPT)
    rejected_reports.write.mode("overwrite").parquet(quarantine_path)
    quarantined_reports = raw_reports.sparkSession.read.schema(
        rejected_reports.schema
    ).parquet(quarantine_path)

    key_cols = ["source_file", null_if_empty("mmsi").alias("mmsi")]
    count_deltas = (
        quarantined_reports.select(*key_cols, "verdict", lit(1).alias("n_rows"))
        .union(raw_reports.select(*key_cols, lit(KEPT), lit(1)))
        .union(quarantined_reports.select(*key_cols, lit(KEPT), lit(-1)))
    )
    return (
        count_deltas.groupBy("source_file", "verdict", "mmsi")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") > 0)
        .groupBy("source_file", "verdict")
        .agg(F.sum("n_rows").alias("n_rows"), count("mmsi").alias("n_vessels"))
    )
