"""Read and write the archive of daily CSV position reports delivered by coastal stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from searoom.errors import MissingInputError
from searoom.sources import files

# Maps CSV header fields to internal column names.
HEADER = {
    "# Timestamp": "timestamp_raw",
    "Type of mobile": "mobile_type",
    "MMSI": "mmsi",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Navigational status": "nav_status",
    "SOG": "sog",
    "COG": "cog",
    "Heading": "heading",
    "Name": "vessel_name",
    "Ship type": "ship_type",
    "Destination": "destination",
}
USED_FIELDS = ("# Timestamp", "MMSI", "Latitude", "Longitude", "SOG", "Name")

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable enforceSchema so that a file with a mismatched header fails instead of being read by position.
_READ_OPTIONS = CSV_DIALECT | {"recursiveFileLookup": True, "enforceSchema": False}


def read_archive(
    spark: SparkSession, archive_dir: str, multiline: bool = False
) -> DataFrame:
    """Recursively read `USED_FIELDS` as strings, matched by header name, and add a `source_file` column.

    `multiline` allows line breaks inside quoted fields, but makes files unsplittable (one task per file).
    """
    if not files.has_data(spark, archive_dir):
        raise MissingInputError(f"The CSV folder {archive_dir} is missing or empty")
    records = spark.read.options(**_READ_OPTIONS, multiLine=multiline).csv(archive_dir)
    if missing := [field for field in USED_FIELDS if field not in records.columns]:
        raise ValueError(f"The CSV files in {archive_dir} lack the fields {missing}")
    return _select_used_fields(records)


def read_archive_stream(
    spark: SparkSession,
    archive_dir: str,
    multiline: bool = False,
    header: Sequence[str] = tuple(HEADER),
) -> DataFrame:
    """Stream `USED_FIELDS` as strings from the CSV files that land in `archive_dir`.

    The stream may start before any file exists, so the schema is built from `header` rather than inferred.
    """
    schema = StructType([StructField(field, StringType()) for field in header])
    return _select_used_fields(
        spark.readStream.schema(schema)
        .options(**_READ_OPTIONS, multiLine=multiline)
        .csv(archive_dir)
    )


def add_to_archive(reports: DataFrame, archive_dir: str) -> None:
    """Append raw reports to the archive as one CSV file per `source_file`, or several for very large sources."""
    records = reports.select(
        "source_file", *(col(name).alias(field) for field, name in HEADER.items())
    )
    # Override the default comment character, `#`, so that the writer does not quote the first header field.
    writer = records.hint("rebalance", "source_file").write.options(
        **CSV_DIALECT, comment="\0"
    )
    writer.mode("append").partitionBy("source_file").csv(archive_dir)


def _select_used_fields(records: DataFrame) -> DataFrame:
    source_file = col("_metadata.file_name").alias("source_file")
    return records.select(
        *(col(field).alias(HEADER[field]) for field in USED_FIELDS), source_file
    )
