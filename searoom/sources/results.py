"""Read and write small, human-readable results as single CSV files."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searoom.errors import MissingInputError
from searoom.sources import files
from searoom.sources.archive import CSV_DIALECT


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write `df` as a single CSV file at `path`. Only suitable for small results such as reports."""
    spark = df.sparkSession
    coalesced_df = (
        df.coalesce(1).sortWithinPartitions(*order_by) if order_by else df.coalesce(1)
    )
    with files.staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        coalesced_df.write.options(
            **CSV_DIALECT, timeZone="UTC", maxRecordsPerFile=0
        ).csv(f"{staging_dir}/parts")
        (part_file,) = (
            name
            for name in files.list_names(spark, f"{staging_dir}/parts")
            if name.endswith(".csv")
        )
        files.publish(spark, f"{staging_dir}/parts/{part_file}", path)


def read_csv_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and cast the `schema` columns of a published CSV. Type inference would strip leading zeros from IDs."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no result at {path}")
    # Spark writes empty strings quoted and nulls unquoted, but reads both as null unless emptyValue is a sentinel.
    empty_sentinel = uuid.uuid4().hex
    raw_df = spark.read.options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST", emptyValue=empty_sentinel
    ).csv(path)
    raw_df = raw_df.replace(empty_sentinel, "")
    return raw_df.select(
        *(
            raw_df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )
