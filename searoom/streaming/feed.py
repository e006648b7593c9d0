"""The live feed: a landing directory that receives Parquet files of typed reports in arrival order.

A report is *on time* if it arrives soon after its event time, by default within ten minutes. Because
this depends only on the report itself, results are independent of micro-batch boundaries, and a
transponder with an incorrect clock cannot advance the watermark prematurely.
"""

import math
import re
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searoom.functions.clock import midnight, seconds_between
from searoom.settings import StreamingSettings
from searoom.sources import files
from searoom.sources.inputs import SCHEMAS

_END_OF_FEED_DATE = date(9999, 1, 1)
# A part file's name contains its task index and its file index within that task.
_PART_FILE = re.compile(r"part-(\d+)-.*c(\d+)\..*parquet")


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    max_batch_bytes: int | None = None,
    max_batch_files: int | None = None,
) -> DataFrame:
    """Read the feed as a stream. Both limits select files by modification time, which must follow arrival order."""
    limits = {
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFilesPerTrigger": max_batch_files,
    }
    reader = spark.readStream.schema(SCHEMAS["ais_positions"]).option(
        "recursiveFileLookup", True
    )
    return reader.options(
        **{name: limit for name, limit in limits.items() if limit}
    ).parquet(feed_dir)


def close_feed(spark: SparkSession, feed_dir: str) -> None:
    """Write the end-of-feed marker so that jobs finalize their pending results.

    The marker is a record with a far-future timestamp. Its other fields are valid because the optimizer
    pushes a job's filters below the watermark operator, which must still receive the marker.
    """
    end_ts = midnight(_END_OF_FEED_DATE)
    marker = {
        "mmsi": "",
        "ts": end_ts,
        "vessel_name": "",
        "latitude": 0.0,
        "longitude": 0.0,
        "sog": 1.0,
        "cog": 0.0,
        "received_at": end_ts,
    }
    marker_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in marker.items())
    )
    marker_df.write.mode("ignore").parquet(f"{feed_dir}/closed")


def is_end_of_feed() -> Column:
    """Check whether the row is the end-of-feed marker written by `close_feed`."""
    return col("received_at") == midnight(_END_OF_FEED_DATE)


def is_on_time(settings: StreamingSettings) -> Column:
    """Check whether the report arrived at or after its event time and within the maximum delay."""
    return seconds_between("ts", "received_at").between(0, settings.max_delay_seconds)


def filter_on_time_or_end_of_feed(
    feed: DataFrame, condition: Column, settings: StreamingSettings
) -> DataFrame:
    """Keep on-time reports that match `condition`, plus the end-of-feed marker."""
    return feed.filter((is_on_time(settings) & condition) | is_end_of_feed())


def with_watermark(reports: DataFrame, settings: StreamingSettings) -> DataFrame:
    """Add a watermark that never drops on-time reports. The end-of-feed marker advances it and is then removed."""
    watermarked = reports.withWatermark(
        "ts", f"{settings.max_delay_seconds + 1} seconds"
    )
    return watermarked.filter(col("ts") < midnight(_END_OF_FEED_DATE))


def replay(
    reports: DataFrame,
    feed_dir: str,
    run_job: Callable[[DataFrame], None],
    reports_per_file: int,
    files_per_batch: int,
) -> None:
    """Backfill a job by publishing recorded reports in arrival order, in two halves, then closing the feed.

    After each half, `run_job` receives the feed and must process all available data. The job starts twice
    regardless of feed size. Each batch has `files_per_batch` files of about `reports_per_file` reports.
    """
    spark = reports.sparkSession
    n_files = max(files_per_batch, math.ceil(reports.count() / reports_per_file))
    sorted_df = reports.repartitionByRange(
        n_files, "received_at", "mmsi", "ts"
    ).sortWithinPartitions("received_at")
    with files.staging_folder(spark, feed_dir) as staging:
        sorted_df.write.option("maxRecordsPerFile", 2 * reports_per_file).parquet(
            f"{staging}/reports"
        )
        names = sorted(
            filter(_PART_FILE.match, files.list_names(spark, f"{staging}/reports")),
            key=_part_file_sort_key,
        )
        base_mtime_ms = time.time_ns() // 1_000_000 - len(names)
        for is_last, indices in enumerate(
            (range(len(names) // 2), range(len(names) // 2, len(names)))
        ):
            for index in indices:
                files.publish(
                    spark,
                    f"{staging}/reports/{names[index]}",
                    dest_path := f"{feed_dir}/{index:09}.parquet",
                )
                files.set_modification_time(spark, dest_path, base_mtime_ms + index)
            if is_last:
                close_feed(spark, feed_dir)
            run_job(read_feed(spark, feed_dir, max_batch_files=files_per_batch))


def _part_file_sort_key(name: str) -> list[int]:
    return [int(index) for index in _PART_FILE.match(name).groups()]
