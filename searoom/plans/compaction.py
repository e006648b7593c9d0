"""Compact the small files that appends leave in a position table into a few time-ordered files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from searoom.errors import MissingInputError
from searoom.functions.clock import HOUR, time_slot
from searoom.operators.ranking import with_global_row_number
from searoom.operators.skew import broadcast_or_merge
from searoom.plans.store import with_event_date
from searoom.sources import files
from searoom.sources.inputs import SCHEMAS
from searoom.sources.tables import Table, partition_values
from searoom.sources.workspace import materialize

# Target row count per file. Compaction tolerates days whose files hold from half to twice this many rows.
ROWS_PER_FILE = 500_000


class TimeOrderedTable(Table):
    """A date-partitioned table written as full-size files, each with its own `ts` range, to enable data skipping."""

    def _writer(self, df: DataFrame, regroup: bool) -> DataFrameWriter:
        """Assign rows to files by cumulative counts per second. Only a second that spans files is split by hash."""
        # Wrap the timestamp in a struct to make the join null-safe.
        keyed = df.withColumn("moment", struct("ts"))
        running_total = F.sum("count").over(
            Window.partitionBy(self.partition).orderBy("moment")
        )
        counts = materialize(
            keyed.groupBy(self.partition, "moment")
            .count()
            .withColumn("rows_through", running_total)
        )
        row_offset = col("rows_through") - 1 - pmod(xxhash64(*df.columns), "count")
        assigned = keyed.join(broadcast_or_merge(counts), [self.partition, "moment"])
        assigned = assigned.select(
            *df.columns, floor(row_offset / ROWS_PER_FILE).alias("file")
        )
        per_day = counts.groupBy(self.partition).agg(
            floor((F.sum("count") - 1) / ROWS_PER_FILE).alias("last")
        )
        target_files = per_day.select(
            self.partition, explode(sequence(lit(0), "last")).alias("file")
        )
        writer = super()._writer(
            _repartition_by_file(assigned, target_files), regroup=False
        )
        return writer.option("maxRecordsPerFile", 2 * ROWS_PER_FILE)


def position_table(spark: SparkSession, path: str) -> TimeOrderedTable:
    """Return a table of reports with all their raw columns, partitioned by event date. `ts` must not be null."""
    return TimeOrderedTable(
        spark,
        path,
        f"{SCHEMAS['ais_positions']}, event_date date",
        "event_date",
        ("ts", "mmsi"),
    )


def open_table(spark: SparkSession, path: str) -> TimeOrderedTable:
    """Open any stored table that has `ts` and is partitioned by `event_date`, merging the schemas of its files."""
    if not files.has_data(spark, path):
        raise MissingInputError(f"There is no table with rows at {path}")
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a stream, whose log would go on listing the old files"
        )
    schema = spark.read.option("mergeSchema", True).parquet(path).schema.toDDL()
    return TimeOrderedTable(spark, path, schema, "event_date", ("ts",))


def append_by_hour(reports: DataFrame, table: Table) -> None:
    """Append recorded reports with the file layout that hourly ingestion would have produced."""
    df = with_event_date(reports).withColumn(
        "file", zeroifnull(time_slot("received_at", HOUR))
    )
    table.append(
        _repartition_by_file(df, df.select(table.partition, "file").distinct())
    )


def compact(table: TimeOrderedTable) -> DataFrame:
    """Rewrite non-compact partitions and return the previous file layout. A rerun completes an interrupted run."""
    table.recover()
    layout = materialize(describe_file_layout(table))
    table.update(
        partition_values(layout.filter(~col("is_compact")), table.partition),
        lambda df: df,
    )
    return layout


def describe_file_layout(table: Table) -> DataFrame:
    """Return each partition's `n_files` and `is_compact`: few files, none oversized and none overlapping in time."""
    per_file = table.read().groupBy(table.partition, col("_metadata.file_path"))
    per_file = per_file.agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    previous_end = lag("last_ts").over(
        Window.partitionBy(table.partition).orderBy("first_ts", "last_ts")
    )
    is_compact = (
        (count("*") <= ceil(2 * F.sum("n_rows") / ROWS_PER_FILE))
        & (F.max("n_rows") <= 2 * ROWS_PER_FILE)
        & (count_if("overlaps") == 0)
    )
    per_day = per_file.withColumn("overlaps", col("first_ts") < previous_end).groupBy(
        table.partition
    )
    return per_day.agg(count("*").alias("n_files"), is_compact.alias("is_compact"))


def _repartition_by_file(df: DataFrame, target_files: DataFrame) -> DataFrame:
    """Repartition so that no task gets two `target_files` of the same day, which it would write as one file."""
    file_tasks = with_global_row_number(target_files, target_files.columns, "task")
    max_files_per_day = (
        file_tasks.groupBy(target_files.columns[0])
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    n_tasks = max(max_files_per_day, df.sparkSession.sparkContext.defaultParallelism)
    assigned = df.join(broadcast_or_merge(file_tasks), target_files.columns)
    return assigned.repartitionById(n_tasks, (col("task") % n_tasks).cast("int")).drop(
        "task", "file"
    )
