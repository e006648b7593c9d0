"""Plain partitioned Parquet tables with partition-level reads, writes and updates."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from searoom.errors import MissingInputError
from searoom.sources import files

# Markers that Spark creates for a committed batch write and a streaming sink, respectively.
_MARKERS = ("_SUCCESS", "_spark_metadata")
_PENDING = "pending"
# Sorted rows repeat adjacent values, which zstd compresses better with dictionary encoding disabled.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
    "parquet.enable.dictionary": False,
}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table, possibly empty, exists at `path`. Temporary files from failed writes are ignored."""
    return any(
        name in _MARKERS or not name.startswith(("_", "."))
        for name in files.list_names(spark, path)
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema, which also works for empty tables."""
    if not table_exists(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    return spark.read.schema(schema).parquet(path)


def partition_values(df: DataFrame, partition_col: str) -> list:
    """Return the sorted distinct values of a partition column."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by one column and sorted within files. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str
    partition: str
    sort_by: tuple[str, ...]
    regroups: bool = True

    def without_regrouping(self) -> Self:
        """Return a copy that skips the shuffle on write, for data already clustered by the partition column."""
        return replace(self, regroups=False)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or the given partitions. An interrupted update is read as if it had completed."""
        df = read_parquet(self.spark, self.path, self.schema)
        if pending := self.note(_PENDING):
            staged_df = read_parquet(self.spark, pending["staged"], self.schema)
            df = df.filter(
                ~col(self.partition).cast("string").isin(*pending["partitions"])
            ).unionByName(staged_df)
        return (
            df
            if partitions is None
            else df.filter(col(self.partition).isin(*partitions))
        )

    def note(self, name: str) -> dict:
        """Read the named metadata entry, or `{}` if absent. Overwriting the whole table deletes all entries."""
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_{name}.json") or "{}"
        )

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a metadata entry as a JSON sidecar file in the table directory."""
        files.write_text(self.spark, f"{self.path}/_{name}.json", json.dumps(metadata))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not table_exists(self.spark, self.path):
            files.touch(self.spark, f"{self.path}/_SUCCESS")

    def overwrite(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the whole table. `regroup=False` avoids a shuffle if `df` is already clustered by partition."""
        self._writer(df, regroup).option("partitionOverwriteMode", "static").parquet(
            self.path
        )
        self.create()

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one new file per task and partition."""
        df.write.mode("append").partitionBy(self.partition).parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df, regroup=True).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def clear(self, partitions: Collection) -> None:
        """Truncate the given partitions."""
        partition_dirs = {f"{self.partition}={value}" for value in partitions}
        for partition_dir in partition_dirs.intersection(
            files.list_names(self.spark, self.path)
        ):
            empty_df = (
                self.spark.createDataFrame([], self.schema)
                .drop(self.partition)
                .limit(0)
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_dir}")

    def replace(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions, truncating any absent from `df`. `df` must be stored or materialized."""
        self.overwrite_partitions(df)
        self.clear(
            set(map(str, partitions))
            - set(map(str, partition_values(df, self.partition)))
        )

    def update(
        self,
        partitions: Collection,
        transform: Callable[[DataFrame], DataFrame],
        notes: dict[str, dict] | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `transform` to their rows. Other partitions are not read.

        Spark replaces partitions one at a time, so a crash can leave one missing. The new rows are
        therefore staged and marked as pending first, so `recover` can complete the commit from the staged copy.
        The metadata entries in `notes` are committed if and only if the rows are.
        """
        self.recover()
        if not partitions and not notes:
            return
        with files.staging_folder(
            self.spark, self.path, keep_on_error=True
        ) as staging_dir:
            staged_path = f"{staging_dir}/rows"
            transform(self.read(partitions)).write.options(**_PARQUET_OPTIONS).parquet(
                staged_path
            )
            pending = {
                "staged": staged_path,
                "partitions": [str(value) for value in partitions],
                "notes": notes,
            }
            self.write_note(_PENDING, pending)
            self._swap_in(**pending)

    def is_mid_update(self) -> bool:
        """Return whether an update is pending, in which case only `read` gives a consistent view of the table."""
        return f"_{_PENDING}.json" in files.list_names(self.spark, self.path) and bool(
            self.note(_PENDING)
        )

    def recover(self) -> None:
        """Complete an interrupted update, if any."""
        if pending := self.note(_PENDING):
            self._swap_in(**pending)

    def _swap_in(
        self, staged: str, partitions: list[str], notes: dict[str, dict] | None = None
    ) -> None:
        self.replace(read_parquet(self.spark, staged, self.schema), partitions)
        for name, metadata in (notes or {}).items():
            self.write_note(name, metadata)
        self.write_note(_PENDING, {})

    def _writer(self, df: DataFrame, regroup: bool) -> DataFrameWriter:
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        df = df.hint("rebalance", self.partition) if regroup and self.regroups else df
        sorted_df = df.sortWithinPartitions(self.partition, *self.sort_by)
        return (
            sorted_df.write.mode("overwrite")
            .options(**_PARQUET_OPTIONS)
            .partitionBy(self.partition)
        )


class VesselTable:
    """A merge-on-read table with one row per `mmsi`. Changes are appended and periodically compacted.

    `merge` receives the rows of all vessels and must return one row per vessel, regardless of row order or
    duplicates. This makes upserts idempotent and safe to retry after an interruption.
    """

    MAX_UNMERGED_FILES = 1000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = Table(spark, path, f"{schema}, state string", "state", ("mmsi",))
        self._merge = merge

    def read(self) -> DataFrame:
        """Return one merged row per vessel."""
        return self._merge(self._table.read().drop("state"))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, compacting only when changes outnumber merged rows or span over `MAX_UNMERGED_FILES` files."""
        self._table.recover()
        self._table.append(df.withColumn("state", lit("changed")))
        row_counts = dict(self._table.read().groupBy("state").count().collect())
        n_files = len(
            files.list_names(df.sparkSession, f"{self._table.path}/state=changed")
        )
        if (
            row_counts.get("changed", 0) > row_counts.get("merged", 0)
            or n_files > self.MAX_UNMERGED_FILES
        ):
            self._table.update(
                ["changed", "merged"],
                lambda _: self.read().withColumn("state", lit("merged")),
            )
