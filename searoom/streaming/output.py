"""Sinks, checkpoint locations, triggers and query lifecycle helpers for streaming jobs."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOutput:
    """A job's output directory and trigger: every `interval` (e.g. '30 seconds') if set, otherwise `availableNow`.

    Every state partition writes files in every batch, and the partition count is fixed when the job first starts.
    `state_partitions` overrides the session's shuffle partition count, which is often too high for streaming state.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table in the job's output directory."""
        return f"{self.folder}/{name}"

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet table with exactly-once semantics."""
        with self._state_partitioning(df):
            return (
                self._writer(df, name)
                .format("parquet")
                .partitionBy(*partition_by)
                .start(self.path(name))
            )

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. A failed batch is replayed with the same batch id."""
        with self._state_partitioning(df):
            return (
                self._writer(df, name)
                .outputMode(mode)
                .foreachBatch(process_batch)
                .start()
            )

    def _state_partitioning(self, df: DataFrame) -> AbstractContextManager[None]:
        overrides = (
            {SHUFFLE_PARTITIONS: self.state_partitions} if self.state_partitions else {}
        )
        return starting_with(df.sparkSession, overrides)

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


@contextmanager
def starting_with(
    spark: SparkSession, changes: dict[str, int | bool]
) -> Iterator[None]:
    """Override the session's Spark config and restore it on exit. Streams started in the block keep the overrides."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
        for query in queries:
            state_operators = (
                op
                for progress in query.recentProgress
                for op in progress.stateOperators
            )
            if n_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
                log.warning(
                    "Files landed out of order: %d rows came after their time was settled",
                    n_dropped,
                )
    finally:
        for query in queries:
            query.stop()
