"""Run batch transforms on each micro-batch plus a lookback window of recent reports.

Spark holds each key's streaming state in a single task, and the grouping keys are fixed when a job first
starts, so a hot vessel id or a busy harbour cannot be split at runtime. Jobs that compare reports with
each other therefore buffer the last few minutes of the feed in Parquet files and use the batch operators,
which detect hot keys in every batch.

A batch never overwrites the previous batch's state and writes its result to its own directory, so
retrying it after a failure is idempotent. Later batches overwrite expired files.

An out-of-order file can contain reports behind the watermark. The reports they should have been compared
with have expired, so they are written to the `<name>_out_of_order` table and a warning is logged.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from searoom.errors import MissingInputError
from searoom.settings import StreamingSettings
from searoom.sources import files
from searoom.streaming.feed import is_end_of_feed
from searoom.streaming.output import StreamOutput

log = logging.getLogger(__name__)

_MIN_WATERMARK = -(2**62)


@dataclass(frozen=True)
class MicroBatch:
    """The input and watermarks of one micro-batch.

    `reports` contains this batch's reports, flagged `is_new`, and those buffered from earlier batches.
    `was_complete` and `now_complete` are the watermarks before and after this batch, in epoch seconds.
    All on-time reports with an event time before a watermark have arrived by that point.
    """

    reports: DataFrame
    was_complete: int
    now_complete: int


@dataclass(frozen=True)
class _JobState:
    """Job state after a batch. `recent` maps each buffer directory to its latest arrival time."""

    batch: int = -1
    complete: int = _MIN_WATERMARK
    recent: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class LookbackJob:
    """A job that appends each batch's `compute` result to `name`, buffering `look_back` seconds behind the watermark."""

    output: StreamOutput
    name: str
    live: StreamingSettings
    look_back: int
    compute: Callable[[MicroBatch], DataFrame]

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start the job on a stream of on-time reports, which should include the end-of-feed marker."""
        return self.output.for_each_batch(reports, self.name, self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer the reports that later batches need, write the result, and only then commit the job state."""
        spark = batch_df.sparkSession
        state = self._progress_after(spark, batch_id - 1)
        is_late = unix_seconds("ts") < state.complete
        max_arrival_expr = coalesce(
            F.max(unix_seconds("received_at")), lit(_MIN_WATERMARK)
        )
        max_arrival, n_late = batch_df.agg(max_arrival_expr, count_if(is_late)).first()
        watermark = max(state.complete, max_arrival - self.live.max_delay_seconds)
        if n_late:
            late_path = self.output.path(f"{self.name}_out_of_order/batch={batch_id}")
            batch_df.filter(is_late).write.mode("overwrite").parquet(late_path)
            log.warning(
                "%d reports landed after their time was settled, and are set aside at %s",
                n_late,
                late_path,
            )

        new_reports = batch_df.filter(~is_end_of_feed() & ~is_late)
        buffer_dir = next(
            name for name in map(str, count()) if name not in state.recent
        )
        self._still_needed(new_reports, watermark).write.mode("overwrite").parquet(
            self._path(buffer_dir)
        )

        reports = new_reports.withColumn("is_new", lit(True))
        if state.recent:
            buffer = spark.read.schema(batch_df.schema).parquet(
                *map(self._path, state.recent)
            )
            reports = reports.unionByName(
                self._still_needed(buffer, state.complete).withColumn(
                    "is_new", lit(False)
                )
            )
        result = self.compute(MicroBatch(reports, state.complete, watermark))
        result.write.mode("overwrite").parquet(
            self.output.path(f"{self.name}/batch={batch_id}")
        )

        arrival_by_dir = state.recent | {buffer_dir: max_arrival}
        recent = {
            name: arrival
            for name, arrival in arrival_by_dir.items()
            if arrival >= watermark - self.look_back
        }
        files.write_text(
            spark,
            self._progress_note(batch_id),
            json.dumps(asdict(_JobState(batch_id, watermark, recent))),
        )

    def _still_needed(self, reports: DataFrame, watermark: int) -> DataFrame:
        return reports.filter(unix_seconds("ts") >= watermark - self.look_back)

    def _progress_after(self, spark: SparkSession, batch_id: int) -> _JobState:
        if batch_id < 0:
            return _JobState()
        state = _JobState(
            **json.loads(files.read_text(spark, self._progress_note(batch_id)) or "{}")
        )
        if state.batch != batch_id:
            raise MissingInputError(
                f"{self._progress_note(batch_id)} does not record batch {batch_id}; cannot resume"
            )
        return state

    def _progress_note(self, batch_id: int) -> str:
        return self._path(f"progress-{batch_id % 2}.json")

    def _path(self, name: str) -> str:
        return self.output.path(f"{self.name}_state/{name}")


def read_results(spark: SparkSession, output: StreamOutput, name: str) -> DataFrame:
    """Read all rows that a `LookbackJob` has written so far."""
    return spark.read.parquet(output.path(name)).drop("batch")
