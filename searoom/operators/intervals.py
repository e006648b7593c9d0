"""Time-range joins between events and reports from the same vessel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from searoom.functions.clock import (
    MINUTE,
    seconds_between,
    overlapping_slots,
    time_slot,
)
from searoom.operators.skew import broadcast_or_merge


@dataclass(frozen=True)
class TimeInterval:
    """An inclusive interval from `before` seconds before the timestamp in column `at` to `after` seconds after it.

    Events need the `keys` and the column `at`; reports need the `keys` and `ts`. The join key includes a time
    slot, so an event is only compared with nearby reports and a high-volume vessel is spread over many tasks.
    A larger `min_slot` means less event replication but more comparisons.
    """

    at: str
    before: int
    after: int
    keys: tuple[str, ...] = ("mmsi",)
    min_slot: int = MINUTE

    def join(self, events: DataFrame, reports: DataFrame) -> DataFrame:
        """Join each event to the reports in its interval, adding the signed `seconds_from_event`."""
        return self._meet(self._spread(events), reports)

    def join_stored(self, events: DataFrame, reports: DataFrame) -> DataFrame:
        """Like `join`, for narrow events that are cheap to count. Broadcasts them if small enough, avoiding a shuffle.

        AQE would only learn the event count after it has started to shuffle the reports.
        """
        return self._meet(broadcast_or_merge(self._spread(events)), reports)

    def join_seconds(
        self, events: DataFrame, reports: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Like `join`, but first reduce each vessel's reports to one row of `aggregates` per second.

        An event then matches at most one row per second of its interval, regardless of the reporting rate.
        """
        return self.join(
            events,
            self.prune(events, reports).groupBy("ts", *self.keys).agg(*aggregates),
        )

    def prune(self, events: DataFrame, reports: DataFrame) -> DataFrame:
        """Drop the reports in time slots that overlap no event's interval."""
        # Not deduplicated: AQE only splits a skewed join whose sides come directly from a shuffle.
        event_slots = self._spread(events).select(*self.keys, "span_slot")
        return (
            self._place(reports)
            .join(event_slots, event_slots.columns, "semi")
            .drop("span_slot")
        )

    @property
    def _slot(self) -> int:
        return max(self.min_slot, (self.before + self.after) // 2)

    def _meet(self, exploded_events: DataFrame, reports: DataFrame) -> DataFrame:
        return (
            exploded_events.join(self._place(reports), [*self.keys, "span_slot"])
            .withColumn("seconds_from_event", seconds_between(self.at, "ts"))
            .filter(col("seconds_from_event").between(-self.before, self.after))
            .drop("span_slot")
        )

    def _spread(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "span_slot",
            explode(overlapping_slots(self.at, self.before, self.after, self._slot)),
        )

    def _place(self, reports: DataFrame) -> DataFrame:
        return reports.withColumn("span_slot", time_slot("ts", self._slot))
