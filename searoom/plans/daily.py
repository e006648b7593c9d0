"""Build the pair table incrementally by day, so that a long detection run can be interrupted and resumed."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, explode, lit

from searoom.encounters import pairs
from searoom.plans.store import event_date_column
from searoom.settings import DEFAULTS, Period, Settings
from searoom.sources import files
from searoom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyDetection:
    """Resumable detection that writes a marker file inside the table for each completed day, even one with no pairs.

    A day is marked complete only after its pairs are written, and writing a day overwrites its partition. A
    resumed run therefore produces the same table as an uninterrupted one, wherever the previous run stopped.
    """

    reports: DataFrame
    table: Table
    settings: Settings = DEFAULTS

    def run(
        self, days: Sequence[date] | None = None, days_per_step: int = 16
    ) -> list[date]:
        """Run detection for the pending dates in `days` (by default the whole period) and return those dates.

        Each batch of `days_per_step` days shares a Spark job; an interruption loses at most one batch of work.
        """
        self.table.create()
        pending_days = sorted(
            set(self.settings.period.days() if days is None else days)
            - self.finished_days()
        )
        for batch in batched(pending_days, days_per_step):
            self.store(batch)
            for day in batch:
                files.touch(self.table.spark, f"{self._markers}/{day}")
            log.info("Finished %s to %s", batch[0], batch[-1])
        return pending_days

    def store(self, days: Sequence[date]) -> None:
        """Detect the pairs for `days` and overwrite their partitions, without marking the days complete."""
        settings = replace(self.settings, period=Period(min(days), max(days)))
        reports = self.reports.filter(event_date_column(self.reports).isin(*days))
        self.table.clear(days)
        self.table.without_regrouping().overwrite_partitions(
            pairs.detect(reports, settings, by_day=True)
        )

    def finished_days(self) -> set[date]:
        """Return the days that have a completion marker."""
        return {
            date.fromisoformat(name)
            for name in files.list_names(self.table.spark, self._markers)
        }

    def summary(self) -> DataFrame:
        """Return pair counts and distance statistics for each completed day."""
        completed_date = explode(
            lit(sorted(self.finished_days())).cast("array<date>")
        ).alias("event_date")
        per_day = (
            self.table.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("n_pairs"),
                count_distinct(*pairs.VESSEL_PAIR).alias("n_vessel_pairs"),
                F.min("distance_m").alias("min_distance_m"),
                avg("distance_m").alias("avg_distance_m"),
            )
        )
        date_spine = self.table.spark.range(1, numPartitions=1).select(completed_date)
        return date_spine.join(per_day, "event_date", "left").fillna(
            0, ["n_pairs", "n_vessel_pairs"]
        )

    @property
    def _markers(self) -> str:
        return f"{self.table.path}/_finished"
