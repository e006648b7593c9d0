"""Access to a data directory's tables and settings for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from searoom.encounters import evidence, pairs, scoring
from searoom.encounters.candidates import get_closest_pairs_per_minute
from searoom.functions.validity import (
    in_period,
    has_required_fields,
    is_moving,
    is_stationary,
)
from searoom.settings import Settings
from searoom.sources import files
from searoom.sources.inputs import read_input
from searoom.tracks.cleaning import find_hot_vessel_days, remove_jumps

SETTINGS_FILE = "settings.toml"


class Study:
    """A data directory's input tables and settings, plus the intermediate search results that queries build on.

    Values in the directory's `settings.toml`, if present, override the default settings.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = Settings.from_toml(
            files.read_text(spark, f"{data_dir}/{SETTINGS_FILE}") or ""
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        """All position reports as received."""
        return self.table("ais_positions")

    @cached_property
    def feed_near_period(self) -> DataFrame:
        """Reports in the study period plus the margin needed for candidate features. The scan skips other days."""
        return self.feed.filter(
            in_period(
                self.settings.period.widened(self.settings.windows.report_reach_seconds)
            )
        )

    @cached_property
    def located(self) -> DataFrame:
        """Reports with an id, a timestamp and a valid position, regardless of speed."""
        return self.feed.filter(has_required_fields())

    @cached_property
    def moving(self) -> DataFrame:
        """Valid reports from vessels under way, including duplicates and GPS jumps."""
        return self.feed.filter(is_moving(self.settings.speeds))

    @cached_property
    def stationary(self) -> DataFrame:
        """Valid reports from stationary vessels."""
        return self.feed.filter(is_stationary(self.settings.speeds))

    @cached_property
    def tracks(self) -> DataFrame:
        """Moving reports for all dates, with duplicates and GPS jumps removed."""
        return remove_jumps(
            self.moving, self.settings.jumps, find_hot_vessel_days(self.feed)
        )

    @cached_property
    def traffic(self) -> pairs.TrafficDataset:
        """Traffic for the days needed by candidates and their features, sharing one hot-key detection pass."""
        return pairs.TrafficDataset(self.feed_near_period, self.settings)

    @cached_property
    def close_pairs(self) -> DataFrame:
        """All pairs of nearby reports from different vessels in the study period."""
        return self.traffic.close_pairs()

    @cached_property
    def candidates(self) -> DataFrame:
        """The closest pair of reports per vessel pair and minute."""
        return get_closest_pairs_per_minute(self.close_pairs)

    @cached_property
    def features(self) -> DataFrame:
        """All candidates with their features."""
        return evidence.build_candidate_features(
            self.close_pairs, self.feed_near_period, self.settings, self.traffic.floods
        )

    @cached_property
    def assessed(self) -> DataFrame:
        """All candidates with their validation result, plus a score for the valid ones."""
        return scoring.evaluate_candidates(self.features, self.settings)

    @cached_property
    def scored(self) -> DataFrame:
        """Valid candidates with their features, flags, penalties and score."""
        return scoring.score_pairs(
            self.close_pairs, self.feed_near_period, self.settings, self.traffic.floods
        )
