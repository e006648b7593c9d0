"""Configurable thresholds for the collision search, with defaults for the standard study.

The standard study covers December 2021 within 50 nautical miles of a point west of Bornholm.
All limits are inclusive unless documented otherwise.
"""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, timedelta

from searoom.functions.geo import METRES_PER_DEGREE

Tiers = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first_day: date = date(2021, 12, 1)
    last_day: date = date(2021, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def widened(self, seconds: int) -> "Period":
        """Return the period extended at both ends by `seconds`, rounded up to whole days."""
        margin = timedelta(
            days=math.ceil(timedelta(seconds=seconds) / timedelta(days=1))
        )
        return Period(self.first_day - margin, self.last_day + margin)

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [
            self.first_day + timedelta(n)
            for n in range((self.last_day - self.first_day).days + 1)
        ]


@dataclass(frozen=True)
class Region:
    """The circular study area."""

    latitude: float = 55.225
    longitude: float = 14.245
    radius_m: float = 92_600.0

    def km_per_degree(self) -> tuple[float, float]:
        """Return km per degree of (longitude, latitude) in a local planar projection, rounded to 100 m."""
        km_per_lat_degree = METRES_PER_DEGREE / 1000
        return round(
            km_per_lat_degree * math.cos(math.radians(self.latitude)), 1
        ), round(km_per_lat_degree, 1)


@dataclass(frozen=True)
class SpeedRange:
    """Reported speed range of a moving vessel. Lower speeds count as stationary and higher speeds as invalid."""

    min_knots: float = 0.5
    max_knots: float = 60.0


@dataclass(frozen=True)
class JumpRule:
    """An implied speed above `max_knots` is a GPS jump, unless the time gap exceeds `max_gap_seconds`."""

    max_knots: float = 80.0
    max_gap_seconds: int = 3600


@dataclass(frozen=True)
class PairRule:
    """Distance and time thresholds for two reports to form a close pair. The two `_diff` limits are in degrees."""

    max_distance_m: float = 100.0
    max_seconds: int = 30
    max_latitude_diff: float = 0.002
    max_longitude_diff: float = 0.004

    def __post_init__(self) -> None:
        covered_m = (
            min(self.max_latitude_diff, self.max_longitude_diff) * METRES_PER_DEGREE
        )
        if not 0 < self.max_distance_m <= covered_m:
            raise ValueError(
                f"max_distance_m must be positive and at most the {covered_m:.0f} m that "
                "max_latitude_diff and max_longitude_diff let through"
            )


@dataclass(frozen=True)
class Windows:
    """Time windows for each type of evidence, in seconds before and after an encounter."""

    density_seconds: int = 90
    duration_seconds: int = 600
    speed_seconds: int = 600
    movement_seconds: int = 1200
    trajectory_seconds: int = 600

    @property
    def pair_reach_seconds(self) -> int:
        """Maximum time offset from an encounter at which other pairs of the same vessels are used."""
        return max(self.density_seconds, self.duration_seconds)

    @property
    def report_reach_seconds(self) -> int:
        """Maximum time offset from an encounter at which the vessels' reports are used."""
        return max(self.speed_seconds, self.movement_seconds)


@dataclass(frozen=True)
class Validation:
    """Thresholds that stored pairs and candidates must meet to be scored."""

    max_pair_distance_m: float = 500.0
    max_pair_seconds: int = 120
    min_points: int = 2
    min_movement_m: float = 50.0
    min_avg_knots: float = 0.2
    min_close_events: int = 1
    min_raw_close_events: int = 1
    max_raw_close_events: int = 5000


@dataclass(frozen=True)
class DuplicateVesselRule:
    """Simultaneous reports that differ by less than these tolerances are treated as one vessel with two IDs."""

    degrees: float = 0.000001
    knots: float = 0.01


@dataclass(frozen=True)
class SpeedChangeLimits:
    """Thresholds for comparing a vessel's mean speed before and after an event."""

    ratio_floor_knots: float = 0.2
    under_way_knots: float = 2.0
    continue_ratio: float = 0.8
    slowdown_knots: float = 4.0
    slowdown_ratio: float = 0.55


@dataclass(frozen=True)
class Penalties:
    """Score adjustments for evidence for or against a collision. Each tier is (exclusive lower bound, points)."""

    duplicate: float = 100_000.0
    long_close_tiers: Tiers = ((1800, 80.0), (900, 30.0), (300, 10.0))
    imbalance_m_per_point: float = 150.0
    density_tiers: Tiers = ((1000, 80.0), (500, 40.0), (200, 15.0))
    disappears: float = -60.0
    both_continue: float = 80.0
    slows_down: float = -10.0
    rescue: float = 150.0
    service: float = 80.0
    # Vessel name substrings that identify rescue vessels and service (pilot, coast guard, support) vessels.
    rescue_words: tuple[str, ...] = ("RESCUE", "LIFEGUARD")
    service_words: tuple[str, ...] = ("PILOT", "KBV", "SOUND SUPPORTER")


@dataclass(frozen=True)
class Weights:
    """Score weights, each applied to the column of the same name."""

    raw_min_distance_m: float = 0.4
    time_diff_seconds: float = 0.1
    movement_balance_penalty: float = 0.2
    close_duration_seconds: float = 0.001
    long_close_penalty: float = 0.2
    raw_density_penalty: float = 1.0
    duplicate_penalty: float = 1.0
    post_collision_speed_penalty: float = 1.0
    rescue_penalty: float = 1.0
    service_vessel_penalty: float = 1.0


@dataclass(frozen=True)
class StreamingSettings:
    """Allowed lateness, session inactivity gap and alert score threshold for streaming jobs."""

    max_delay_seconds: int = 600
    session_gap_seconds: int = 600
    alert_below_score: float = 0.0


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a study."""

    period: Period = Period()
    region: Region = Region()
    speeds: SpeedRange = SpeedRange()
    jumps: JumpRule = JumpRule()
    pairs: PairRule = PairRule()
    windows: Windows = Windows()
    validation: Validation = Validation()
    twins: DuplicateVesselRule = DuplicateVesselRule()
    aftermath: SpeedChangeLimits = SpeedChangeLimits()
    penalties: Penalties = Penalties()
    weights: Weights = Weights()
    live: StreamingSettings = StreamingSettings()
    shortlist_size: int = 100
    # Cutoff for time-based train/test splits: models train on data before this date.
    first_test_day: date = date(2021, 12, 21)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Return the defaults with overrides from a TOML document that has one table per settings group."""
        return _apply_overrides(cls(), tomllib.loads(text))


def _apply_overrides[Group](group: Group, overrides: dict[str, object]) -> Group:
    """Return a copy of a settings group with overrides applied. Each value must match the type of its default."""
    unknown_keys = overrides.keys() - {field.name for field in fields(group)}
    if unknown_keys:
        raise ValueError(
            f"{type(group).__name__} has no setting {', '.join(sorted(unknown_keys))}"
        )
    values = {}
    for name, override in overrides.items():
        default = getattr(group, name)
        value = (
            _apply_overrides(default, override)
            if is_dataclass(default) and isinstance(override, dict)
            else _lists_to_tuples(override)
        )
        if isinstance(default, float) and type(value) is int:
            value = float(value)
        if type(value) is not type(default):
            raise ValueError(
                f"The setting {name} must be of the same kind as {default!r}, not {override!r}"
            )
        values[name] = value
    return replace(group, **values)


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULTS = Settings()
