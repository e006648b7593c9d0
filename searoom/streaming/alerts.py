"""Streaming alerts that wait for complete input and reuse the batch detection logic.

Classifying a report as a jump, or a candidate as a collision, depends on earlier and later reports
that may not have arrived yet. The feed's watermark marks the time up to which the input is complete,
and each micro-batch applies the rule only to the newly finalized time range.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from searoom.encounters import pairs, scoring
from searoom.functions.clock import MINUTE
from searoom.functions.validity import is_moving
from searoom.operators.projection import with_columns_once
from searoom.settings import DEFAULTS, Settings
from searoom.streaming.feed import filter_on_time_or_end_of_feed
from searoom.streaming.lookback import MicroBatch, LookbackJob, read_results
from searoom.streaming.output import StreamOutput
from searoom.tracks.cleaning import POSITION_KEY, jump_reason, measure_steps


@dataclass(frozen=True)
class AlertRule:
    """A batch transform from moving reports to alerts, with the lookback and lookahead it needs in seconds."""

    name: str
    find: Callable[[DataFrame], DataFrame]
    time_column: str
    look_back: int
    look_ahead: int

    def newly_settled(self, batch: MicroBatch) -> DataFrame:
        """Return the alerts whose lookahead window was completed by this micro-batch."""
        window_end = unix_seconds(self.time_column) + self.look_ahead
        return self.find(batch.reports).filter(
            window_end.between(batch.was_complete, batch.now_complete - 1)
        )


def jump_rule(settings: Settings = DEFAULTS) -> AlertRule:
    """Build a rule that alerts on each position that is unreachable from the previous one."""

    def find_jumps(reports: DataFrame) -> DataFrame:
        reason = jump_reason(settings.jumps).alias("reason")
        steps = measure_steps(reports).select(
            *POSITION_KEY, "time_gap_seconds", "segment_distance_m", reason
        )
        return steps.dropna(subset="reason")

    return AlertRule(
        "jump_alerts",
        find_jumps,
        "ts",
        look_back=settings.jumps.max_gap_seconds,
        look_ahead=0,
    )


def collision_rule(settings: Settings = DEFAULTS) -> AlertRule:
    """Build a rule that alerts on each valid candidate scoring below the alert threshold."""

    def find_collisions(reports: DataFrame) -> DataFrame:
        traffic = pairs.TrafficDataset(reports, settings)
        scored = scoring.score_pairs(
            traffic.close_pairs(), reports, settings, traffic.floods
        )
        scores = with_columns_once(
            scored.select(scoring.SCORE_COLUMNS), {"score": col("score")}
        )
        return scores.filter(col("score") < settings.live.alert_below_score)

    windows = settings.windows
    # A neighbouring candidate is selected from its full minute, and a pair's reports extend in both directions.
    pair_margin = windows.pair_reach_seconds + MINUTE + settings.pairs.max_seconds
    look_back = max(
        pair_margin + settings.jumps.max_gap_seconds, windows.report_reach_seconds
    )
    look_ahead = max(pair_margin, windows.report_reach_seconds)
    return AlertRule(
        "collision_alerts", find_collisions, "collision_ts", look_back, look_ahead
    )


def raise_alerts(
    feed: DataFrame,
    output: StreamOutput,
    rule: AlertRule,
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Write each of the rule's alerts exactly once, as soon as all reports it depends on have arrived."""
    job = LookbackJob(
        output,
        rule.name,
        settings.live,
        rule.look_ahead + rule.look_back,
        rule.newly_settled,
    )
    return [
        job.start(
            filter_on_time_or_end_of_feed(
                feed, is_moving(settings.speeds), settings.live
            )
        )
    ]


def read_alerts(
    spark: SparkSession, output: StreamOutput, rule: AlertRule
) -> DataFrame:
    """Read all alerts the rule has raised so far."""
    return read_results(spark, output, rule.name)
