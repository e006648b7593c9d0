"""Candidate validation, scoring and ranking. Validation and scoring are row-wise transformations."""

import operator
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct, when

from searoom.encounters import evidence
from searoom.encounters.candidates import CANDIDATE_KEY
from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.clock import utc_date
from searoom.functions.columns import (
    all_of,
    any_of,
    difference,
    is_false_or_null,
    first_match,
)
from searoom.functions.geo import millimetres
from searoom.functions.text import contains_any
from searoom.operators.proximity import join_areas
from searoom.operators.ranking import (
    Order,
    best_per_group,
    with_global_row_number,
    top_k,
    top_per_group,
)
from searoom.operators.skew import HotKeys
from searoom.settings import (
    DEFAULTS,
    SpeedChangeLimits,
    Settings,
    Tiers,
    DuplicateVesselRule,
    Validation,
    Weights,
)
from searoom.sources.workspace import materialize

VALID = "valid"
FLAG_COLUMNS = [
    "max_sog_drop_10m",
    "min_sog_after_before_ratio",
    "both_continue_after_collision",
    "one_vessel_disappears_after",
]
PENALTY_COLUMNS = [
    "duplicate_penalty",
    "long_close_penalty",
    "movement_balance_penalty",
    "raw_density_penalty",
    "post_collision_speed_penalty",
    "rescue_penalty",
    "service_vessel_penalty",
]
SCORE_COLUMNS = [
    *CANDIDATE_KEY,
    "time_diff_seconds",
    "distance_m",
    "collision_ts",
    "collision_latitude",
    "collision_longitude",
    "score",
]


def score_pairs(
    pairs: DataFrame,
    reports: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the valid candidates among close pairs, with their features, flags, penalties and `score`."""
    evaluated = evaluate_candidates(
        evidence.build_candidate_features(pairs, reports, settings, hot_keys), settings
    )
    return evaluated.filter(col("verdict") == VALID).drop("verdict")


def evaluate_candidates(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the `verdict`, flag, penalty and `score` columns. The score is null for invalid candidates."""
    return (
        features.withColumn("verdict", verdict(settings.validation))
        .withColumns(_build_flag_columns(settings.aftermath))
        .withColumns(_build_penalty_columns(settings))
        .withColumn(
            "score", when(col("verdict") == VALID, weighted_score(settings.weights))
        )
    )


def _vessel_pair_columns(suffix: str) -> list[Column]:
    return [col(f"vessel_{side}_{suffix}") for side in (1, 2)]


def verdict(limits: Validation = DEFAULTS.validation) -> Column:
    """Return 'valid', or the rejection reason for the first validation check that a candidate fails."""
    n_pairs = col("raw_close_event_count")
    too_sparse = (col("close_event_count") < limits.min_close_events) | (
        n_pairs < limits.min_raw_close_events
    )
    rejection_cases = [
        (
            is_false_or_null(
                all_of(
                    points >= limits.min_points
                    for points in _vessel_pair_columns("points")
                )
            ),
            "too_few_points",
        ),
        (
            least(*_vessel_pair_columns("movement_m")) < limits.min_movement_m,
            "too_little_movement",
        ),
        (least(*_vessel_pair_columns("avg_sog")) < limits.min_avg_knots, "too_slow"),
        (too_sparse, "too_sparse"),
        (n_pairs > limits.max_raw_close_events, "too_dense"),
    ]
    return first_match(rejection_cases, VALID)


def _build_flag_columns(limits: SpeedChangeLimits) -> dict[str, Column]:
    ratio_1, ratio_2 = _vessel_pair_columns("sog_after_before_ratio")
    return {
        "max_sog_drop_10m": greatest(*_vessel_pair_columns("sog_drop_10m")),
        "min_sog_after_before_ratio": least(ratio_1, ratio_2),
        "both_continue_after_collision": (ratio_1 >= limits.continue_ratio)
        & (ratio_2 >= limits.continue_ratio),
        "one_vessel_disappears_after": any_of(
            evidence.disappears(limits, f"vessel_{side}_") for side in (1, 2)
        ),
    }


def is_duplicate_report(rule: DuplicateVesselRule) -> Column:
    """Check whether a pair is the same report transmitted under two MMSIs."""
    return (
        (col("ts_1") == col("ts_2"))
        & (difference("latitude") < rule.degrees)
        & (difference("longitude") < rule.degrees)
        & (difference("sog") < rule.knots)
    )


def _build_penalty_columns(settings: Settings) -> dict[str, Column]:
    """Build the penalty expressions. Conditional penalties use the first matching case and default to 0."""
    penalties = settings.penalties
    limits = settings.aftermath

    def penalize(*cases: tuple[Column, float]) -> Column:
        return first_match(cases, 0.0)

    def penalize_by_tier(name: str, tiers: Tiers) -> Column:
        return penalize(
            *(
                (col(name) > threshold, penalty)
                for threshold, penalty in sorted(tiers, reverse=True)
            )
        )

    def either_name_contains(keywords: tuple[str, ...]) -> Column:
        return contains_any("vessel_name_1", keywords) | contains_any(
            "vessel_name_2", keywords
        )

    movement_1, movement_2 = _vessel_pair_columns("movement_m")
    return {
        "duplicate_penalty": penalize(
            (is_duplicate_report(settings.twins), penalties.duplicate)
        ),
        "long_close_penalty": penalize_by_tier(
            "close_duration_seconds", penalties.long_close_tiers
        ),
        "movement_balance_penalty": F.abs(movement_1 - movement_2)
        / penalties.imbalance_m_per_point,
        "raw_density_penalty": penalize_by_tier(
            "raw_close_event_count", penalties.density_tiers
        ),
        "post_collision_speed_penalty": penalize(
            (col("one_vessel_disappears_after"), penalties.disappears),
            (col("both_continue_after_collision"), penalties.both_continue),
            (col("max_sog_drop_10m") >= limits.slowdown_knots, penalties.slows_down),
            (
                col("min_sog_after_before_ratio") <= limits.slowdown_ratio,
                penalties.slows_down,
            ),
        ),
        "rescue_penalty": penalize(
            (either_name_contains(penalties.rescue_words), penalties.rescue)
        ),
        "service_vessel_penalty": penalize(
            (either_name_contains(penalties.service_words), penalties.service)
        ),
    }


def weighted_score(weights: Weights) -> Column:
    """Return the weighted sum of the feature and penalty columns."""
    return reduce(
        operator.add, (col(name) * weight for name, weight in asdict(weights).items())
    )


def ranking_sort_keys(score_col: str = "score") -> Order:
    """Return the sort keys shared by all rankings. They break all ties and ignore floating-point noise."""
    return [
        F.round(score_col, 6),
        millimetres("distance_m"),
        "time_diff_seconds",
        *CANDIDATE_KEY,
    ]


def shortlist(scored: DataFrame, top_n: int = DEFAULTS.shortlist_size) -> DataFrame:
    """Return the `top_n` most likely collisions, with their rank in `score_rank`."""
    return top_k(scored, ranking_sort_keys(), top_n, "score_rank")


def get_top_pairs_per_area_day(
    scored: DataFrame, areas: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` most suspicious vessel pairs per watch area and day, each with its best candidate."""
    area_day_key = ["area_id", "event_date"]
    area_candidates = join_areas(
        scored, areas, "collision_latitude", "collision_longitude"
    ).select(
        "area_id",
        utc_date("collision_ts").alias("event_date"),
        *CANDIDATE_KEY,
        "time_diff_seconds",
        "distance_m",
        "score",
    )
    best_per_pair = best_per_group(
        area_candidates, [*area_day_key, *VESSEL_PAIR], ranking_sort_keys()
    )
    ranked = top_per_group(
        best_per_pair, area_day_key, ranking_sort_keys(), top_n, "day_rank"
    )
    return ranked.select(
        *area_day_key, "day_rank", *CANDIDATE_KEY, "distance_m", "score"
    )


def run_penalty_ablation(
    scored: DataFrame, weights: Weights = DEFAULTS.weights, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` candidates with each penalty disabled in turn, along with their baseline ranks."""
    variants = {"none": weights} | {
        name: replace(weights, **{name: 0.0}) for name in PENALTY_COLUMNS
    }
    scores = (
        struct(
            lit(name).alias("left_out"), weighted_score(variant).alias("variant_score")
        )
        for name, variant in variants.items()
    )
    terms = materialize(
        scored.select(*CANDIDATE_KEY, "distance_m", "score", *asdict(weights))
    )
    rescored = with_global_row_number(terms, ranking_sort_keys(), "base_rank").select(
        "*", inline(array(*scores))
    )
    ranked = top_per_group(
        rescored,
        ["left_out"],
        ranking_sort_keys("variant_score"),
        top_n,
        "variant_rank",
    )
    return ranked.select(
        "left_out", "variant_rank", *CANDIDATE_KEY, "variant_score", "base_rank"
    )
