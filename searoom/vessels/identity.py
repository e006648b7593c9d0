"""Detect vessels with two MMSIs and MMSIs shared by several vessels, and fill in missing vessel names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    least,
    lit,
    when,
)

from searoom.encounters.pairs import VESSEL_PAIR
from searoom.encounters.scoring import is_duplicate_report
from searoom.functions.clock import utc_date
from searoom.functions.columns import first_match
from searoom.functions.geo import METRES_PER_DEGREE, NAUTICAL_MILE_M
from searoom.functions.text import is_valid_name
from searoom.operators.proximity import pair_vessels
from searoom.operators.timeline import look_up_as_of
from searoom.settings import DEFAULTS, JumpRule, DuplicateVesselRule
from searoom.tracks.cleaning import (
    POSITION_KEY,
    drop_repeats,
    jump_reason,
    measure_steps,
)


def twins(reports: DataFrame, rule: DuplicateVesselRule = DEFAULTS.twins) -> DataFrame:
    """Return the pairs of MMSIs that send duplicate reports.

    `twin_share` is the fraction of the less active MMSI's distinct timestamps that have a duplicate.
    """
    deduplicated = drop_repeats(reports).drop("vessel_name")
    # The search radius must cover the rule's entire latitude/longitude tolerance box.
    radius_m = 2 * rule.degrees * METRES_PER_DEGREE
    pairs = (
        pair_vessels(
            deduplicated, radius_m, 0, is_duplicate_report(rule), source=reports
        )
        .groupBy(VESSEL_PAIR)
        .agg(
            count_distinct("ts_1").alias("n_twin_seconds"),
            F.min("ts_1").alias("first_ts"),
            F.max("ts_1").alias("last_ts"),
        )
    )
    timestamp_counts = reports.groupBy("mmsi").agg(count_distinct("ts"))
    return (
        pairs.join(timestamp_counts.toDF("mmsi_1", "seconds_1"), "mmsi_1")
        .join(timestamp_counts.toDF("mmsi_2", "seconds_2"), "mmsi_2")
        .select(
            *pairs.columns,
            (col("n_twin_seconds") / least("seconds_1", "seconds_2")).alias(
                "twin_share"
            ),
        )
    )


def find_shared_id_days(
    reports: DataFrame,
    rule: JumpRule = DEFAULTS.jumps,
    min_jump_m: float = NAUTICAL_MILE_M,
    min_jumps: int = 10,
    max_steps_per_jump: int = 5,
) -> DataFrame:
    """Return the days on which frequent large position jumps indicate that several vessels share an MMSI."""
    is_large_jump = jump_reason(rule).isNotNull() & (
        col("segment_distance_m") > min_jump_m
    )
    n_jumps = col("n_impossible")
    return (
        measure_steps(reports)
        .groupBy("mmsi", utc_date("ts").alias("event_date"))
        .agg(
            count("prev_ts").alias("n_steps"),
            count_if(is_large_jump).alias("n_impossible"),
            F.max(when(is_large_jump, col("segment_distance_m"))).alias("max_jump_m"),
        )
        .filter(
            (n_jumps >= min_jumps) & (n_jumps * max_steps_per_jump >= col("n_steps"))
        )
    )


def fill_names(reports: DataFrame, static_messages: DataFrame) -> DataFrame:
    """Deduplicate positions and fill in missing or invalid names with an as-of lookup on the static messages.

    `name_source` is 'own' for the report's name, 'earlier' or 'later' for a static message's, or 'none'.
    """
    has_name = is_valid_name("vessel_name")
    name_history = (
        static_messages.filter(has_name)
        .select("mmsi", col("reported_at").alias("ts"), "vessel_name")
        .dropna()
    )
    source_conditions = [(isnotnull(source), source) for source in ("earlier", "later")]
    deduplicated = drop_repeats(reports)
    filled = (
        deduplicated.filter(~has_name)
        .join(look_up_as_of(reports.filter(~has_name), name_history), ["mmsi", "ts"])
        .select(
            *POSITION_KEY,
            coalesce("earlier.vessel_name", "later.vessel_name").alias("vessel_name"),
            first_match(source_conditions, "none").alias("name_source"),
        )
    )
    already_named = deduplicated.filter(has_name).select(
        *POSITION_KEY, "vessel_name", lit("own").alias("name_source")
    )
    return already_named.unionByName(filled)
