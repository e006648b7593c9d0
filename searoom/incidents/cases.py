"""Group filings that describe the same event into cases, for example when both crews report it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.clock import time_slot
from searoom.functions.columns import is_false_or_null
from searoom.incidents.inquiry import OUTCOMES, is_complete_filing, ordered_ids
from searoom.operators.timeline import session_slots
from searoom.sources.workspace import materialize


def group_filings(incidents: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Assign each incident to a case by sessionizing the filings of each vessel pair on event time.

    `case_id` is the case's smallest `incident_id`. `case_outcome` is the outcome shared by all its filings
    with a known outcome; if they conflict, it is null and `is_disputed` is true. Each incomplete filing
    forms its own case.
    """
    known_outcome = when(col("outcome").isin(*OUTCOMES), col("outcome"))
    complete_df = incidents.filter(is_complete_filing()).select(
        "incident_id", "event_ts", "outcome", *ordered_ids()
    )
    slots = session_slots(
        complete_df,
        VESSEL_PAIR,
        "event_ts",
        max_gap_seconds,
        F.min("incident_id").alias("smallest_id"),
        count("*").alias("n_filings"),
        F.min(known_outcome).alias("min_outcome"),
        F.max(known_outcome).alias("max_outcome"),
    )
    case_window = Window.partitionBy(*VESSEL_PAIR, "session_start")
    min_outcome = F.min("min_outcome").over(case_window)
    max_outcome = F.max("max_outcome").over(case_window)
    # Materialize first: events with many filings skew the join, and AQE cannot split it over a running aggregate.
    cases = materialize(
        slots.select(
            *VESSEL_PAIR,
            "slot",
            F.min("smallest_id").over(case_window).alias("case_id"),
            F.sum("n_filings").over(case_window).alias("n_filings"),
            when(min_outcome == max_outcome, min_outcome).alias("case_outcome"),
            (~min_outcome.eqNullSafe(max_outcome)).alias("is_disputed"),
        )
    )
    join_keys = [*VESSEL_PAIR, "slot"]
    filing_slots = complete_df.select(
        "incident_id",
        *VESSEL_PAIR,
        time_slot("event_ts", max_gap_seconds).alias("slot"),
    )
    incomplete_df = incidents.filter(is_false_or_null(is_complete_filing())).select(
        "incident_id",
        col("incident_id").alias("case_id"),
        lit(1).alias("n_filings"),
        known_outcome.alias("case_outcome"),
        lit(False).alias("is_disputed"),
    )
    return (
        filing_slots.join(cases, join_keys).drop(*join_keys).unionByName(incomplete_df)
    )


def get_best_match_per_case(matches: DataFrame, filings: DataFrame) -> DataFrame:
    """Return one row per case from `group_filings`, with its `outcome` and the lowest `best_score` of its matches."""
    cases = filings.join(matches.select("incident_id", "best_score"), "incident_id")
    return cases.groupBy("case_id", col("case_outcome").alias("outcome")).agg(
        F.min("best_score").alias("best_score")
    )
