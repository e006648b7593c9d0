"""Vessel associations: multi-vessel events, working groups and per-vessel encounter profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    min_by,
    sort_array,
    struct,
    unix_seconds,
)

from searoom.encounters.pairs import VESSEL_PAIR
from searoom.functions.clock import MINUTE, time_slot
from searoom.operators.components import connected_components, with_component_totals
from searoom.operators.pairing import explode_by_vessel
from searoom.operators.timeline import session_slots
from searoom.sources.workspace import materialize


def group_linked_candidates(
    candidates: DataFrame, max_gap_seconds: int = 600, min_vessels: int = 3
) -> DataFrame:
    """Group candidates that share a vessel and are close in time into connected components.

    Links between candidates are never enumerated. Instead, each vessel's candidates are sessionized. Each session
    becomes a node, and each candidate is an edge between the sessions of its two vessels.
    """
    candidate_edges = materialize(
        candidates.select(
            *VESSEL_PAIR,
            "collision_ts",
            "distance_m",
            time_slot("collision_ts", max_gap_seconds).alias("slot"),
        )
    )
    session_id = concat_ws("/", unix_seconds("session_start"), "mmsi")
    sessions = session_slots(
        explode_by_vessel(candidate_edges), ["mmsi"], "collision_ts", max_gap_seconds
    ).select("mmsi", "slot", session_id)
    for side in (1, 2):
        candidate_edges = candidate_edges.join(
            sessions.toDF(f"mmsi_{side}", "slot", f"node_{side}"),
            [f"mmsi_{side}", "slot"],
        )
    edges = materialize(
        candidate_edges.groupBy("node_1", "node_2", *VESSEL_PAIR).agg(
            F.min("collision_ts").alias("start_ts"),
            F.max("collision_ts").alias("end_ts"),
            count("*").alias("n_candidates"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )
    labelled_edges = edges.join(
        connected_components(edges).withColumnRenamed("node", "node_1"), "node_1"
    )
    component_stats = labelled_edges.groupBy("component").agg(
        min_by("mmsi_1", struct("start_ts", "mmsi_1")).alias("first_mmsi"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_candidates").alias("n_candidates"),
        F.min("min_distance_m").alias("min_distance_m"),
    )
    members = (
        explode_by_vessel(labelled_edges)
        .select("component", "mmsi")
        .distinct()
        .groupBy("component")
        .agg(
            count("*").alias("n_vessels"),
            sort_array(collect_list("mmsi")).alias("vessels"),
        )
    )
    return component_stats.join(
        members.filter(col("n_vessels") >= min_vessels), "component"
    ).select(
        "first_mmsi",
        "start_ts",
        "end_ts",
        "n_candidates",
        "n_vessels",
        "vessels",
        "min_distance_m",
    )


def find_companion_vessels(candidates: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Return the MMSI pairs of vessels that were close to each other in at least `min_minutes` distinct minutes."""
    return (
        candidates.groupBy(VESSEL_PAIR)
        .count()
        .filter(col("count") >= min_minutes)
        .drop("count")
    )


def working_groups(candidates: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Assign each vessel that has a companion to its connected component in the companion graph."""
    edges = materialize(find_companion_vessels(candidates, min_minutes))
    nodes = (
        explode_by_vessel(edges)
        .groupBy(col("mmsi").alias("node"))
        .agg(count("*").alias("n_companions"))
    )
    aggregations = [F.min("node").alias("group_mmsi"), count("*").alias("group_size")]
    return with_component_totals(
        nodes, edges.toDF("node_1", "node_2"), *aggregations
    ).withColumnRenamed("node", "mmsi")


def build_vessel_profiles(
    tracks: DataFrame, episodes: DataFrame, scored_candidates: DataFrame
) -> DataFrame:
    """Return time under way, encounter statistics, most frequent partner and best score for each tracked vessel."""
    moving_minutes = tracks.groupBy("mmsi").agg(
        count_distinct(time_slot("ts", MINUTE)).alias("moving_minutes")
    )
    best_scores = (
        explode_by_vessel(scored_candidates)
        .groupBy("mmsi")
        .agg(F.min("score").alias("best_score"))
    )
    return (
        moving_minutes.join(summarize_episodes_by_vessel(episodes), "mmsi", "left")
        .join(best_scores, "mmsi", "left")
        .fillna(0, ["n_episodes", "n_partners", "close_seconds"])
    )


def summarize_episodes_by_vessel(episodes: DataFrame) -> DataFrame:
    """Aggregate episodes to one row per vessel with at least one episode."""
    by_partner = (
        explode_by_vessel(episodes)
        .groupBy("mmsi", "partner")
        .agg(
            count("*").alias("episodes"),
            F.sum("duration_seconds").alias("seconds"),
            F.min("min_distance_m").alias("metres"),
        )
    )
    return by_partner.groupBy("mmsi").agg(
        F.sum("episodes").alias("n_episodes"),
        count("*").alias("n_partners"),
        F.sum("seconds").alias("close_seconds"),
        F.min("metres").alias("min_distance_m"),
        min_by("partner", struct(-col("episodes"), "partner")).alias("top_partner"),
    )
