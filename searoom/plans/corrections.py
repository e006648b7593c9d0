"""Merge late, corrected and deleted reports into the stored positions, then refresh the stored pairs.

Cleaning and pairing never cross midnight, so a change affects only its own date partition. Both jobs
read and rewrite only the affected partitions, and both are idempotent.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_seconds,
)

from searoom.encounters import pairs
from searoom.errors import MissingInputError, OutOfOrderError
from searoom.functions.clock import HOUR, time_slot, format_utc_timestamp
from searoom.functions.columns import is_false_or_null, first_match
from searoom.functions.validity import has_position, is_moving
from searoom.operators.ranking import best_per_group
from searoom.operators.skew import HotKeys
from searoom.plans.store import with_event_date
from searoom.settings import DEFAULTS, Settings, SpeedRange
from searoom.sources import files
from searoom.sources.tables import Table, partition_values, table_exists
from searoom.sources.workspace import materialize, shared_folder
from searoom.tracks.cleaning import (
    POSITION_KEY,
    REPORT_COLUMNS,
    drop_repeats,
    find_hot_vessel_days,
)

_DELIVERIES = "deliveries"
_VESSEL_DAY = ("event_date", "mmsi")


def initialize_table(
    reports: DataFrame, table: Table, speeds: SpeedRange = DEFAULTS.speeds
) -> None:
    """Overwrite a `corrected_table` with the deduplicated reports of moving vessels."""
    moving = with_event_date(reports.filter(is_moving(speeds))).select(
        "event_date", *REPORT_COLUMNS
    )
    deduplicated = _reduce_by_day(
        moving, find_hot_vessel_days(reports), lambda df: drop_repeats(df, *_VESSEL_DAY)
    )
    table.overwrite(
        deduplicated.withColumn("last_change_id", lit(None).cast("long")), regroup=False
    )


def _reduce_by_day(
    df: DataFrame, hot_keys: HotKeys, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reducer` within each vessel-day, reusing the shuffle that partitions the rows by date for writing.

    A hot vessel-day is too large for one task, so it is reduced first and rebalanced afterwards.
    """
    non_hot_df, hot_df = hot_keys.part(df)
    reduced = reducer(non_hot_df.repartitionByRange(*_VESSEL_DAY))
    return (
        reduced
        if hot_df is None
        else reduced.unionByName(reducer(hot_df).hint("rebalance", "event_date"))
    )


def merge_changes(
    changes: DataFrame,
    table: Table,
    rejected_path: str,
    speeds: SpeedRange = DEFAULTS.speeds,
) -> list[date]:
    """Merge one or more deliveries of changes into a `corrected_table` and return the affected dates.

    The latest change to a report takes precedence. An upsert with a non-moving speed is treated as a
    delete. Invalid changes are written to `rejected_path` with their `reason`, partitioned by delivery.

    Merged deliveries are recorded together with their rows. A delivery older than the latest merged one
    could revert it, so it is skipped if already merged; otherwise the whole call fails with `OutOfOrderError`.
    """
    if not table_exists(table.spark, table.path):
        raise MissingInputError(
            f"There is no table at {table.path} to merge changes into"
        )
    table.recover()
    merged = table.note(_DELIVERIES)
    incoming = _fingerprint_deliveries(changes)
    latest = max(merged, default="")
    if stale := [
        ts
        for ts, fingerprint in incoming.items()
        if ts < latest and merged.get(ts) != fingerprint
    ]:
        raise OutOfOrderError(
            f"The delivery of {min(stale)} is older than that of {latest}, which is merged already"
        )

    validated = changes.withColumn("reason", _rejection_reason())
    rejected = validated.dropna(subset="reason").withColumn(
        "delivery", unix_seconds("delivered_at")
    )
    writer = rejected.hint("rebalance", "delivery").write.partitionBy("delivery")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        rejected_path
    )

    valid = with_event_date(validated.filter(col("reason").isNull()))
    latest_first = [-unix_micros("delivered_at"), bitwise_not("change_id")]
    net_changes = best_per_group(
        valid.filter(format_utc_timestamp("delivered_at") >= latest),
        POSITION_KEY,
        latest_first,
    )
    is_kept = ((col("change_kind") == "upsert") & is_moving(speeds)).alias("is_kept")
    source = net_changes.select(
        "event_date", is_kept, col("change_id").alias("last_change_id"), *REPORT_COLUMNS
    )

    def resolve_conflicts(df: DataFrame) -> DataFrame:
        return best_per_group(df, ["event_date", *POSITION_KEY], ["is_stored"]).filter(
            "is_kept"
        )

    def apply_changes(stored: DataFrame) -> DataFrame:
        target = stored.withColumns({"is_stored": lit(True), "is_kept": lit(True)})
        combined = source.select(lit(False).alias("is_stored"), "*").unionByName(target)
        return _reduce_by_day(
            combined, find_hot_vessel_days(stored), resolve_conflicts
        ).select(stored.columns)

    affected_days = partition_values(valid, "event_date")
    table.without_regrouping().update(
        affected_days, apply_changes, notes={_DELIVERIES: merged | incoming}
    )
    return affected_days


def _fingerprint_deliveries(changes: DataFrame) -> dict[str, int]:
    """Map each delivery timestamp to a hash of its change ids."""
    return dict(
        changes.groupBy(format_utc_timestamp("delivered_at"))
        .agg(F.sum(F.hash("change_id")))
        .collect()
    )


def _rejection_reason() -> Column:
    reasons = [
        (is_false_or_null(col("change_kind").isin("upsert", "delete")), "unknown_kind"),
        (col("mmsi").isNull(), "no_mmsi"),
        (col("ts").isNull(), "no_time"),
        (is_false_or_null(has_position()), "bad_position"),
    ]
    return first_match(reasons)


def refresh_pairs(
    positions: Table,
    stored_pairs: Table,
    days: Collection[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the pairs for `days`, overwrite the partitions that changed and return the differences."""
    positions.recover()
    with files.staging_folder(
        positions.spark, shared_folder(positions.spark)
    ) as folder:
        staged_pairs = replace(stored_pairs, path=f"{folder}/pairs")
        staged_pairs.overwrite(
            pairs.detect(positions.read(days), settings, by_day=True), regroup=False
        )
        differences = materialize(
            compare_pairs(stored_pairs.read(days), staged_pairs.read())
        )
        changed_days = partition_values(differences, "event_date")
        stored_pairs.without_regrouping().replace(
            staged_pairs.read(changed_days), changed_days
        )
    return differences


def compare_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that were 'added', 'removed' or 'changed', with their old and new distances.

    Pairs must be unique on each side. Rows are partitioned by vessel pair and hour for better shuffle compression.
    """
    attributes = struct(
        *(
            f"{name}_{side}"
            for side in (1, 2)
            for name in ("vessel_name", "latitude", "longitude", "sog")
        )
    )
    key_cols = [*pairs.PAIR_KEY, "event_date"]
    before, after = (
        df.select(
            *key_cols,
            attributes.alias(version),
            col("distance_m").alias(f"{version}_distance_m"),
        )
        for version, df in (("old", old), ("new", new))
    )
    cases = [
        (isnull("old"), "added"),
        (isnull("new"), "removed"),
        (col("old") != col("new"), "changed"),
    ]
    return (
        before.unionByName(after, allowMissingColumns=True)
        .withColumn("hour", time_slot("ts_1", HOUR))
        .repartition(*pairs.VESSEL_PAIR, "hour")
        .groupBy("hour", *key_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old", "new", "old_distance_m", "new_distance_m")
            )
        )
        .select(
            *key_cols,
            first_match(cases).alias("change_kind"),
            "old_distance_m",
            "new_distance_m",
        )
        .dropna(subset="change_kind")
    )
