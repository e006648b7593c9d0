"""Time-ordered operations that avoid putting a key's entire history into one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lag,
    last,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from searoom.functions.clock import HOUR, seconds_between, overlapping_slots, time_slot
from searoom.functions.columns import first_match
from searoom.sources.workspace import materialize


def assign_time_blocks(
    rows: DataFrame, ts: str, length: int, look_back: int, look_ahead: int
) -> DataFrame:
    """Assign rows to time blocks of `length` seconds that can be windowed independently.

    Adds `block` and `is_context`. Rows near a boundary are replicated to the adjacent block as context, so a
    window partitioned by block still covers `look_back` and `look_ahead` seconds from each of the
    block's own rows. Call `drop_context` once the windows are computed.
    """
    blocks = overlapping_slots(ts, before=look_ahead, after=look_back, length=length)
    return rows.withColumn("block", explode(blocks)).withColumn(
        "is_context", col("block") != time_slot(ts, length)
    )


def drop_context(rows: DataFrame) -> DataFrame:
    """Remove the context rows added by `assign_time_blocks`."""
    return rows.filter(~col("is_context")).drop("is_context")


def with_batch(rows: DataFrame, ts: str, n_batches: int) -> DataFrame:
    """Add a zero-based `batch` column that splits the rows by time into batches of roughly equal size."""
    epoch_seconds = unix_seconds(ts)
    quantiles = [index / n_batches for index in range(1, n_batches + 1)]
    upper_bounds = (
        rows.agg(
            percentile_approx(epoch_seconds, quantiles, accuracy=20 * n_batches)
        ).first()[0]
        or []
    )
    batch_cases = (
        (epoch_seconds <= bound, index) for index, bound in enumerate(upper_bounds[:-1])
    )
    return rows.withColumn("batch", first_match(batch_cases, n_batches - 1))


def session_slots(
    rows: DataFrame, keys: Sequence[str], ts: str, max_gap: int, *aggregations: Column
) -> DataFrame:
    """Sessionize each key's rows, starting a new session after a gap of more than `max_gap` seconds.

    A slot of `max_gap` seconds cannot contain a session break, so rows are pre-aggregated by slot and
    only the slots are sorted. Returns one row per key and `slot` with `first_ts`, `last_ts`,
    the `aggregations`, and `session_start`, which identifies the session.
    """
    slots = rows.groupBy(*keys, time_slot(ts, max_gap).alias("slot")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), *aggregations
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    gap = seconds_between(lag("last_ts").over(window), "first_ts")
    with_starts = slots.withColumn(
        "session_start", when(gap <= max_gap, None).otherwise(col("first_ts"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def look_up_as_of(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each distinct `mmsi` and `ts` in `lookups` to `history`, in both directions and with no time limit.

    `history` has `mmsi`, `ts` and value columns; ties within a second resolve to the smallest values. Returns
    `mmsi`, `ts` and two structs of `ts` and the values, null if there is no match: `earlier`,
    the latest row at or before the lookup time, and `later`, the earliest row after it.

    Each vessel-hour is resolved independently, from one row per second and the two nearest rows
    outside it, so no window partition holds more than about 7,200 rows.
    """
    value = struct(
        "ts", *(name for name in history.columns if name not in ("mmsi", "ts"))
    )
    hour = time_slot("ts", HOUR).alias("hour")
    lookup_keys = materialize(lookups.select("mmsi", hour, "ts").distinct())
    lookup_hours = lookup_keys.select("mmsi", "hour").distinct()
    history_values = history.select("mmsi", hour, "ts", value.alias("value"))

    same_hour_history = history_values.join(lookup_keys, ["mmsi", "hour"], "semi")
    per_second = (
        same_hour_history.unionByName(_find_boundary_rows(lookup_hours, history_values))
        .unionByName(
            lookup_keys.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy("mmsi", "hour", "ts")
        .agg(F.min("value").alias("value"), F.max("is_asked").alias("is_asked"))
    )
    window = Window.partitionBy("mmsi", "hour").orderBy("ts")
    adjacent_cols = {
        "earlier": last("value", ignorenulls=True).over(window),
        "later": _previous_non_null("value", window.orderBy(desc("ts"))),
    }
    return (
        per_second.withColumns(adjacent_cols)
        .filter("is_asked")
        .select("mmsi", "ts", *adjacent_cols)
    )


def _find_boundary_rows(
    lookup_hours: DataFrame, history_values: DataFrame
) -> DataFrame:
    """Return the last history row before each lookup hour and the first after it, keyed by that hour."""
    latest_first = struct(-unix_seconds("ts"), "value")
    per_hour = (
        history_values.unionByName(
            lookup_hours.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy("mmsi", "hour")
        .agg(
            F.min("value").alias("opening"),
            min_by("value", when(col("ts").isNotNull(), latest_first)).alias("closing"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    window = Window.partitionBy("mmsi")
    nearest = array(
        _previous_non_null("closing", window.orderBy("hour")),
        _previous_non_null("opening", window.orderBy(desc("hour"))),
    )
    return (
        per_hour.withColumn("nearest", nearest)
        .filter("is_asked")
        .select("mmsi", "hour", explode(array_compact("nearest")).alias("value"))
        .withColumn("ts", col("value.ts"))
    )


def _previous_non_null(col_name: str, window: WindowSpec) -> Column:
    return last(col_name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
