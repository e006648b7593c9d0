"""Reception quality metrics: receiver coverage during reporting gaps, and report arrival latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from searoom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    time_slot,
    utc_date,
)
from searoom.functions.columns import first_match
from searoom.functions.geo import map_cell
from searoom.sources.workspace import materialize
from searoom.tracks.activity import find_reporting_gaps

_CELL = ["lat_bin", "lon_bin"]


def reception_during_gaps(
    reports: DataFrame,
    slot_seconds: int = 300,
    cell_degrees: float = 0.25,
    min_good_coverage: float = 0.5,
) -> DataFrame:
    """Grade reception during each reporting gap longer than two slots, in the grid cell where the gap began.

    `n_slots` counts the slots entirely within the gap, and `n_slots_heard` those with a report from
    that cell. A `reception` of 'good' suggests the vessel or its transponder caused the gap, while
    'patchy' or 'none' could also mean a receiver outage or no other traffic.

    Counts are the difference between the cell's running counts at the start and end of the gap. This
    avoids joining each gap to all of its slots, which could span months.
    """
    gaps = materialize(
        find_reporting_gaps(reports, 2 * slot_seconds).select(
            "mmsi",
            "start_ts",
            "end_ts",
            "distance_m",
            *map_cell(cell_degrees, "start_latitude", "start_longitude"),
            time_slot("start_ts", slot_seconds).alias("start_slot"),
            (time_slot("end_ts", slot_seconds) - 1).alias("last_slot"),
        )
    )
    report_slots = reports.select(
        *map_cell(cell_degrees), time_slot("ts", slot_seconds).alias("slot")
    )
    lookup_slots = gaps.select(
        *_CELL, explode(array("start_slot", "last_slot")).alias("slot")
    )
    # Materialize first so that AQE can split the skewed join when a single outage causes many gaps.
    counts = materialize(_running_counts(report_slots, lookup_slots))
    for bound in ("start", "last"):
        gaps = gaps.join(
            counts.toDF(*_CELL, f"{bound}_slot", f"heard_by_{bound}"),
            [*_CELL, f"{bound}_slot"],
        )

    n_slots = col("last_slot") - col("start_slot")
    n_covered = col("heard_by_last") - col("heard_by_start")
    grades = [
        (n_covered == 0, "none"),
        (n_covered >= n_slots * min_good_coverage, "good"),
    ]
    return gaps.select(
        "mmsi",
        "start_ts",
        "end_ts",
        "distance_m",
        n_slots.alias("n_slots"),
        n_covered.alias("n_slots_heard"),
        first_match(grades, "patchy").alias("reception"),
    )


def _running_counts(report_slots: DataFrame, lookup_slots: DataFrame) -> DataFrame:
    """Return the running count of slots with reports for each cell and slot in `lookup_slots`.

    Rows are aggregated first, so each window partition has only one row per slot.
    """
    running_window = Window.partitionBy(_CELL).orderBy("slot")
    return (
        report_slots.withColumn("is_heard", lit(True))
        .unionByName(
            lookup_slots.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_CELL, "slot")
        .agg(F.max("is_heard").alias("is_heard"), F.max("is_asked").alias("is_asked"))
        .withColumn("n_heard", count("is_heard").over(running_window))
        .filter("is_asked")
        .select(*_CELL, "slot", "n_heard")
    )


def count_on_time_arrivals(
    reports: DataFrame,
    thresholds_seconds: Sequence[int] = (
        10,
        MINUTE,
        5 * MINUTE,
        10 * MINUTE,
        HOUR,
        DAY,
        2 * DAY,
    ),
) -> DataFrame:
    """Count the reports per arrival date that streaming jobs would treat as on time at each `max_delay_seconds`.

    `n_early` counts reports timestamped after their arrival. These are caused by clock skew and are never on time.
    """
    delay = seconds_between("ts", "received_at")

    def build_arrival_stats(max_delay: int) -> Column:
        return struct(
            lit(max_delay).alias("max_delay_seconds"),
            count_if(delay < 0).alias("n_early"),
            count_if(delay.between(0, max_delay)).alias("n_timely"),
            count_if(delay > max_delay).alias("n_late"),
            (count_if(delay.between(0, max_delay)) / count("*")).alias("timely_share"),
        )

    by_date = reports.groupBy(utc_date("received_at").alias("feed_date"))
    return by_date.agg(
        array(*map(build_arrival_stats, thresholds_seconds)).alias("waits")
    ).select("feed_date", inline("waits"))
