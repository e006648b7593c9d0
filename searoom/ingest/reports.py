"""Parse archive records into typed reports and filter them by the study's criteria."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from searoom.functions.clock import time_slot
from searoom.functions.columns import is_false_or_null, first_match
from searoom.functions.geo import haversine_m
from searoom.functions.text import null_if_empty, parse_decimal, parse_time
from searoom.functions.validity import has_position, in_period, is_moving
from searoom.operators.grid import latitude_half_extent
from searoom.operators.projection import with_columns_once
from searoom.settings import DEFAULTS, Region, Settings

TIME_BUCKET_SECONDS = 10
KEPT = "kept"


def parse_report_fields() -> dict[str, Column]:
    """Return expressions that parse a report's six typed fields from its string columns."""
    return {
        "mmsi": null_if_empty("mmsi"),
        "ts": parse_time("timestamp_raw"),
        "vessel_name": null_if_empty("vessel_name"),
        "latitude": parse_decimal("latitude"),
        "longitude": parse_decimal("longitude"),
        "sog": parse_decimal("sog"),
    }


def type_reports(raw_reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` followed by the typed fields of each raw row. Invalid values become null."""
    fields = parse_report_fields()
    return with_columns_once(raw_reports, fields).select(*passthrough_cols, *fields)


def region_distance_m(region: Region) -> Column:
    """Return a report's distance from the region centre in metres."""
    return haversine_m(region.latitude, region.longitude, "latitude", "longitude")


def in_region(region: Region) -> Column:
    """Check that a report is within the region. The latitude filter pushes down to Parquet and saves trigonometry."""
    return _in_latitude_band(col("latitude"), region) & (
        region_distance_m(region) <= region.radius_m
    )


def _in_latitude_band(latitude: Column, region: Region) -> Column:
    half_extent = latitude_half_extent(region.radius_m)
    return latitude.between(
        region.latitude - half_extent, region.latitude + half_extent
    )


def clean_reports(raw_reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return typed reports of moving vessels in the study's period and region, retaining duplicates.

    Stateless and shuffle-free, so `raw_reports` may be a streaming DataFrame.
    """
    # Most reports come from moored or distant vessels; prefilter with two cheap casts before strict parsing.
    speeds = settings.speeds
    prefiltered_reports = raw_reports.filter(
        col("sog").try_cast("double").between(speeds.min_knots, speeds.max_knots)
    ).filter(_in_latitude_band(col("latitude").try_cast("double"), settings.region))
    return (
        type_reports(prefiltered_reports)
        .filter(
            in_period(settings.period) & is_moving(speeds) & in_region(settings.region)
        )
        .select(
            "ts",
            time_slot("ts", TIME_BUCKET_SECONDS).alias("time_bucket"),
            "mmsi",
            "vessel_name",
            "latitude",
            "longitude",
            "sog",
            (region_distance_m(settings.region) / 1000).alias(
                "distance_from_center_km"
            ),
        )
    )


def add_verdict(raw_reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `verdict` to the unchanged raw rows: the first reason `clean_reports` would reject each, or 'kept'."""
    rejection_rules = [
        (col("ts").isNull(), "bad_time"),
        (~in_period(settings.period), "outside_period"),
        (col("mmsi").isNull(), "no_mmsi"),
        (is_false_or_null(has_position()), "bad_position"),
        (col("sog").isNull(), "no_speed"),
        (col("sog") < settings.speeds.min_knots, "too_slow"),
        (col("sog") > settings.speeds.max_knots, "too_fast"),
        (~in_region(settings.region), "outside_region"),
    ]
    original_cols = {f"original_{name}": name for name in raw_reports.columns}
    typed_reports = type_reports(raw_reports.withColumns(original_cols), *original_cols)
    return typed_reports.select(
        *original_cols, first_match(rejection_rules, KEPT).alias("verdict")
    ).withColumnsRenamed(original_cols)
