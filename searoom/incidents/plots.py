"""Render an SVG plot per incident, using Spark expressions to process all incidents at once.

A plot shows every distinct position of the incident's two tracks. Its bounds, endpoints, arrows and labels
follow the rules of the `trajectories` module, counting duplicates, so they match that module's output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    atan2,
    col,
    collect_list,
    concat_ws,
    cos,
    count,
    degrees,
    element_at,
    format_string,
    isnotnull,
    least,
    radians,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from searoom.functions.clock import format_utc_timestamp, format_utc_time
from searoom.functions.text import display_name
from searoom.functions.validity import has_position
from searoom.incidents.trajectories import (
    DEFAULT_EVENT_SPAN,
    TRACK_KEY,
    arrow_indexes,
    label_indexes,
    get_track_keys,
    padded_axis_bounds,
)
from searoom.operators.intervals import TimeInterval
from searoom.tracks.cleaning import FIX, POSITION_KEY

EMPTY_SVG = '<svg xmlns="http://www.w3.org/2000/svg"/>\n'

# Plot area within the 960 by 720 pixel canvas.
_LEFT, _TOP, _WIDTH, _HEIGHT = 90, 100, 840, 560
_GRID_FRACTIONS = (0.1, 0.3, 0.5, 0.7, 0.9)
_SQUARE_PATH = "M-5,-5 L5,-5 L5,5 L-5,5 Z"
_TRIANGLE_PATH = "M0,-7 L7,5 L-7,5 Z"
_SVG_TEMPLATE = """<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 960 720" font-family="sans-serif" font-size="12">
<style>
.page {fill: #fcfcfb} .grid {stroke: #e1e0d9} text {fill: #52514e} .strong {fill: #0b0b0b; font-weight: bold}
.vessel1 {color: #2a78d6} .vessel2 {color: #eb6834} .scene {color: #0b0b0b}
.line {fill: none; stroke: currentColor; stroke-width: 2; stroke-linejoin: round}
.mark {fill: currentColor; stroke: #fcfcfb; stroke-width: 4; paint-order: stroke}
.dots {marker: url(#dot)}
@media (prefers-color-scheme: dark) {
.page {fill: #1a1a19} .grid {stroke: #2c2c2a} text {fill: #c3c2b7} .strong {fill: #ffffff}
.vessel1 {color: #3987e5} .vessel2 {color: #d95926} .scene {color: #ffffff} .mark {stroke: #1a1a19}
}
</style>
<marker id="dot" overflow="visible"><circle r="0.8" fill="#898781"/></marker>
<rect class="page" width="960" height="720"/>
<text class="strong" x="90" y="34" font-size="16">Tracks around %s UTC</text>
<text x="510" y="706" text-anchor="middle">Longitude</text>
<text transform="translate(22 380) rotate(-90)" text-anchor="middle">Latitude</text>
%s
</svg>
"""


def plot_incidents(
    incidents: DataFrame, reports: DataFrame, span: TimeInterval = DEFAULT_EVENT_SPAN
) -> DataFrame:
    """Return `incident_id` and an `svg` of the tracks, markers and location for each incident that has a track."""
    track_keys = get_track_keys(incidents)
    position_counts = (
        span.prune(track_keys, reports)
        .groupBy(POSITION_KEY)
        .agg(count("*").alias("copies"))
    )
    plot_data = (
        span.join(track_keys, position_counts)
        .withColumn(
            "reports_through",
            F.sum("copies").over(Window.partitionBy(TRACK_KEY).orderBy(FIX)),
        )
        .groupBy(TRACK_KEY)
        .agg(sort_array(collect_list(struct(*FIX, "reports_through"))).alias("fixes"))
        .groupBy("incident_id")
        .agg(
            sort_array(collect_list(struct("mmsi", "fixes"))).alias("tracks"),
            *padded_axis_bounds(
                "lat",
                F.min(array_min("fixes.latitude")),
                F.max(array_max("fixes.latitude")),
            ),
            *padded_axis_bounds(
                "lon",
                F.min(array_min("fixes.longitude")),
                F.max(array_max("fixes.longitude")),
            ),
        )
    )
    body = concat_ws(
        "\n",
        *_grid(),
        transform("tracks", _render_track),
        _render_incident_marker(),
        _render_legend_entry(1),
        _render_legend_entry(2),
    )
    svg = format_string(_SVG_TEMPLATE, format_utc_timestamp("event_ts"), body)
    return (
        plot_data.withColumns(_compute_viewport())
        .join(incidents, "incident_id")
        .select("incident_id", svg.alias("svg"))
    )


def _compute_viewport() -> dict[str, Column]:
    """Compute the viewport centre and pixels per degree, keeping the same distance scale on both axes."""
    mid_lat, mid_lon = (
        (col(f"min_{axis}") + col(f"max_{axis}")) / 2 for axis in ("lat", "lon")
    )
    height, width = (col(f"max_{axis}") - col(f"min_{axis}") for axis in ("lat", "lon"))
    cos_lat = cos(radians(mid_lat))
    y_scale = least(_HEIGHT / height, _WIDTH / (width * cos_lat))
    return {
        "mid_lat": mid_lat,
        "mid_lon": mid_lon,
        "y_scale": y_scale,
        "x_scale": y_scale * cos_lat,
    }


def _format_pixel_coordinates(position: Column) -> Column:
    x = _LEFT + _WIDTH / 2 + (position.longitude - col("mid_lon")) * col("x_scale")
    y = _TOP + _HEIGHT / 2 - (position.latitude - col("mid_lat")) * col("y_scale")
    return format_string("%.1f,%.1f", x, y)


def _at(position: Column, template: str, *values: Column) -> Column:
    """Render `template` in an SVG group translated to `position`."""
    return format_string(
        f'<g transform="translate(%s)">{template}</g>',
        _format_pixel_coordinates(position),
        *values,
    )


def _render_track(track: Column) -> Column:
    """Render one vessel's polyline with its direction arrows, time labels and endpoints."""
    fixes = track.fixes
    last_fix = element_at(track.fixes, -1)

    def get_fix_at(index: Column) -> Column:
        return F.filter(fixes, lambda fix: fix.reports_through > index)[0]

    elements = concat_ws(
        "\n",
        format_string(
            '<polyline class="line dots" points="%s"/>',
            array_join(transform(fixes, _format_pixel_coordinates), " "),
        ),
        transform(
            arrow_indexes(last_fix.reports_through),
            lambda index: _render_arrow(get_fix_at(index), get_fix_at(index + 1)),
        ),
        transform(
            label_indexes(last_fix.reports_through),
            lambda index: _render_time_label(get_fix_at(index)),
        ),
        _render_endpoint(fixes[0], "Start", _SQUARE_PATH, track.mmsi),
        _render_endpoint(last_fix, "End", _TRIANGLE_PATH, track.mmsi),
    )
    side = when(track.mmsi == col("mmsi_1"), 1).otherwise(2)
    return format_string('<g class="vessel%d">%s</g>', side, elements)


def _render_arrow(start: Column, end: Column) -> Column:
    east_px = (end.longitude - start.longitude) * col("x_scale")
    north_px = (end.latitude - start.latitude) * col("y_scale")
    template = '<path class="line" d="M-4,7 L0,0 L4,7" transform="rotate(%.0f)"/>'
    return _at(end, template, degrees(atan2(east_px, north_px)))


def _render_time_label(fix: Column) -> Column:
    template = '<title>%.6f, %.6f</title><circle class="mark" r="4"/><text x="10" y="-8">%s</text>'
    return _at(fix, template, fix.latitude, fix.longitude, format_utc_time(fix.ts))


def _render_endpoint(fix: Column, label: str, marker_path: str, mmsi: Column) -> Column:
    template = f'<title>%s</title><path class="mark" d="{marker_path}"/><text x="10" y="16">{label} %s</text>'
    return _at(fix, template, format_utc_time(fix.ts), _escape_xml(mmsi))


def _render_incident_marker() -> Column:
    marker = '<path class="scene line" d="M-7,-7 L7,7 M-7,7 L7,-7"/><text class="strong" x="12" y="4">Event</text>'
    time_label = '<text x="12" y="30">%s</text>'
    return when(
        has_position(),
        _at(
            struct("latitude", "longitude"),
            marker + time_label,
            format_utc_time("event_ts"),
        ),
    )


def _grid() -> list[Column]:
    """Render longitude and latitude gridlines, labelled in degrees."""
    gridlines = []
    for fraction in _GRID_FRACTIONS:
        x = round(_LEFT + fraction * _WIDTH)
        y = round(_TOP + fraction * _HEIGHT)
        meridian = f'<path class="grid" d="M{x},{_TOP} L{x},{_TOP + _HEIGHT}"/>'
        parallel = f'<path class="grid" d="M{_LEFT},{y} L{_LEFT + _WIDTH},{y}"/>'
        x_label = (
            f'<text x="{x}" y="{_TOP + _HEIGHT + 18}" text-anchor="middle">%.3f</text>'
        )
        y_label = f'<text x="{_LEFT - 8}" y="{y + 4}" text-anchor="end">%.3f</text>'
        longitude = col("mid_lon") + (fraction - 0.5) * _WIDTH / col("x_scale")
        latitude = col("mid_lat") - (fraction - 0.5) * _HEIGHT / col("y_scale")
        gridlines.append(
            format_string(meridian + parallel + x_label + y_label, longitude, latitude)
        )
    return gridlines


def _render_legend_entry(side: int) -> Column:
    y, mmsi_col = 40 + 20 * side, f"mmsi_{side}"
    swatch = (
        f'<path class="vessel{side} line" d="M{_LEFT},{y - 4} L{_LEFT + 20},{y - 4}"/>'
    )
    label = f'<text x="{_LEFT + 28}" y="{y}">%s (%s)</text>'
    name = _escape_xml(display_name(f"vessel_name_{side}", mmsi_col))
    return when(
        isnotnull(mmsi_col), format_string(swatch + label, name, _escape_xml(mmsi_col))
    )


def _escape_xml(text: Column | str) -> Column:
    """Escape text to prevent markup injection, since names and IDs received over AIS are untrusted."""
    for pattern, replacement in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        (r"\p{Cntrl}", " "),
    ):
        text = regexp_replace(text, pattern, replacement)
    return text
