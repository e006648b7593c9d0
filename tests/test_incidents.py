from xml.etree import ElementTree

import pytest

from searoom.incidents import plots, queries, trajectories
from tests.builders import (
    CENTRE,
    collision,
    make_incident,
    place,
    collect_records,
    report,
    table,
)
from tests.comparing import run_reference_query

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


def test_marker_indices_count_duplicates_across_track_lengths(spark):
    arrow_indices = {
        1: [],
        2: [0],
        4: [0, 1, 2],
        5: [0, 1, 2, 3],
        12: [0, 2, 4, 6, 8, 10],
        19: [0, 3, 6, 9, 12, 15],
    }
    label_indices = {5: [0, 1, 3, 4], 12: [0, 4, 8, 11], 19: [0, 6, 12, 18]}
    # Four reports per second, at two positions, each sent twice.
    reports_df = table(
        spark,
        [
            report(str(n), i // 4, north_m=i // 2)
            for n in arrow_indices
            for i in range(n)
        ],
    )
    incidents_df = table(
        spark, [make_incident(n, 0, str(n), str(n)) for n in arrow_indices], "incidents"
    )

    assert collect_records(
        trajectories.get_direction_arrows(incidents_df, reports_df),
        "incident_id",
        "idx",
        "from_latitude",
        "to_latitude",
    ) == [
        (n, i, place(i // 2)[0], place((i + 1) // 2)[0])
        for n in arrow_indices
        for i in arrow_indices[n]
    ]
    assert collect_records(
        trajectories.labels(incidents_df, reports_df),
        "incident_id",
        "idx",
        "time_label",
    ) == [(n, i, f"12:00:0{i // 4}") for n in label_indices for i in label_indices[n]]


def test_map_bounds_use_minimum_margin_for_single_position(spark):
    incidents_df = table(
        spark,
        [make_incident(1, 0, None, "1"), make_incident(2, None, "1", "2")],
        "incidents",
    )
    (bounds,) = collect_records(
        trajectories.compute_map_bounds(
            incidents_df, table(spark, [report("1", 600), report("1", 601, 5000)])
        )
    )
    assert list(bounds.values()) == pytest.approx(
        [1, *(value + margin for value in CENTRE for margin in (-0.01, 0.01))]
    )


def test_plot_shows_both_tracks_to_scale_and_escapes_names(spark):
    # Synthetic vessel name that attempts markup injection.
    incidents_df = table(
        spark,
        [make_incident(1, 0, "007", "42", vessel_name_1="<script>&%s")],
        "incidents",
    )
    (plot,) = plots.plot_incidents(incidents_df, table(spark, collision())).collect()
    svg_root = ElementTree.fromstring(plot.svg)

    assert {
        "<script>&%s (007)",
        "MMSI 42 (42)",
        "Tracks around 2021-12-13 12:00:00 UTC",
        "11:50:00",
        "Event",
    } <= {element.text for element in svg_root.iter(f"{SVG_NAMESPACE}text")}
    northbound, eastbound = (
        [tuple(map(float, point.split(","))) for point in line.get("points").split()]
        for line in svg_root.iter(f"{SVG_NAMESPACE}polyline")
    )
    assert (len(northbound), len(eastbound)) == (31, 61)
    assert all(90 <= x <= 930 and 100 <= y <= 660 for x, y in northbound + eastbound)
    assert eastbound[-1][0] - eastbound[0][0] == pytest.approx(
        2 * (northbound[0][1] - northbound[-1][1]), abs=1
    )


def test_plot_includes_all_positions_and_markers_match_trajectory_tables(spark):
    rows = [report("1", 60 * (n // 3), 100 * n, 30 * n * n) for n in range(12)]
    reports_df = table(spark, rows + rows[:2] * 5)
    incidents_df = table(spark, [make_incident(1, 0, "1", None)], "incidents")
    svg_root = ElementTree.fromstring(
        plots.plot_incidents(incidents_df, reports_df).first().svg
    )
    pixels = svg_root.find(f".//{SVG_NAMESPACE}polyline").get("points").split()
    latitude_by_transform = dict(
        zip(
            (f"translate({pixel})" for pixel in pixels),
            (row["latitude"] for row in rows),
            strict=True,
        )
    )
    marker_latitudes = [
        latitude_by_transform[marker.get("transform")]
        for marker in svg_root.findall(
            f"{SVG_NAMESPACE}g[@class='vessel1']/{SVG_NAMESPACE}g"
        )
    ]

    arrow_latitudes = [
        latitude
        for _, latitude in collect_records(
            trajectories.get_direction_arrows(incidents_df, reports_df),
            "idx",
            "to_latitude",
        )
    ]
    label_latitudes = [
        latitude
        for _, latitude in collect_records(
            trajectories.labels(incidents_df, reports_df), "idx", "latitude"
        )
    ]
    (endpoint_latitudes,) = collect_records(
        trajectories.get_track_endpoints(incidents_df, reports_df),
        "start_latitude",
        "end_latitude",
    )
    assert marker_latitudes == [*arrow_latitudes, *label_latitudes, *endpoint_latitudes]


def test_every_incident_with_a_track_has_well_formed_svg(spark, data_dir):
    svg_by_incident = dict(queries.incident_plots(spark, data_dir).collect())
    track_counts = (
        run_reference_query(data_dir, "track_endpoints")
        .to_pandas()
        .incident_id.value_counts()
        .to_dict()
    )
    polyline_counts = {
        incident_id: len(
            ElementTree.fromstring(svg).findall(f".//{SVG_NAMESPACE}polyline")
        )
        for incident_id, svg in svg_by_incident.items()
    }
    assert polyline_counts == track_counts
