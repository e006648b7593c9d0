"""Tests for the five-stage search pipeline, from CSV input to the published report."""

import csv
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from searoom import cli
from searoom.errors import EmptyResultError, MissingInputError, NotRankedError
from searoom.plans import queries, search
from searoom.plans.store import Outputs
from searoom.settings import Settings, Validation
from searoom.sources.archive import add_to_archive
from tests.builders import (
    SECONDS_PER_DAY,
    to_raw_csv_row,
    at,
    collision,
    place,
    collect_records,
    table,
    make_straight_track,
)
from tests.comparing import assert_same_rows, run_reference_query


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_search_finds_collision_and_rerun_overwrites_results(spark, tmp_path):
    collision_reports = [
        row | {"vessel_name": {"007": ' ASK, "THE" ELM ', "42": None}[row["mmsi"]]}
        for row in collision()
    ]
    pilotage_reports = [
        row
        for mmsi, name in (("5", "PILOT ONE"), ("6", "FREIGHTER"))
        for row in make_straight_track(
            mmsi, range(0, 900, 20), 45, through=(0, 9000, int(mmsi)), vessel_name=name
        )
    ]
    add_to_archive(
        table(
            spark,
            [to_raw_csv_row(row) for row in collision_reports + pilotage_reports],
            "ais_reports",
        ),
        f"{tmp_path}/csv",
    )
    cli.main(["search", f"{tmp_path}/out", "--csv", f"{tmp_path}/csv"])
    outputs = Outputs.inside(f"{tmp_path}/out")

    (report,) = read_csv(outputs.report)
    assert len(report) == 18
    assert [
        report[name]
        for name in (
            "collision_time",
            "mmsi_1",
            "vessel_name_1",
            "distance_between_vessels_m",
        )
    ] == [
        "2021-12-13 12:00:00",
        "007",
        'ASK, "THE" ELM',
        "4.0",
    ]
    track = [
        (row["mmsi"], row["ts"], row["display_name"])
        for row in read_csv(outputs.trajectory)
    ]
    assert track == sorted(track) and len(track) == 31 + 61
    assert (track[0], track[-1][2]) == (
        ("007", "2021-12-13T11:50:00.000Z", 'ASK, "THE" ELM'),
        "MMSI 42",
    )
    assert {"one_vessel_disappears_after", "rescue_penalty", "vessel_2_points"} < set(
        spark.read.parquet(outputs.shortlist).columns
    )
    assert (
        list(read_csv(outputs.best)[0]) == spark.read.parquet(outputs.shortlist).columns
    )
    assert len(ElementTree.parse(outputs.plot).findall(".//{*}polyline")) == 2
    assert {str(path) for path in (tmp_path / "out").iterdir()} == set(
        vars(outputs).values()
    )

    n_pairs = spark.read.parquet(outputs.pairs).count()
    reject_all_settings = Settings(validation=Validation(min_points=10**6))
    assert search.find_collision(
        spark, f"{tmp_path}/csv", outputs, reject_all_settings
    ).isEmpty()
    assert spark.read.parquet(outputs.pairs).count() == n_pairs
    assert spark.read.parquet(outputs.shortlist).isEmpty()
    assert (
        read_csv(outputs.best)
        == read_csv(outputs.trajectory)
        == read_csv(outputs.report)
        == []
    )
    assert ElementTree.parse(outputs.plot).findall(".//{*}polyline") == []
    for stage in (search.extract_trajectory, search.export_report):
        with pytest.raises(EmptyResultError, match="no valid candidate"):
            stage(spark, outputs, strict=True)


@pytest.fixture
def outputs_for(spark, tmp_path):
    """Write reports as the positions table of a search and return its output paths."""

    def write_positions(rows):
        table(spark, rows).write.parquet(f"{tmp_path}/ais_positions.parquet")
        return replace(
            Outputs.inside(f"{tmp_path}/out"),
            positions=f"{tmp_path}/ais_positions.parquet",
        )

    return write_positions


def test_initial_ranking_writes_nothing_without_valid_candidates(
    spark, outputs_for, tmp_path
):
    outputs = outputs_for(collision())
    assert (
        search.detect_and_rank(
            spark, outputs, Settings(validation=Validation(min_points=10**6))
        )
        == 0
    )
    assert [str(path) for path in (tmp_path / "out").iterdir()] == [outputs.pairs]
    assert (
        search.extract_trajectory(spark, outputs).isEmpty()
        and search.export_report(spark, outputs).isEmpty()
    )
    search.rank(spark, outputs)
    assert collect_records(search.export_report(spark, outputs), "mmsi_1") == [("007",)]


def test_redetection_invalidates_ranking_even_if_pairs_are_unchanged(
    spark, outputs_for
):
    outputs = outputs_for(collision())
    search.detect_and_rank(spark, outputs)
    search.detect(spark, outputs)
    assert search.read_shortlist(spark, outputs).isEmpty()
    for stage in (search.extract_trajectory, search.export_report, search.plot):
        with pytest.raises(NotRankedError, match="rank the pairs first"):
            stage(spark, outputs)


def test_empty_mmsi_is_published_and_missing_collision_time_raises(spark, outputs_for):
    outputs = outputs_for(collision(ids=("", "42")))
    search.detect_and_rank(spark, outputs)
    assert collect_records(
        search.export_report(spark, outputs), "mmsi_1", "mmsi_2"
    ) == [("", "42")]
    assert (
        collect_records(search.extract_trajectory(spark, outputs), "mmsi")
        == [("",)] * 31 + [("42",)] * 61
    )

    (best,) = read_csv(outputs.best)
    Path(outputs.best).write_text(
        "\n".join([",".join(best), ",".join((best | {"collision_ts": ""}).values())])
    )
    for stage in (search.extract_trajectory, search.plot):
        with pytest.raises(EmptyResultError, match="no collision time"):
            stage(spark, outputs)


def test_corrected_positions_are_published_only_after_reranking(
    spark, outputs_for, tmp_path
):
    rows = collision() + collision(SECONDS_PER_DAY, ids=("8", "9"))
    outputs_for(rows)
    delete_fields = {"change_kind": "delete", "delivered_at": at(9 * SECONDS_PER_DAY)}
    changes = [
        row | delete_fields | {"change_id": i}
        for i, row in enumerate(rows)
        if row["mmsi"] == "007"
    ]
    table(spark, changes, "position_changes").write.parquet(
        f"{tmp_path}/position_changes.parquet"
    )
    runs = queries.redetect_and_republish(spark, str(tmp_path))
    assert collect_records(runs, *runs.columns[:7]) == [
        (1, 2, 2, True, "007", "42", "2021-12-13 12:00:00"),
        (2, 1, 0, False, None, None, None),
        (3, 1, 1, True, "8", "9", "2021-12-14 12:00:00"),
    ]


def test_plot_markers_include_duplicate_reports(spark, tmp_path):
    rows = [
        to_raw_csv_row(row)
        for row in collision() + [row for row in collision() if row["mmsi"] == "007"]
    ]
    table(spark, rows, "ais_reports").write.parquet(f"{tmp_path}/ais_reports.parquet")
    markers = queries.plot_best_collision(spark, str(tmp_path)).filter("mmsi = '007'")
    assert collect_records(markers, "mark", "idx", "time_label") == [
        *(("arrow", idx, None) for idx in range(0, 61, 10)),
        ("collision", 0, "12:00:00"),
        ("end", 61, "12:00:00"),
        *(("point", idx, None) for idx in range(62)),
        ("start", 0, "11:50:00"),
        *[
            ("time", 0, "11:50:00"),
            ("time", 20, "11:53:20"),
            ("time", 41, "11:56:40"),
            ("time", 61, "12:00:00"),
        ],
    ]
    assert collect_records(markers.filter("idx = 60"), "mark", "to_latitude") == [
        ("arrow", place()[0]),
        ("point", None),
    ]


@pytest.mark.parametrize(
    "stage",
    [
        search.detect,
        search.rank,
        search.extract_trajectory,
        search.export_report,
        search.plot,
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, stage):
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        stage(spark, Outputs.inside(str(tmp_path)))


def test_end_to_end_search_matches_reference_sql_stages(spark, data_dir, tmp_path):
    cleaned = run_reference_query(data_dir, "preprocess_reports")
    pq.write_table(
        cleaned.append_column("received_at", cleaned["ts"]),
        tmp_path / "ais_positions.parquet",
    )
    expected = run_reference_query(str(tmp_path), "export_best_report").append_column(
        "n_positions", [[len(cleaned)]]
    )
    row_count_queries = {
        "n_pairs": "detect_close_pairs",
        "n_valid_candidates": "encounter_scores",
        "n_trajectory_rows": "extract_best_trajectory",
    }
    for column, name in row_count_queries.items():
        expected = expected.append_column(
            column, [[len(run_reference_query(str(tmp_path), name))]]
        )
    assert_same_rows(queries.find_collision_end_to_end(spark, data_dir), expected)


def test_top_ranked_shortlist_trajectory_matches_best_trajectory(spark, data_dir):
    actual = collect_records(
        queries.shortlist_trajectories(spark, data_dir),
        "score_rank",
        "mmsi",
        "latitude",
    )
    expected = run_reference_query(data_dir, "extract_best_trajectory").to_pylist()
    assert {row[0] for row in actual} == set(range(1, 101))
    assert [row[1:] for row in actual if row[0] == 1] == sorted(
        (row["mmsi"], row["latitude"]) for row in expected
    )
