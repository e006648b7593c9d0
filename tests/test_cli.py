"""End-to-end tests that run CLI commands in the order an operator would."""

import csv

import pytest

from searoom import catalog
from searoom.cli import main
from tests.builders import SECONDS_PER_DAY, at, collision, collect_records, table


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that writes rows to a Parquet input table under tmp_path and returns its path."""

    def write_table(rows, name="ais_positions"):
        table(spark, rows, name).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return f"{tmp_path}/{name}.parquet"

    return write_table


def read_reported_vessels(output_dir):
    with open(
        f"{output_dir}/collision_report.csv", newline="", encoding="utf-8"
    ) as file:
        return [(row["mmsi_1"], row["mmsi_2"]) for row in csv.DictReader(file)]


def test_deleting_track_removes_its_collision_from_report(store, tmp_path):
    rows = collision() + collision(SECONDS_PER_DAY, ids=("8", "9"))
    output_dir = f"{tmp_path}/out"
    positions_path = store(rows)
    main(
        [
            "search",
            output_dir,
            "--positions",
            positions_path,
            "--stages",
            "detect",
            "rank",
            "report",
        ]
    )
    assert read_reported_vessels(output_dir) == [("007", "42")]

    delete_fields = {"change_kind": "delete", "delivered_at": at(9 * SECONDS_PER_DAY)}
    changes = [
        row | delete_fields | {"change_id": n}
        for n, row in enumerate(rows)
        if row["mmsi"] == "007"
    ]
    main(
        [
            "correct",
            output_dir,
            store(changes, "position_changes"),
            "--start-from",
            positions_path,
        ]
    )
    main(
        [
            "search",
            output_dir,
            "--positions",
            f"{output_dir}/corrected_positions",
            "--stages",
            "rank",
            "report",
        ]
    )
    assert read_reported_vessels(output_dir) == [("8", "9")]


def test_daily_detection_respects_configured_period(spark, store, tmp_path):
    settings_path = tmp_path / "study.toml"
    settings_path.write_text("[period]\nfirst_day = 2021-12-14\nlast_day = 2021-12-15")
    main(
        [
            "daily",
            store(collision() + collision(SECONDS_PER_DAY)),
            f"{tmp_path}/pairs",
            "--settings",
            str(settings_path),
        ]
    )
    assert set(
        collect_records(spark.read.parquet(f"{tmp_path}/pairs"), "event_date")
    ) == {(at(SECONDS_PER_DAY).date(),)}


def test_close_feed_flushes_open_sessions(spark, store, tmp_path):
    feed_path = store(collision())
    output_dir = f"{tmp_path}/out"
    main(["stream", "sessions", feed_path, output_dir])
    assert spark.read.parquet(f"{output_dir}/sessions").isEmpty()
    main(["close-feed", feed_path])
    main(["stream", "sessions", feed_path, output_dir])
    assert collect_records(
        spark.read.parquet(f"{output_dir}/sessions"), "mmsi", "end_ts"
    ) == [("007", at(0)), ("42", at(900))]


def test_query_uses_settings_from_data_dir(spark, store, tmp_path):
    store(collision() + collision(100 * SECONDS_PER_DAY, ids=("8", "9")))
    (tmp_path / "settings.toml").write_text(
        "[period]\nfirst_day = 2022-03-01\nlast_day = 2022-03-31"
    )
    main(
        [
            "query",
            "encounter_episodes",
            str(tmp_path),
            "--output",
            f"{tmp_path}/episodes",
        ]
    )
    assert collect_records(
        spark.read.parquet(f"{tmp_path}/episodes"), "mmsi_1", "closest_ts"
    ) == [("8", at(100 * SECONDS_PER_DAY))]


def test_rejected_records_are_quarantined_with_source_file_and_reason(spark, tmp_path):
    # Synthetic records; the second has a deliberately corrupted speed.
    lines = [
        "# Timestamp,MMSI,Latitude,Longitude,SOG,Name",
        *(f"13/12/2021 12:00:00,1,55,14,{sog},A" for sog in "9?"),
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "day.csv").write_text("\n".join(lines))
    main(["quarantine", f"{tmp_path}/csv", f"{tmp_path}/rejected"])
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_records(rejected, "source_file", "sog", "verdict") == [
        ("day.csv", "?", "no_speed")
    ]


def test_static_messages_are_loaded_into_vessel_register(spark, store, tmp_path):
    messages_path = store(
        [{"mmsi": "1", "reported_at": at(0), "length_m": 80}], "vessel_statics"
    )
    main(["register", messages_path, f"{tmp_path}/register"])
    assert collect_records(
        spark.read.parquet(f"{tmp_path}/register"), "mmsi", "length_m"
    ) == [("1", 80)]


def test_every_query_is_listed(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.queries()
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ([], "starts from --csv or from --positions"),
        (["--csv", "a", "--positions", "b"], "either --csv or --positions"),
        (["--csv", "nowhere"], "nowhere is missing or empty"),
        (["--csv", "a", "--settings", "nowhere.toml"], "cannot use nowhere.toml"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(["search", str(tmp_path), *options])
    assert exc_info.value.code != 0 and message in capsys.readouterr().err
