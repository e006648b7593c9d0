from searoom.ingest import loading, reports
from tests.builders import (
    SECONDS_PER_DAY,
    to_raw_csv_row,
    collect_records,
    report,
    table,
)


def test_invalid_reports_are_quarantined_with_rejection_reason(spark, tmp_path):
    # Synthetic, deliberately corrupted records, keyed by expected verdict.
    valid_row = to_raw_csv_row(report("1", 0))
    cases = {
        "kept": to_raw_csv_row(report("1", 0, north_m=92_599)),
        "bad_time": valid_row | {"timestamp_raw": "2021-12-13 12:00:00", "mmsi": None},
        "outside_period": to_raw_csv_row(report("1", 19 * SECONDS_PER_DAY)),
        "no_mmsi": valid_row | {"mmsi": ""},
        "bad_position": valid_row | {"latitude": "55,2"},
        "no_speed": valid_row | {"sog": "NaN"},
        "too_slow": valid_row | {"sog": "0.4"},
        "too_fast": valid_row | {"sog": "102.3"},
        "outside_region": to_raw_csv_row(report("1", 0, north_m=92_601)),
    }
    raw_df = table(
        spark,
        [row | {"vessel_name": verdict} for verdict, row in cases.items()] * 2,
        "ais_reports",
    )
    counts_df = loading.quarantine(raw_df, str(tmp_path / "rejects"))

    assert collect_records(counts_df, "verdict", "n_rows", "n_vessels") == [
        (verdict, 2, int(verdict not in ("bad_time", "no_mmsi")))
        for verdict in sorted(cases)
    ]
    assert (
        collect_records(reports.clean_reports(raw_df), "vessel_name") == [("kept",)] * 2
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_records(rejected_df, *raw_df.columns) == collect_records(
        raw_df.filter("vessel_name != 'kept'"), *raw_df.columns
    )
    assert rejected_df.filter("verdict != vessel_name").isEmpty()


def test_relay_lines_are_parsed_strictly_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    # Synthetic, deliberately malformed CSV lines.
    prefix = "13/12/2021 12:00:00,Class A,007,55.2,14.2,Under way,9.5,0,0,"
    raw_lines = [
        prefix + '"A, ""B""",Cargo,',
        prefix + "C",
        prefix + "D,,,,",
        prefix + '"E,,',
        "",
        "# Timestamp,MMSI",
        None,
    ]
    rows = [
        {"source_file": "r.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    ]
    loading.load_relay_lines(
        table(spark, rows * 2, "ais_csv_lines"),
        str(tmp_path / "typed"),
        str(tmp_path / "bad"),
    )

    parsed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert collect_records(
        parsed_df, "line_no", "line_status", "mmsi", "vessel_name", "sog"
    ) == [
        (1, "ok", "007", 'A, "B"', 9.5),
        (2, "short", "007", "C", 9.5),
        (3, "long", "007", "D", 9.5),
        (4, "bad_quotes", None, None, None),
    ]
    assert collect_records(spark.read.parquet(str(tmp_path / "bad"))) == [rows[3]]
