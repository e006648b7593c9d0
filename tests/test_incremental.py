"""Tests that incremental jobs are idempotent and leave unaffected data unchanged."""

from datetime import date

import pytest

from searoom.encounters import pairs
from searoom.errors import OutOfOrderError
from searoom.plans import corrections, store
from searoom.plans.daily import DailyDetection
from searoom.settings import Period, Settings
from searoom.sources.tables import Table
from searoom.vessels import register
from tests.builders import SECONDS_PER_DAY, at, collect_records, report, table
from tests.comparing import data_files

DAYS = [date(2021, 12, day) for day in (13, 14, 15, 16)]


@pytest.fixture
def reports(spark):
    """Return reports with one close pair on each of the first three days."""
    return table(
        spark,
        [
            report(mmsi, day * SECONDS_PER_DAY, int(mmsi))
            for day in range(3)
            for mmsi in "12"
        ],
    )


def test_detection_resumes_without_rewriting_completed_partitions(
    spark, reports, tmp_path
):
    pair_table = store.pair_table(spark, str(tmp_path))
    settings = Settings(period=Period(DAYS[0], DAYS[-1]))
    stale_df = reports.unionByName(
        table(
            spark,
            [
                report("3", SECONDS_PER_DAY),
                report("3", 3 * SECONDS_PER_DAY),
                report("4", 3 * SECONDS_PER_DAY),
            ],
        )
    )
    interrupted_job = DailyDetection(stale_df, pair_table, settings)
    interrupted_job.run(DAYS[:1])
    first_day_files = data_files(pair_table.path)
    interrupted_job.store([DAYS[1], DAYS[3]])

    resumed_job = DailyDetection(reports, pair_table, settings)
    assert resumed_job.run(days_per_step=2) == DAYS[1:]
    assert collect_records(resumed_job.summary(), "event_date", "n_pairs") == list(
        zip(DAYS, [1, 1, 1, 0], strict=True)
    )
    final_files = data_files(pair_table.path)
    assert first_day_files < final_files
    assert resumed_job.run() == [] and data_files(pair_table.path) == final_files


def make_change_record(change_id, delivery_day, kind, row):
    return row | {
        "change_id": change_id,
        "delivered_at": at(delivery_day * SECONDS_PER_DAY),
        "change_kind": kind,
    }


def test_corrections_rewrite_only_affected_partitions_and_are_idempotent(
    spark, reports, tmp_path
):
    position_table = store.corrected_table(spark, f"{tmp_path}/positions")
    pair_table = store.pair_table(spark, f"{tmp_path}/pairs")
    corrections.initialize_table(reports, position_table)
    pair_table.overwrite(pairs.detect(reports))
    unaffected_partitions = [
        f"{table_path}/event_date={DAYS[2]}"
        for table_path in (position_table.path, pair_table.path)
    ]
    unaffected_files = list(map(data_files, unaffected_partitions))
    first_batch = [
        make_change_record(9, 5, "delete", report("1", 0)),
        make_change_record(8, 5, "hold", report("1", 2 * SECONDS_PER_DAY)),
    ]
    second_batch = [
        make_change_record(
            1, 6, "upsert", report("1", SECONDS_PER_DAY, 1, vessel_name=None)
        ),
        make_change_record(2, 6, "upsert", report("2", 0, 2, sog=0.1)),
    ]

    for batch in (first_batch, second_batch, second_batch):
        affected_days = corrections.merge_changes(
            table(spark, batch, "position_changes"),
            position_table,
            f"{tmp_path}/rejected",
        )
    assert collect_records(
        position_table.read(DAYS[:2]), "ts", "mmsi", "vessel_name", "last_change_id"
    ) == [
        (at(0), "1", "BOAT 1", None),
        (at(SECONDS_PER_DAY), "1", None, 1),
        (at(SECONDS_PER_DAY), "2", "BOAT 2", None),
    ]
    assert collect_records(
        spark.read.parquet(f"{tmp_path}/rejected"), "change_id", "reason"
    ) == [(8, "unknown_kind")]
    with pytest.raises(OutOfOrderError, match="2021-12-18 12:00:00 is older"):
        corrections.merge_changes(
            table(spark, first_batch[:1], "position_changes"),
            position_table,
            f"{tmp_path}/rejected",
        )

    diff_df = corrections.refresh_pairs(position_table, pair_table, affected_days)
    assert collect_records(diff_df, "event_date", "change_kind") == [
        (DAYS[0], "removed"),
        (DAYS[1], "changed"),
    ]
    assert collect_records(pair_table.read(), *pairs.PAIR_COLUMNS) == collect_records(
        pairs.detect(position_table.read()), *pairs.PAIR_COLUMNS
    )
    assert list(map(data_files, unaffected_partitions)) == unaffected_files
    refreshed_files = data_files(pair_table.path)
    assert (
        corrections.refresh_pairs(position_table, pair_table, affected_days).isEmpty()
        and data_files(pair_table.path) == refreshed_files
    )


@pytest.fixture
def merging(spark, reports, tmp_path):
    """Return a function that merges the given change batches and returns the MMSIs of added reports.

    Batch 1 inserts a report, batch 2 deletes it and batch 3 inserts another.
    """
    position_table = store.corrected_table(spark, f"{tmp_path}/positions")
    corrections.initialize_table(reports, position_table)
    batches = {1: ("upsert", "8"), 2: ("delete", "8"), 3: ("upsert", "9")}

    def merge_batches(*batch_ids):
        rows = [
            make_change_record(n, 4 + n, batches[n][0], report(batches[n][1], 0))
            for n in batch_ids
        ]
        corrections.merge_changes(
            table(spark, rows, "position_changes"),
            position_table,
            f"{tmp_path}/rejected",
        )
        return [
            mmsi
            for (mmsi,) in collect_records(
                position_table.read().dropna(subset="last_change_id"), "mmsi"
            )
        ]

    return merge_batches


def test_replaying_old_batch_with_new_batch_does_not_restore_deleted_report(merging):
    assert [merging(1), merging(2), merging(1, 3), merging(1)] == [
        ["8"],
        [],
        ["9"],
        ["9"],
    ]


def test_out_of_order_batch_is_rejected_even_with_new_batch(merging):
    merging(2)
    with pytest.raises(OutOfOrderError):
        merging(1, 3)
    assert merging() == []


@pytest.mark.parametrize("stopped_in", ["update", "replace"])
def test_interrupted_merge_can_be_retried_one_batch_at_a_time(
    merging, monkeypatch, stopped_in
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, stopped_in, raise_interrupted)
        merging(1, 2)
    merging(1)
    assert [merging(2), merging(3)] == [[], ["9"]]


def test_register_appends_small_batches_until_compaction_threshold(spark, tmp_path):
    def upsert(n_vessels, length_m):
        messages = [
            {"mmsi": str(n), "reported_at": at(length_m), "length_m": length_m}
            for n in range(n_vessels)
        ]
        register.upsert_messages(
            table(spark, messages, "vessel_statics"), register_table
        )
        return data_files(str(tmp_path))

    register_table = register.register_table(spark, str(tmp_path))
    initial_files = upsert(5, 10)
    assert initial_files < upsert(3, 20)
    assert (
        collect_records(register_table.read(), "length_m") == [(10,)] * 2 + [(20,)] * 3
    )
    assert initial_files.isdisjoint(upsert(3, 30))
    assert (
        collect_records(spark.read.parquet(str(tmp_path)), "length_m")
        == [(10,)] * 2 + [(30,)] * 3
    )


def test_older_and_replayed_messages_do_not_overwrite_newer_register_values(
    spark, tmp_path
):
    newer_batch = [
        {
            "mmsi": "1",
            "reported_at": at(9),
            "vessel_name": "NEW",
            "ship_type": "Undefined",
            "length_m": 0,
        }
    ]
    older_batch = [
        {
            "mmsi": "1",
            "reported_at": at(1),
            "vessel_name": "OLD",
            "ship_type": ship_type,
        }
        for ship_type in ("Tug", "Cargo")
    ]
    register_table = register.register_table(spark, str(tmp_path))
    for batch in (newer_batch, older_batch, older_batch):
        register.upsert_messages(table(spark, batch, "vessel_statics"), register_table)
    register_df = register.read_register(register_table)
    assert collect_records(register_df, *register_df.columns) == [
        ("1", "NEW", "Cargo", None, at(1), at(9))
    ]
