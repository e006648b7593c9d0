"""Tests that stored tables are written with a single shuffle and match the unoptimized results."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from searoom.encounters import pairs
from searoom.operators import proximity, skew
from searoom.plans import corrections, store
from searoom.settings import DEFAULTS
from searoom.tracks import cleaning
from tests.builders import (
    SECONDS_PER_DAY,
    SECONDS_TO_MIDNIGHT,
    at,
    collect_records,
    report,
    table,
)


@pytest.fixture
def reports(spark):
    """Return random reports for six nearby vessels around midnight, with duplicates, position jumps and long gaps."""
    rng = random.Random(1)
    boundaries = [
        SECONDS_TO_MIDNIGHT + offset
        for offset in (-3600, -900, -180, 0, 180, 3600, 4 * 3600)
    ]
    rows = [
        report(
            mmsi,
            boundary + rng.randint(-45, 45),
            rng.choice([0, 20, 60, 90, 90_000]),
            rng.uniform(0, 30),
        )
        for mmsi in "123456"
        for boundary in boundaries
        for _ in range(rng.choice([0, 2, 12]))
    ]
    return table(spark, rows + [row | {"vessel_name": None} for row in rows[::5]])


@pytest.mark.parametrize(
    ("block_size", "is_hot", "max_seconds"),
    [(1000, False, 30), (1, True, 30), (1, False, 7)],
)
def test_detect_by_day_keeps_pairs_at_block_boundaries(
    reports, monkeypatch, block_size, is_hot, max_seconds
):
    settings = replace(DEFAULTS, pairs=replace(DEFAULTS.pairs, max_seconds=max_seconds))
    expected = collect_records(pairs.detect(reports, settings), *pairs.PAIR_COLUMNS)
    monkeypatch.setattr(pairs, "REPORTS_PER_BLOCK", block_size)
    if is_hot:
        monkeypatch.setattr(cleaning, "FLOOD_REPORTS", 20)
        monkeypatch.setattr(proximity, "ROWS_PER_SHARD", 12)
    else:
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    assert len(expected) > 20
    assert (
        collect_records(
            pairs.detect(reports, settings, by_day=True), *pairs.PAIR_COLUMNS
        )
        == expected
    )


def correct(spark, folder):
    """Load two days of reports for three adjacent vessels, apply an upsert and a delete, and return the stored pairs."""
    positions_table = store.corrected_table(spark, f"{folder}/positions")
    pairs_table = store.pair_table(spark, f"{folder}/pairs")
    rows = [
        report(mmsi, day * SECONDS_PER_DAY, int(mmsi))
        for day in range(2)
        for mmsi in "1123"
    ]
    changes = [
        rows[0]
        | {
            "change_id": 1,
            "delivered_at": at(5 * SECONDS_PER_DAY),
            "change_kind": "upsert",
            "vessel_name": "NEW",
        },
        rows[-1]
        | {
            "change_id": 2,
            "delivered_at": at(5 * SECONDS_PER_DAY),
            "change_kind": "delete",
        },
    ]
    pairs_table.create()
    corrections.initialize_table(table(spark, rows), positions_table)
    changed_days = corrections.merge_changes(
        table(spark, changes, "position_changes"), positions_table, f"{folder}/rejected"
    )
    corrections.refresh_pairs(positions_table, pairs_table, changed_days)
    return collect_records(pairs_table.read(), "event_date", "vessel_name_1", "mmsi_2")


CORRECTED_ROWS = [
    (at(0).date(), "BOAT 2", "3"),
    (at(0).date(), "NEW", "2"),
    (at(0).date(), "NEW", "3"),
    (at(SECONDS_PER_DAY).date(), "BOAT 1", "2"),
]


def test_corrections_add_no_extra_shuffle_on_write(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if not path.endswith("rejected"):
            writer._df.explain()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert correct(spark, tmp_path) == CORRECTED_ROWS
    plans = capsys.readouterr().out
    assert (
        "REBALANCE" not in plans
        and "SortMergeJoin" not in plans
        and "partitioning(cell" not in plans
    )
    assert plans.count("REPARTITION_BY_") == 3


def test_corrections_give_same_result_for_skewed_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_REPORTS", 0.5)
    assert correct(spark, tmp_path) == CORRECTED_ROWS
