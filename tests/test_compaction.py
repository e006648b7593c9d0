"""Test that compaction rewrites a table's files without changing its rows."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from searoom import cli
from searoom.plans import compaction
from searoom.plans.store import read_reports
from searoom.sources.tables import Table
from tests.builders import SECONDS_PER_DAY, collect_records, report, table
from tests.comparing import assert_same_rows, data_files


@pytest.fixture
def reports(spark):
    """Build a large day with a skewed timestamp that fills several files, a small three-file day and a one-file day."""
    busy_day_rows = [
        report(
            str(n % 7), 97 * n, delay=n % 3 * 5000, vessel_name=[None, "", " A"][n % 3]
        )
        for n in range(150)
    ]
    quiet_day_rows = [report("1", SECONDS_PER_DAY + 4000 * n) for n in range(3)]
    return table(
        spark,
        [
            *busy_day_rows,
            *[report("stuck", 500)] * 130,
            *quiet_day_rows,
            report("1", 2 * SECONDS_PER_DAY),
        ],
    )


@pytest.fixture
def stored(spark, reports, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 40)
    positions = compaction.position_table(spark, str(tmp_path))
    compaction.append_by_hour(reports, positions)
    return positions


def read_column_per_file(directory, column):
    return sorted(
        pq.read_table(path)[column].to_pylist() for path in data_files(directory)
    )


def test_compacts_partitions_into_few_time_ordered_files(reports, stored):
    assert all(
        len({(t.day, t.hour) for t in timestamps}) == 1
        for timestamps in read_column_per_file(stored.path, "received_at")
    )
    already_compact_files = data_files(f"{stored.path}/event_date=2021-12-15")
    initial_layout = compaction.compact(stored)
    assert collect_records(initial_layout, "n_files", "is_compact") == [
        (1, True),
        (3, False),
        (7, False),
    ]

    assert_same_rows(stored.read().drop("event_date"), reports)
    timestamps_per_file = read_column_per_file(
        f"{stored.path}/event_date=2021-12-13", "ts"
    )
    assert (
        len(timestamps_per_file) <= 280 / 20
        and max(map(len, timestamps_per_file)) <= 80
    )
    assert all(
        max(earlier) <= min(later) for earlier, later in pairwise(timestamps_per_file)
    )
    compacted_files = data_files(stored.path)
    assert (
        already_compact_files < compacted_files
        and len(compacted_files) == len(timestamps_per_file) + 2
    )
    cli.main(["compact", stored.path])
    assert data_files(stored.path) == compacted_files


def test_interrupted_compaction_keeps_rows_readable_and_completes_on_rerun(
    spark, reports, stored, monkeypatch
):
    def clear_partitions_and_fail(positions, _df, partitions):
        positions.clear(partitions)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", clear_partitions_and_fail)
        compaction.compact(stored)
    assert_same_rows(stored.read().drop("event_date"), reports)
    assert read_reports(spark, stored.path).count() == reports.count()
    cli.main(["compact", stored.path])
    assert_same_rows(spark.read.parquet(stored.path).drop("event_date"), reports)
    assert (
        collect_records(compaction.describe_file_layout(stored), "is_compact")
        == [(True,)] * 3
    )
