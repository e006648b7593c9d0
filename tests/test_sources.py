from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from searoom.errors import MissingInputError
from searoom.sources import archive, results, workspace
from searoom.sources.tables import Table
from tests.builders import to_raw_csv_row, collect_records, report, table
from tests.comparing import data_files


def test_archive_round_trip_preserves_strings(spark, tmp_path):
    names = [
        " padded ",
        'A, "B"',
        '"',
        "back\\slash\\",
        "#1",
        "two\nlines",
        "a\rb",
        "Ærø \U0001f6a2",
        "X" * 20_000,
    ]
    rows = [to_raw_csv_row(report("007", 0, vessel_name=name)) for name in names]
    archive.add_to_archive(table(spark, rows, "ais_reports"), str(tmp_path))

    (csv_path,) = tmp_path.glob("*/*.csv")
    assert csv_path.read_text().startswith("# Timestamp,Type of mobile,MMSI,Latitude,")
    actual = collect_records(
        archive.read_archive(spark, str(tmp_path), multiline=True),
        "mmsi",
        "vessel_name",
    )
    assert actual == [("007", name) for name in sorted(names)]


def test_read_archive_maps_columns_by_header_and_ignores_extras(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "Name,ROT,SOG,Longitude,Latitude,MMSI,# Timestamp,IMO\nA,9,1,2,3,04,noon,9\n"
    )
    fields = {
        "timestamp_raw": "noon",
        "mmsi": "04",
        "latitude": "3",
        "longitude": "2",
        "sog": "1",
        "vessel_name": "A",
    }
    assert collect_records(archive.read_archive(spark, str(tmp_path))) == [
        fields | {"source_file": "day.csv"}
    ]


def test_read_archive_raises_on_missing_or_empty_folder(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for folder in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(MissingInputError, match="missing or empty"):
            archive.read_archive(spark, str(folder))


def test_read_archive_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "day.csv").write_text("# Timestamp,MMSI,Latitude,Longitude,Name\n")
    with pytest.raises(ValueError, match="SOG"):
        archive.read_archive(spark, str(tmp_path))


def test_write_csv_file_overwrites_and_leaves_no_temp_files(spark, tmp_path):
    path = tmp_path / "result.csv"
    results.write_csv_file(spark.range(5, 9), str(path))
    results.write_csv_file(spark.range(3).repartition(3), str(path), order_by=["id"])
    assert path.read_text() == "id\n0\n1\n2\n"
    assert list(tmp_path.iterdir()) == [path]


@pytest.fixture
def numbers(spark, tmp_path):
    numbers_table = Table(
        spark, str(tmp_path / "numbers"), "n bigint, part bigint", "part", ("n",)
    )
    numbers_table.overwrite(
        spark.createDataFrame([(1, 1), (2, 2), (3, 3)], numbers_table.schema)
    )
    return numbers_table


def change(rows):
    """Apply a non-idempotent update: add 10 to `n` in partition 1 and empty partition 2."""
    return rows.filter("part = 1").withColumn("n", col("n") + 10)


def test_update_can_empty_partition_without_rewriting_unselected_partitions(numbers):
    files_before = data_files(f"{numbers.path}/part=3")
    numbers.update([1, 2], change)
    assert collect_records(numbers.read(), "part", "n") == [(1, 11), (3, 3)]
    assert data_files(f"{numbers.path}/part=3") == files_before


def test_read_and_update_recover_from_interrupted_partition_swap(
    spark, numbers, monkeypatch
):
    def truncate_partition_and_fail(*_, **__):
        spark.createDataFrame([], "n bigint").write.mode("overwrite").parquet(
            f"{numbers.path}/part=1"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_swap_in", truncate_partition_and_fail)
        numbers.update([1, 2], change)
    assert collect_records(numbers.read(), "part", "n") == [(1, 11), (3, 3)]
    numbers.update([1, 3], lambda rows: rows)
    assert collect_records(numbers.read(), "part", "n") == [(1, 11), (3, 3)]


def test_read_distinguishes_empty_table_from_failed_write(spark, tmp_path):
    numbers_table = Table(spark, str(tmp_path), "n bigint, part bigint", "part", ("n",))
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="no table"):
        numbers_table.read()
    numbers_table.overwrite(spark.createDataFrame([], numbers_table.schema))
    assert numbers_table.read().isEmpty()


def test_run_folder_is_under_session_checkpoint_dir(spark):
    assert workspace.new_run_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
