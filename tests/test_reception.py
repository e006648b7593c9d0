"""Tests for reception quality during reporting gaps and for feed latency."""

from searoom.tracks import reception
from tests.builders import collect_records, report, table


def test_gap_reception_is_graded_by_other_vessels_reporting_in_same_cell(spark):
    neighbours = {
        "good": (0, [300, 300, 899]),
        "patchy": (60_000, [1499]),
        "none": (120_000, [299, 1500]),
    }
    rows = [
        report(grade, second, north_m)
        for grade, (north_m, _) in neighbours.items()
        for second in (0, 1500)
    ]
    rows += [
        report(f"other {s}", s, north_m)
        for north_m, seconds in neighbours.values()
        for s in seconds
    ]
    graded_gaps = reception.reception_during_gaps(table(spark, rows))
    assert collect_records(
        graded_gaps, "mmsi", "reception", "n_slots", "n_slots_heard"
    ) == [
        ("good", "good", 4, 2),
        ("none", "none", 4, 0),
        ("patchy", "patchy", 4, 1),
    ]


def test_every_report_is_counted_as_early_on_time_or_late(spark):
    reports = table(spark, [report("1", 0, delay=delay) for delay in (-1, 0, 60, 61)])
    arrival_counts = reception.count_on_time_arrivals(reports, [60, 600])
    assert collect_records(arrival_counts, *arrival_counts.columns[1:]) == [
        (60, 1, 2, 1, 0.5),
        (600, 1, 3, 0, 0.75),
    ]
