"""Tests for grouping filings of the same incident into a case."""

from searoom.incidents.cases import group_filings
from tests.builders import make_incident, collect_records, table


def test_groups_filings_transitively_regardless_of_vessel_order(spark):
    filings = [
        make_incident(3, 0, "a", "b", outcome="collision"),
        make_incident(1, 300, "b", "a"),
        make_incident(2, 600, "a", "b", outcome="unsure"),
        make_incident(4, 901, "a", "b", outcome="routine"),
        make_incident(5, 901, "b", "a", outcome="near_miss"),
        make_incident(6, 0, "a", None, outcome="routine"),
        make_incident(7, 0, "a", None),
        make_incident(8, None, "a", "b"),
    ]
    cases = group_filings(table(spark, filings, "incidents"))
    assert collect_records(cases, *cases.columns) == [
        *((incident_id, 1, 3, "collision", False) for incident_id in (1, 2, 3)),
        *((incident_id, 4, 2, None, True) for incident_id in (4, 5)),
        (6, 6, 1, "routine", False),
        *((incident_id, incident_id, 1, None, False) for incident_id in (7, 8)),
    ]
