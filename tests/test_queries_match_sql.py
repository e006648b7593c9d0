"""Check that every query with reference SQL matches it exactly, on sample data that includes edge cases."""

from pathlib import Path

import pytest

from searoom import catalog
from tests.comparing import assert_same_rows, run_reference_query

QUERIES = catalog.queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if catalog.has_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_reference_query(data_dir, name)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []
