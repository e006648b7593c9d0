"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from searoom import catalog
from searoom.sources.inputs import SCHEMAS, input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(input_path(data_dir, name))).exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return connect(data_dir).sql(catalog.sql(query_name)).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with naive UTC timestamps and lists as strings, sorted by all columns with floats last."""
    table = _normalize_types(data)
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(lambda items: repr(list(items)))
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sorted_index = (
        pdf.round(dict.fromkeys(float_cols, 7))
        .sort_values([*pdf.columns.drop(float_cols), *float_cols])
        .index
    )
    return pdf.loc[sorted_index].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a small floating-point tolerance."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    pd.testing.assert_frame_equal(
        to_pandas(actual), to_pandas(expected), check_exact=False, rtol=1e-11, atol=1e-8
    )


def _normalize_types(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def data_files(folder: str) -> set[Path]:
    """Return the Parquet files under `folder`. File names are unique per write, so equal sets mean no write."""
    return set(Path(folder).rglob("*.parquet"))
