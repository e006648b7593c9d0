"""Add expensive columns without re-evaluating them in downstream filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate each expression only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter that references it,
    so a range check on a parsed number parses it twice. Generator output is not inlined.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
