"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName | float) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, evaluated in the given order."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression returning the first matching value. A null condition does not match."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def difference(prefix: str) -> Column:
    """Return the absolute difference between a pair's `<prefix>_1` and `<prefix>_2` columns."""
    return F.abs(col(f"{prefix}_1") - col(f"{prefix}_2"))
