"""String parsing helpers. Malformed input yields null and never raises an error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, try_to_timestamp, when

from searoom.functions.columns import ColumnOrName, any_of, column

# Timestamp format of the CSV archive, always in UTC.
REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# Stricter than Spark's cast, which also accepts NaN, Infinity, hexadecimal and suffixes such as `1d`.
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid timestamp that matches `REPORT_TIME_FORMAT` exactly, with no surrounding characters."""
    text = column(text)
    parsed_ts = try_to_timestamp(concat(text, lit("Z")), lit(f"{REPORT_TIME_FORMAT}X"))
    return when(text.rlike(_TIME_PATTERN), parsed_ts)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, with optional sign, exponent and surrounding spaces."""
    text = column(text)
    value = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = column(text)
    return when(text != "", text)


def is_valid_name(name: ColumnOrName) -> Column:
    """Check that a name is set; transponders pad unset names with spaces or `@`. Never returns null."""
    return coalesce(column(name).rlike("[^ @]"), lit(False))


def display_name(name: ColumnOrName, mmsi: ColumnOrName) -> Column:
    """Return a vessel's display name, falling back to its MMSI."""
    return coalesce(null_if_empty(name), concat(lit("MMSI "), mmsi))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Case-sensitive; ignores word boundaries."""
    return any_of(column(text).contains(substring) for substring in substrings)
