"""Parse relay station CSV files, which arrive as numbered lines and are often malformed.

Spark's CSV parser silently guesses at misplaced quotes, so lines are validated and split with
regular expressions. The patterns never backtrack, so even very long malformed lines take linear time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

from searoom.functions.columns import first_match
from searoom.ingest.reports import type_reports
from searoom.sources.archive import HEADER, USED_FIELDS

BAD_QUOTES = "bad_quotes"

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_HEADER_PREFIX = f"{next(iter(HEADER))},"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into a typed report with its raw text and `line_status`.

    The status is 'ok', 'short' or 'long' depending on the field count, or 'bad_quotes', in which case
    all values are null. Duplicate lines from retried transfers are removed.
    """
    text, fields = col("line_text"), col("fields")
    extracted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"{_FIELD_PATTERN},")
    )
    status_rules = [
        (fields.isNull(), BAD_QUOTES),
        (size(fields) < len(HEADER), "short"),
        (size(fields) > len(HEADER), "long"),
    ]
    raw_reports = (
        lines.select("source_file", "line_no", "line_text")
        .filter((text != "") & ~text.startswith(_HEADER_PREFIX))
        .distinct()
        .withColumn("fields", when(text.rlike(_VALID_LINE_PATTERN), extracted_fields))
        .withColumn("line_status", first_match(status_rules, "ok"))
        .withColumns(
            {
                HEADER[name]: _unquote(get(fields, list(HEADER).index(name)))
                for name in USED_FIELDS
            }
        )
    )
    return type_reports(
        raw_reports, "source_file", "line_no", "line_text", "line_status"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
