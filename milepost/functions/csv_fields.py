"""Strict validation of CSV lines.

Spark's CSV parser is too permissive to validate input on its own: it accepts an unterminated quote
at the end of a line, parses ``12d`` and ``NaN`` as numbers, and does not report which field is
invalid.

Fully quoted fields are unquoted. All other fields are kept verbatim, including any balanced quotes
they contain.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)


@dataclass(frozen=True)
class TimeFormat:
    """A timestamp format, expressed as both a Spark datetime pattern and a regex."""

    pattern: str
    regex: str


SPACE_SEPARATED_TIME_FORMAT = TimeFormat(
    "yyyy-MM-dd HH:mm:ss", r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
)
ISO_TIME_FORMAT = TimeFormat(
    "yyyy-MM-dd'T'HH:mm:ss.SSS", r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
)

# Regex for the values of each type. Possessive quantifiers keep matching in linear time and
# constant stack space regardless of line length.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": "(?i:false|true)",
}
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+"'
_STRICT_FIELD_PATTERN = f'(?:{_QUOTED_TEXT_PATTERN}|[^",]*+)'
_LENIENT_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'


def prevalidate_line(
    line: Column, type_names: Sequence[str], time_format: TimeFormat
) -> Column:
    """Return the line with normalised quoting, or null if it is malformed.

    Each field must be empty or match the pattern for its type. This is a fast syntax check, so
    nonexistent dates and out-of-range numbers still pass.
    """

    def matches_schema(string_pattern: str) -> Column:
        def build_field_pattern(type_name: str) -> str:
            if type_name == "string":
                return string_pattern
            value_pattern = _get_type_pattern(type_name, time_format)
            return f'(?:{value_pattern}|"(?:{value_pattern})?")?+'

        return line.rlike(rf"^{','.join(map(build_field_pattern, type_names))}\z")

    requoted = array_join(transform(split_fields(line), _quote), ",")
    return when(matches_schema(_STRICT_FIELD_PATTERN), line).when(
        matches_schema(_LENIENT_FIELD_PATTERN), requoted
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null on an unterminated quote."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_LENIENT_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\z"),
        transform(fields, _unquote),
    )


def is_valid_for_type(
    value: Column, type_name: str, time_format: TimeFormat = SPACE_SEPARATED_TIME_FORMAT
) -> Column:
    """Check whether an unquoted, non-empty string is a valid value of the given Spark type."""
    if type_name == "string":
        return lit(True)
    if type_name == "boolean":
        return lower(value).isin("true", "false")
    matches_pattern = value.rlike(rf"^{_get_type_pattern(type_name, time_format)}\z")
    if type_name == "double":
        return matches_pattern & (F.abs(value.try_cast("double")) < math.inf)
    return matches_pattern & isnotnull(value.try_cast(type_name))


def _get_type_pattern(type_name: str, time_format: TimeFormat) -> str:
    return (
        time_format.regex if type_name == "timestamp_ntz" else _TYPE_PATTERNS[type_name]
    )


def _quote(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_TEXT_PATTERN}\z")
    return when(is_quoted, unquoted).otherwise(field)
