"""Parse strings into typed values and format them back. Malformed input yields null rather than an error."""

import re
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Time formats of the supported files and requests. The 24 in the landing format is a literal.
LANDING_TIME_FORMAT = "yyyyMMddHH24mmss"
CLOCK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
COMPACT_TIME_FORMAT = "yyyyMMddHHmmss"
COMPACT_DATE_FORMAT = "yyyyMMdd"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Which fields may be double-quoted: none, only those that contain the separator, or any.
Quoting = Literal["none", "separator", "any"]

_TIME_PARTS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire text matches ``pattern``. A trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def split_fields(line: Column, separator: str, quoting: Quoting = "none") -> Column:
    """Split a line into fields. Quotes are literal unless they enclose a whole field as allowed by ``quoting``."""
    sep_regex = re.escape(separator)
    plain_fields = split(line, sep_regex)
    if quoting == "none":
        return plain_fields
    prefix_regex = (
        f'(?:[^"{sep_regex}]++|"")*+{sep_regex}' if quoting == "separator" else ""
    )
    quoted_regex = f'"{prefix_regex}(?:[^"]++|"")*+"'
    fields = regexp_extract_all(
        concat(line, lit(separator)),
        lit(f"({quoted_regex}|[^{sep_regex}]*){sep_regex}"),
        1,
    )

    def unquote(field: Column) -> Column:
        inner = replace(
            substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(is_full_match(field, quoted_regex), inner).otherwise(field)

    return when(line.contains('"'), transform(fields, unquote)).otherwise(plain_fields)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number. ``NaN``, exponents and decimal commas yield null."""
    return when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))


def non_number(text: Column) -> Column:
    """Return non-numeric text, otherwise null. Extracts the error codes from a column that mixes them with values."""
    return when(~is_full_match(text, NUMBER_PATTERN), text)


def parse_time(text: Column, time_format: str) -> Column:
    """Parse and validate a fixed-width wall-clock time. Components missing from the format default to zero."""
    pattern = "".join(
        f"[0-9]{{{len(token)}}}" if token in _TIME_PARTS else re.escape(token)
        for token in _tokenize_format(time_format)
    )
    has_year = substring(text, time_format.index("yyyy") + 1, 4) != "0000"
    return when(
        is_full_match(text, pattern) & has_year,
        _convert_time_format(text, time_format, CLOCK_TIME_FORMAT).try_cast(
            "timestamp_ntz"
        ),
    )


def format_time(time: Column, time_format: str) -> Column:
    """Format a wall-clock time as a fixed-width string."""
    return _convert_time_format(time.cast("string"), CLOCK_TIME_FORMAT, time_format)


def _tokenize_format(time_format: str) -> list[str]:
    return [
        token for token in re.split(f"({'|'.join(_TIME_PARTS)})", time_format) if token
    ]


def _convert_time_format(
    text: Column, source_format: str, target_format: str
) -> Column:
    """Reformat a time string by position, so that a literal 24 is not confused with a minute or second of 24."""

    def render_token(token: str) -> Column:
        if token not in _TIME_PARTS:
            return lit(token)
        return (
            substring(text, source_format.index(token) + 1, len(token))
            if token in source_format
            else lit("00")
        )

    return concat(*map(render_token, _tokenize_format(target_format)))
