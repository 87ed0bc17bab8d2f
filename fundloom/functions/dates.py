"""Strict date parsing and formatting, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    expr,
    lit,
    struct,
    timestamp_add,
    to_csv,
    try_to_timestamp,
    unix_micros,
    upper,
    when,
)

from fundloom.functions.text import is_full_match

# Regexes for Spark datetime pattern elements. Other non-numeric elements are validated by Spark's parser.
ELEMENT_REGEXES = {"yyyy": r"(?!0000)\d{4}", "MMM": "[A-Za-z]{3}", "MMMM": "[A-Za-z]+"}
NUMERIC_LETTERS = "yMdHhmsS"
PATTERN_ELEMENT = re.compile(r"'[^']*'|([A-Za-z])\1*|.")


def epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse `text` as a `timestamp_ntz` using the first matching Spark datetime pattern, or return null.

    Each pattern is guarded by a regex check, because a failed parse costs an exception per row. The text is
    parsed as UTC to avoid daylight saving gaps and overlaps.
    """
    utc_text = concat(text, lit(" Z"))
    attempts = [
        when(
            is_full_match(text, _pattern_to_regex(pattern)),
            try_to_timestamp(utc_text, lit(f"{pattern} X")),
        )
        for pattern in formats
    ]
    return timestamp_add("MICROSECOND", unix_micros(coalesce(*attempts)), epoch())


def format_timestamp(timestamp: Column, pattern: str) -> Column:
    """Format a wall-clock timestamp. Unlike `date_format`, this does not shift times in a session time zone DST gap."""
    options = {"timestampNTZFormat": pattern, "sep": "\t"}
    return when(
        timestamp.isNotNull(), to_csv(struct(timestamp.cast("timestamp_ntz")), options)
    )


def format_day(day: Column) -> Column:
    """Format a date as uppercase dd-MMM-yyyy, e.g. 05-JAN-2024."""
    return upper(date_format(day, "dd-MMM-yyyy"))


def _pattern_to_regex(pattern: str) -> str:
    return "".join(
        _element_to_regex(element.group())
        for element in PATTERN_ELEMENT.finditer(pattern)
    )


def _element_to_regex(element: str) -> str:
    if element in ELEMENT_REGEXES:
        return ELEMENT_REGEXES[element]
    if element[0] in NUMERIC_LETTERS:
        return r"\d+" if len(element) == 1 else rf"\d{{{len(element)}}}"
    if element.isascii() and element.isalpha():
        return ".+"
    return {"[": "(?:", "]": ")?"}.get(element) or re.escape(element.strip("'") or "'")
