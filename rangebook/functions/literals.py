"""Strict parsers for user-entered text. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangebook.model import DATE, DURATION, ID, MARK, TEXT, TIMESTAMP

# Sentinel that distinguishes an explicit null from an omitted value.
EXPLICIT_NULL = "NULL"

# Accepted format for each type. Spark's casts alone are more lenient: they accept "2026",
# "1e1" or a trailing time zone. The subsequent cast rejects invalid calendar dates.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
FORMATS = {
    ID: r"[+-]?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?",
    DURATION: r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?|24:00(?::00)?",
    MARK: r"[+-]?\d+(?:\.\d+)?",
}


def read_text(column: str, data_type: str) -> Column:
    """Parse text as ``data_type``, ignoring surrounding spaces. Marks round half away from zero."""
    text = F.regexp_extract(column, rf"\A *({FORMATS[data_type]}) *\z", 1)
    if data_type == DURATION:
        text = F.regexp_replace(text, r"^(\d+:\d+)$", "$1:00")
    return text.try_cast(data_type)


def parse_literal(column: str, data_type: str) -> Column:
    """Parse a request literal, returning null if it is omitted, explicitly null or malformed."""
    if data_type == TEXT:
        return F.expr(f"nullif({column}, '{EXPLICIT_NULL}')")
    return read_text(column, data_type)


def is_unparseable(literal: str, parsed: str) -> str:
    """Return a SQL predicate: ``literal`` specifies a non-null value but ``parsed`` is null."""
    return f"({literal} <> '{EXPLICIT_NULL}' AND {parsed} IS NULL)"
