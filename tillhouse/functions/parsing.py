"""Strict parsing of exported strings into typed values. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.schema import DATE, MONEY, TEXT, Field

_INTEGER = "-?[0-9]+"
_AMOUNT = "-?[0-9]+(?:\\.[0-9]{1,4})?"
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_US_DATE = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(f"\\A(?:{pattern})\\z")


def parse_integer(text: Column, data_type: DataType) -> Column:
    return F.when(matches_fully(text, _INTEGER), text.try_cast(data_type))


def parse_money(text: Column) -> Column:
    return F.when(matches_fully(text, _AMOUNT), text.try_cast(MONEY))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted as ``2023-03-25`` or ``3/25/2023``."""
    normalized = F.when(matches_fully(text, _ISO_DATE), text).when(
        matches_fully(text, _US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    return normalized.try_cast(DATE)


def parse_field(text: Column, field: Field) -> Column:
    """Parse ``text`` according to a schema field; null if it is empty or invalid."""
    if field.type == DATE:
        return parse_date(text)
    if field.type == MONEY:
        return parse_money(text)
    if field.type != TEXT:
        return parse_integer(text, field.type)
    is_valid = (
        F.length(text).between(1, field.max_length) if field.max_length else text != ""
    )
    return F.when(is_valid, text)


def describe_parse_error(field: Field) -> str:
    """Return the error code for a value that ``parse_field`` rejects."""
    return {TEXT: "too_long", DATE: "bad_date"}.get(field.type, "bad_number")
