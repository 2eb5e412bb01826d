"""Deterministic identifiers derived from the data, stable across task retries and reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.parsing import matches_fully

# A product id such as STA-NO-10001019 has a prefix of 7 characters and ends in 8 digits.
# An id that is already in use is renumbered by adding 1,000,000 to those digits.
PRODUCT_PREFIX_LENGTH = 7
PRODUCT_NUMBER_LENGTH = 8
RENUMBER_STEP = 1_000_000


def product_prefix(product_id: Column | str) -> Column:
    return F.left(product_id, F.lit(PRODUCT_PREFIX_LENGTH))


def product_suffix(product_id: Column | str) -> Column:
    return F.right(product_id, F.lit(PRODUCT_NUMBER_LENGTH))


def product_number(product_id: Column | str) -> Column:
    """Return the product id's suffix as an integer, or null if it isn't all digits."""
    suffix = product_suffix(product_id)
    return F.when(matches_fully(suffix, "[0-9]+"), suffix.try_cast("int"))


def renumbered(product_id: Column | str) -> Column:
    """The id for a product whose own is taken: AAA-BB-10000001 gives AAA-BB-11000001."""
    number = product_number(product_id) + RENUMBER_STEP
    return F.concat(product_prefix(product_id), number.cast("string"))


def digest(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the columns.

    Values are length-prefixed, so nulls, empty strings and shifted column boundaries all hash
    differently.
    """
    values = [F.col(name).cast("string") for name in columns]
    prefixed = [
        F.concat(F.length(value).cast("string"), F.lit(":"), value) for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("~")) for value in prefixed)), 256)


def guid(columns: Sequence[str]) -> Column:
    """Return a deterministic GUID (8-4-4-4-12 hex digits) derived only from the column values."""
    return _format_guid(digest(columns))


def binary_guid(columns: Sequence[str]) -> Column:
    """Return the ``guid`` of the columns in the 16-byte encoding used by ``guid_to_binary``."""
    return F.unhex(F.left(digest(columns), F.lit(32)))


def binary_to_guid(column: str) -> Column:
    return _format_guid(F.lower(F.hex(column)))


def guid_to_binary(column: str) -> Column:
    """Encode a GUID column as 16 bytes to reduce shuffle size.

    Non-GUID strings never encode to exactly 16 bytes, so they can't collide with a GUID.
    """
    text = F.col(column)
    is_guid = matches_fully(
        text, "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    )
    fallback = F.when(F.octet_length(text) < 16, text).otherwise(
        F.concat(text, F.lit("~"))
    )
    return F.when(is_guid, F.unhex(F.replace(text, F.lit("-")))).otherwise(
        fallback.cast("binary")
    )


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit fingerprint of the columns as two named 64-bit hashes.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    content = F.struct(*columns, *(F.isnull(name) for name in columns))
    return {f"fingerprint_{salt}": F.xxhash64(F.lit(salt), content) for salt in (1, 2)}


def _format_guid(hex_digits: Column) -> Column:
    return F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
