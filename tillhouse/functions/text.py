"""Column expressions for splitting personal names and normalizing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_name(full_name: Column | str) -> Column:
    """Return the text before the first space, or the whole name if it has none."""
    return F.substring_index(full_name, " ", 1)


def last_name(full_name: Column | str) -> Column:
    """Return the text after the first space, or null if there is none. Ignores trailing spaces."""
    trimmed = F.rtrim(full_name)
    space_pos = F.instr(trimmed, " ")
    return F.when(space_pos > 0, F.substr(trimmed, space_pos + 1))


def split_name(full_name: Column | str) -> dict[str, Column]:
    """Return ``first_name`` and ``last_name`` expressions for ``DataFrame.withColumns``."""
    return {"first_name": first_name(full_name), "last_name": last_name(full_name)}


def trimmed_length(text: Column | str) -> Column:
    """Return the number of characters, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def spelling_key(text: Column | str) -> Column:
    """Normalize case and whitespace to produce a key for matching spelling variants."""
    return F.lower(F.trim(F.regexp_replace(text, "[ \\t\\u00a0]+", " ")))


def format_postal_code(code: Column) -> Column:
    """Format a numeric postal code as a string, zero-padded to five digits."""
    digits = code.cast("string")
    return F.when(code.between(0, 9999), F.lpad(digits, 5, "0")).otherwise(digits)


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or null if there are none."""
    labels = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.nullif(labels, F.lit(""))
