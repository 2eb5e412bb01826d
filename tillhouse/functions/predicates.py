"""Multi-column predicates and sort orders."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the project-wide tie-breaking sort order: strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(name) for name in columns]
