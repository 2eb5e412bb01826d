"""Column expressions for arrays of half-open ``[start, end)`` spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by ``spans``. Each span must be non-empty."""
    positions = F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def merged(positions: Column) -> Column:
    """Merge sorted, distinct positions into the fewest spans that cover them exactly."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(run_starts, run_ends, lambda start, last: span(start, last + 1))


def total_length(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0), lambda acc, s: acc + s["end"] - s["start"])


def outside(items: Column, spans: Column) -> Column:
    """Return the elements of the array ``items`` not covered by ``spans``, which must be merged."""
    starts = F.array_prepend(spans["end"], 0)

    def slice_gaps(array: Column) -> Column:
        ends = F.array_append(spans["start"], F.size(array))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    # Bind ``items`` to a lambda argument so it is evaluated once rather than once per gap.
    return F.flatten(F.transform(F.array(items), slice_gaps)[0])
