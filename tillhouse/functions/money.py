"""Exact arithmetic on amounts. Money stays decimal; only ratios become floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import INT, MONEY, MONEY_TOTAL


def to_cents(amount: Column | str) -> Column:
    """Round to two decimals, half away from zero; null if the result overflows ``MONEY``."""
    return F.round(amount, 2).try_cast(MONEY)


def to_percent(fraction: Column | str) -> Column:
    """Convert to an integer percentage, rounding half away from zero; null on overflow."""
    return (F.round(fraction, 2) * 100).try_cast(INT)


def fact_measures() -> list[Column]:
    """Return an order line's measure columns, converted to the fact table schema."""
    return [
        to_cents("sales").alias("sales"),
        F.col("quantity"),
        to_percent("discount").alias("discount_rate_pct"),
        to_cents("profit").alias("profit"),
    ]


def amount_or_zero(total: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return amount_or_zero(F.sum(amount))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. A sum is null if there are no non-null values."""
    return [F.sum(name).alias(name) for name in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
