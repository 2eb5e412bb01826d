"""DuckDB equivalents of the column expressions, used in the tests' reference queries."""

from __future__ import annotations

from collections.abc import Iterable

DISTINCT_LINES = "(SELECT DISTINCT * FROM stg_orders)"
RETURNED_ORDER_IDS = (
    "(SELECT order_id FROM stg_returns WHERE returned = 'Yes' AND order_id IS NOT NULL)"
)


def first_name(full_name: str) -> str:
    return f"split_part(rtrim({full_name}, ' '), ' ', 1)"


def last_name(full_name: str) -> str:
    trimmed = f"rtrim({full_name}, ' ')"
    space_pos = f"instr({trimmed}, ' ')"
    return f"CASE WHEN {space_pos} > 0 THEN substr({trimmed}, {space_pos} + 1) END"


def round_to_cents(amount: str) -> str:
    return f"try_cast(round({amount}::DECIMAL(29, 4), 2) AS DECIMAL(19, 4))"


def to_percent(fraction: str) -> str:
    return f"try_cast(round({fraction}::DECIMAL(29, 4) * 100) AS INTEGER)"


def total(amount: str) -> str:
    return f"sum({amount})::DECIMAL(29, 4)"


def total_or_zero(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(29, 4)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def truncate_to_month(date: str) -> str:
    return f"date_trunc('month', {date})::DATE"


def product_number(product_id: str) -> str:
    suffix = f"right({product_id}, 8)"
    return f"CASE WHEN regexp_full_match({suffix}, '[0-9]+') THEN {suffix}::INTEGER END"


def renumbered(product_id: str) -> str:
    return f"left({product_id}, 7) || ({product_number(product_id)} + 1000000)::VARCHAR"


def guid(*columns: str) -> str:
    prefixed = " || ".join(
        f"coalesce(length({name}::VARCHAR) || ':' || {name}::VARCHAR, '~')"
        for name in columns
    )
    groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return " || '-' || ".join(
        f"substr(sha256({prefixed}), {pos}, {size})" for pos, size in groups
    )


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
