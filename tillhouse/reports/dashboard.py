"""Summaries, trends, rankings and filtered aggregates over the published warehouse.

These reports count order lines, not orders, because the warehouse doesn't keep source order ids.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_columns
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import keep_top
from tillhouse.operators.joins import lookup
from tillhouse.plans.star import star
from tillhouse.schema import DIM_PRODUCTS, MONEY_TOTAL, RETURNED
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import TableStore

GRAINS = ("month", "quarter", "year")
TOP_PRODUCTS = 10

_AMOUNTS = ("sales", "profit", "quantity")
_TOTALS_INPUT_COLUMNS = ("customer_id", "is_returned", *_AMOUNTS)
_BREAKDOWNS = ("region", "segment", "category", "subcategory", "ship_mode")
PANELS = ("total", "month", *_BREAKDOWNS, "top_products")


@dataclass(frozen=True)
class Between:
    """An inclusive range filter in a ``Selection``."""

    low: Any
    high: Any


Selection = Mapping[str, Between | Collection[Any]]


def summary(warehouse: TableStore) -> DataFrame:
    """Return the summary metrics as a single row."""
    line_count, customer_count, *other_aggs = _totals()
    product_count = F.count_distinct("product_id").alias("product_count")
    star_df = star(
        warehouse, ["product_id", "discount_rate_pct", *_TOTALS_INPUT_COLUMNS]
    )
    return star_df.agg(
        line_count, customer_count, product_count, *other_aggs, *_rates()
    )


def select(warehouse: TableStore, by: Sequence[str], where: Selection) -> DataFrame:
    """Return the summary metrics for rows matching ``where``, grouped by the ``by`` columns.

    ``where`` maps star schema columns to a range or to their allowed values. Nulls never match.
    """
    star_df = star(
        warehouse,
        [*by, *where, "discount_rate_pct", *_TOTALS_INPUT_COLUMNS],
        _get_selected_years(where),
    )
    for name, allowed in where.items():
        if isinstance(allowed, Between):
            star_df = star_df.where(F.col(name).between(allowed.low, allowed.high))
        else:
            star_df = star_df.where(F.col(name).isin(list(allowed)))
    return star_df.groupBy(*by).agg(*_totals(), *_rates())


def trend(warehouse: TableStore, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return totals per calendar period at each grain, rolled up from one daily aggregate."""
    daily_totals = (
        star(warehouse, ["order_date", *_AMOUNTS])
        .where(all_not_null("order_date"))
        .groupBy("order_date")
        .agg(F.count("*").alias("line_count"), *sum_columns(*_AMOUNTS))
    )
    period_start = F.call_function("trunc", F.col("order_date"), F.col("grain"))
    return (
        daily_totals.withColumn("grain", F.explode(F.lit(list(grains))))
        .groupBy("grain", period_start.alias("period_start"))
        .agg(*sum_columns("line_count", *_AMOUNTS))
        .withColumns(
            {name: F.col(name).cast(MONEY_TOTAL) for name in ("sales", "profit")}
        )
    )


def product_rankings(warehouse: TableStore, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Rank the ``top_n`` best products by sales, profit and quantity, and the worst by profit."""
    totals = (
        star(warehouse, ["product_id", *_AMOUNTS])
        .where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(*sum_columns(*_AMOUNTS))
    )
    scores = [F.col(name).alias(f"top_{name}") for name in _AMOUNTS]
    scores.append((-F.col("profit")).alias("bottom_profit"))
    scored = totals.unpivot(totals.columns, scores, "ranking", "score").where(
        all_not_null("score")
    )
    ranked = keep_top(scored, ["ranking"], [F.desc("score"), "product_id"], top_n)
    # Broadcast the rankings, which have at most 4 * ``top_n`` rows.
    enriched = warehouse.read(DIM_PRODUCTS.name).join(F.broadcast(ranked), "product_id")
    return enriched.select(
        "ranking", "position", "product_id", "product_name", "category", *_AMOUNTS
    )


def publish_panels(warehouse: TableStore, dashboard: TableStore) -> None:
    """Replace all panels in a single commit. Each is a small table named ``panel_<name>``.

    The star schema is joined once, from the snapshot that ``warehouse`` has open. One pass over
    two columns finds the top products, and a second aggregates every panel. Distinct customers
    are counted in a third, to avoid shuffling every sum once per label and customer.
    """
    with staging_area(warehouse.spark):
        star_df = stage(
            star(
                warehouse,
                ["order_date", "product_name", *_BREAKDOWNS, *_TOTALS_INPUT_COLUMNS],
            )
        )
        top_products = (
            star_df.where(all_not_null("product_name"))
            .groupBy("product_name")
            .agg(*sum_columns("sales"))
            .orderBy(F.desc_nulls_last("sales"), "product_name")
            .take(TOP_PRODUCTS)
        )
        labels = {
            "total": F.lit("All"),
            "month": F.date_format("order_date", "yyyy-MM"),
            **{name: F.col(name) for name in _BREAKDOWNS},
            "top_products": F.col("product_name"),
        }
        label_columns = [
            label.alias(panel_table(name)) for name, label in labels.items()
        ]
        is_top_product = F.col("label").isin([row.product_name for row in top_products])
        grouped = (
            star_df.unpivot(_TOTALS_INPUT_COLUMNS, label_columns, "panel", "label")
            .where((F.col("panel") != panel_table("top_products")) | is_top_product)
            .groupBy("panel", "label")
        )
        line_count, customer_count, *other_aggs = _totals()
        additive_totals = grouped.agg(line_count, *other_aggs)
        customer_counts = grouped.agg(customer_count)
        totals = lookup(
            additive_totals, customer_counts, ["panel", "label"], match_nulls=True
        )
        grand_total = star_df.agg(labels["total"].alias("label"), *_totals())
        columns_by_table = dict.fromkeys(map(panel_table, PANELS), grand_total.columns)
        written_tables = dashboard.write_split(totals, F.col("panel"), columns_by_table)
        if not written_tables[total_table := panel_table("total")].parts:
            written_tables[total_table] = dashboard.write(total_table, grand_total)
    dashboard.commit(written_tables, warehouse_version=warehouse.version)


def panel_table(panel: str) -> str:
    return f"panel_{panel}"


def _get_selected_years(where: Selection) -> range | None:
    """Return the years spanned by the ``order_date`` range filter, or None if there isn't one."""
    date_filter = where.get("order_date")
    if not isinstance(date_filter, Between):
        return None
    start, end = (
        date.fromisoformat(str(bound)) for bound in (date_filter.low, date_filter.high)
    )
    return range(start.year, end.year + 1)


def _totals() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_if(F.col("is_returned") == RETURNED).alias("returned_lines"),
        *sum_columns(*_AMOUNTS),
    ]


def _rates() -> list[Column]:
    return [
        safe_divide(F.sum("profit"), F.sum("sales")).alias("margin"),
        F.avg("discount_rate_pct").alias("mean_discount_pct"),
    ]
