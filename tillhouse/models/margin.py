"""Linear regression of profit margin on discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.schema import MONEY


def fit_margin_regressions(lines: DataFrame) -> DataFrame:
    """Return each subcategory's least-squares fit of margin on discount and its break-even point."""
    valid_lines = lines.where(
        all_not_null("subcategory", "profit")
        & (F.col("sales") > 0)
        & F.col("discount").between(0, 1)
    )
    observations = select_from_distinct_rows(
        valid_lines, "subcategory", "discount", "sales", "profit"
    ).select(
        "subcategory",
        F.col("discount").cast("double").alias("discount"),
        (_to_integer_units("profit") / _to_integer_units("sales")).alias("margin"),
    )
    margin_varies = F.min("margin") < F.max("margin")
    slope = F.when(margin_varies, F.regr_slope("margin", "discount")).otherwise(0.0)
    regressions = observations.groupBy("subcategory").agg(
        F.count("*").alias("line_count"),
        (F.avg("margin") - slope * F.avg("discount")).alias("intercept"),
        slope.alias("slope"),
        F.when(margin_varies, F.regr_r2("margin", "discount")).alias("r_squared"),
        (F.min("discount") < F.max("discount")).alias("determined"),
    )
    break_even = F.when(F.col("slope") < 0, -F.col("intercept") / F.col("slope"))
    return (
        regressions.where("determined")
        .drop("determined")
        .withColumn("break_even_discount", break_even)
    )


def _to_integer_units(amount_col: str) -> Column:
    """Scale an amount to an integer, which a double holds exactly, so equal ratios stay equal."""
    return (F.col(amount_col) * 10**MONEY.scale).cast("double")
