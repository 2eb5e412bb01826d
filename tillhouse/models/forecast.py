"""Monthly sales forecasts per region and category: linear trend with multiplicative seasonality.

All series are fitted at once using window functions over the monthly totals of all prior months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, inclusive_range
from tillhouse.functions.money import amount_or_zero, safe_divide
from tillhouse.reports.periods import monthly_sales
from tillhouse.sources.staging import stage

SERIES = ["region", "category"]
TEST_MONTHS = 6
FUTURE_MONTHS = 6
BASELINE_MONTHS = 12

# A short history confounds trend with seasonality, so the slope is shrunk (by half at this length).
_MONTHS_FOR_HALF_TREND = 12

# Weight of the company-wide seasonal prior, in years of the noisier per-series data.
_SEASONAL_PRIOR_YEARS = 8


def forecast_sales(lines: DataFrame) -> DataFrame:
    """Forecast each series for the last six months, which are held out, and the following six.

    ``baseline_sales`` is the naive baseline: the mean of the twelve months before the test period.
    """
    spine = _build_month_spine(stage(monthly_sales(lines, *SERIES)))
    # Partial years bias the initial trend, so refit it on seasonally adjusted sales.
    fitted_df = spine.withColumn("season", F.lit(1.0))
    for _ in range(2):
        fitted_df = _with_seasonality(stage(_with_trend(fitted_df)))

    recent_sales = F.when(F.col("t") >= -BASELINE_MONTHS, F.col("learnt"))
    baseline = F.sum(recent_sales).over(Window.partitionBy(*SERIES)) / BASELINE_MONTHS
    return (
        fitted_df.withColumn("baseline_sales", baseline)
        .where(F.col("t") >= 0)
        .select(
            *SERIES,
            month_start("month").alias("order_month"),
            F.when(F.col("t") < TEST_MONTHS, F.col("sales")).alias("actual_sales"),
            F.round(F.col("trend") * F.col("season"), 2).alias("forecast_sales"),
            "baseline_sales",
        )
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing forecast and baseline total absolute error over the test months."""
    errors = forecasts.agg(
        F.count("actual_sales").alias("test_rows"),
        F.sum(F.abs(F.col("forecast_sales") - F.col("actual_sales"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(F.col("baseline_sales") - F.col("actual_sales"))).alias(
            "baseline_error"
        ),
    )
    return errors.withColumn(
        "error_ratio", safe_divide("forecast_error", "baseline_error")
    )


def _build_month_spine(monthly_totals: DataFrame) -> DataFrame:
    """Build one row per month for each series with training data.

    ``t`` is 0 in the first test month. ``learnt`` holds the sales before that month, and is the
    only sales column the fit may use, to avoid data leakage.
    """
    first_month, last_month = (
        monthly_totals.agg(F.min("month"), F.max("month")).fillna(0).first()
    )
    test_start = last_month - TEST_MONTHS + 1
    month_range = inclusive_range(first_month, last_month + FUTURE_MONTHS)
    series_keys = (
        monthly_totals.where(F.col("month") < test_start).select(*SERIES).distinct()
    )
    return (
        series_keys.withColumn("month", F.explode(month_range))
        .join(monthly_totals, [*SERIES, "month"], "left")
        .withColumns(
            {"sales": amount_or_zero("sales"), "t": F.col("month") - test_start}
        )
        .withColumn("month_of_year", F.pmod("month", F.lit(12)))
        .withColumn("learnt", F.when(F.col("t") < 0, F.col("sales").cast("double")))
    )


def _with_trend(df: DataFrame) -> DataFrame:
    """Add ``trend``, a least-squares line fitted to each series' seasonally adjusted sales."""
    series_window = Window.partitionBy(*SERIES)
    adjusted_sales = F.try_divide("learnt", "season")
    mean_t = F.regr_avgx(adjusted_sales, "t").over(series_window)
    history_weight = F.pow(
        F.count(adjusted_sales).over(series_window) / _MONTHS_FOR_HALF_TREND, 4
    )
    slope = (
        F.coalesce(F.regr_slope(adjusted_sales, "t").over(series_window), F.lit(0.0))
        * history_weight
        / (1 + history_weight)
    )
    trend = F.avg(adjusted_sales).over(series_window) + slope * (F.col("t") - mean_t)
    return df.withColumn("trend", _clip_at_zero(trend))


def _with_seasonality(df: DataFrame) -> DataFrame:
    """Estimate monthly seasonal indices (sales / trend), shrunk towards the company-wide ones."""
    actual = F.sum("learnt")
    expected = F.sum(F.when(F.isnotnull("learnt"), F.col("trend")))
    company_seasonality = df.groupBy("month_of_year").agg(
        F.coalesce(F.try_divide(actual, expected), F.lit(1.0)).alias("company_season")
    )
    month_window = Window.partitionBy(*SERIES, "month_of_year")
    prior_weight = (
        F.avg("trend").over(Window.partitionBy(*SERIES)) * _SEASONAL_PRIOR_YEARS
    )
    seasonal_index = F.try_divide(
        actual.over(month_window) + prior_weight * F.col("company_season"),
        expected.over(month_window) + prior_weight,
    )
    # Safe to broadcast: there is only one row per calendar month.
    joined_df = df.join(F.broadcast(company_seasonality), "month_of_year")
    return joined_df.withColumn("season", _clip_at_zero(seasonal_index)).drop(
        "company_season"
    )


def _clip_at_zero(value: Column) -> Column:
    """Return ``value``, or 0 if it is negative or null."""
    return F.greatest(value, F.lit(0.0))
