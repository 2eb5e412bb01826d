"""Model entry points. Prediction jobs commit their output and evaluation metrics together."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, margin, returns, segments, subcategories
from tillhouse.sources.extracts import read_lines, read_returns
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import TableStore

log = logging.getLogger(__name__)

SALES_FORECAST = "sales_forecast"
RETURN_RISK = "return_risk"
PROPOSED_SUBCATEGORIES = "proposed_subcategories"


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the next six months per region and category, with a backtest on the last six."""
    store = TableStore(spark, out_dir)
    with staging_area(spark):
        forecasts = forecast.forecast_sales(read_lines(spark, data_dir))
        published_df = _publish(
            store, SALES_FORECAST, forecasts, forecast.forecast_quality
        )
    return published_df.drop("baseline_sales")


def predict_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the return probability of each order in the latest year."""
    store = TableStore(spark, out_dir)
    returns_df = read_returns(spark, data_dir)
    with staging_area(spark):
        scored = returns.score_latest_year(read_lines(spark, data_dir), returns_df)
        return _publish(store, RETURN_RISK, scored, returns.scoring_quality)


def predict_subcategory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict subcategories for unlabelled products and for a holdout set of about 20%."""
    store = TableStore(spark, out_dir)
    with staging_area(spark):
        predictions = subcategories.predict_subcategories(read_lines(spark, data_dir))
        return _publish(
            store, PROPOSED_SUBCATEGORIES, predictions, subcategories.proposal_quality
        )


def fit_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount for each subcategory and compute the break-even discount."""
    return margin.fit_margin_regressions(read_lines(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        segments.compute_customer_rfm(read_lines(spark, data_dir))
    )


def _publish(
    store: TableStore,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish the predictions and the one-row ``<name>_quality`` table, and log its metrics."""
    stored_table = store.write(name, predictions)
    metrics_name = f"{name}_quality"
    store.commit(
        {
            name: stored_table,
            metrics_name: store.write(metrics_name, evaluate(store.load(stored_table))),
        }
    )
    log.info("%s: %s", metrics_name, store.read(metrics_name).first().asDict())
    return store.read(name)
