import os
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import create_dataframe, line, write_tables_with_defaults
from tests.support import (
    assert_job_matches_sql,
    assert_matches_sql,
    collect_multiset,
    collect_column,
)
from tillhouse.models import forecast, jobs, returns, sql
from tillhouse.schema import STG_ORDERS, STG_RETURNS
from tillhouse.sources.extracts import read_extracts, read_lines
from tillhouse.sources.store import TableStore


@pytest.fixture
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def read_quality_metrics(spark, out_dir, table_name):
    return TableStore(spark, out_dir).read(f"{table_name}_quality").first()


def test_margin_regressions_match_sql(spark, data_dir):
    assert_job_matches_sql(spark, jobs.fit_discount_margin, sql, data_dir)


def test_constant_margin_has_zero_slope(spark, tmp_path):
    lines = [
        line(sales="0.3", profit="0.1"),
        line(sales="3", profit="1", discount="0.5"),
    ]
    fit = jobs.fit_discount_margin(
        spark, write_tables_with_defaults(tmp_path, lines)
    ).first()
    assert (fit.slope, fit.r_squared, fit.break_even_discount) == (0, None, None)


def test_forecasts_cover_expected_months(spark, data_dir):
    forecasts = jobs.forecast_monthly_sales(spark, data_dir)
    assert_matches_sql(forecasts.drop("forecast_sales"), sql.FORECAST_MONTHS, data_dir)
    assert all(
        0 <= value < np.inf for value in collect_column(forecasts, "forecast_sales")
    )


def test_forecasts_beat_the_baseline(spark, large_dir, out_dir):
    holdout = jobs.forecast_monthly_sales(spark, large_dir, out_dir).dropna().toPandas()
    error = (holdout.forecast_sales - holdout.actual_sales.astype(float)).abs().sum()
    metrics = read_quality_metrics(spark, out_dir, jobs.SALES_FORECAST)
    assert metrics.forecast_error == pytest.approx(error)
    assert error <= 0.8 * metrics.baseline_error


def test_holdout_months_do_not_leak_into_forecasts(spark, retail_dir):
    lines = read_lines(spark, retail_dir)
    masked_lines = lines.withColumn(
        "sales", F.when(F.col("order_date") < "2024-07-01", F.col("sales"))
    )
    full_forecast, masked_forecast = (
        collect_column(forecast.forecast_sales(df), "forecast_sales")
        for df in (lines, masked_lines)
    )
    assert full_forecast == pytest.approx(masked_forecast)


def test_forecast_uses_ten_years_of_history(spark):
    def run_forecast(sales_in_2015):
        days = [
            date(year, month, 1) for year in range(2015, 2025) for month in range(1, 13)
        ]
        lines = [
            line(order_date=d, sales="100" if d.year > 2015 else sales_in_2015)
            for d in days
        ]
        return collect_column(
            forecast.forecast_sales(create_dataframe(spark, STG_ORDERS, lines)),
            "forecast_sales",
        )

    assert run_forecast("100") == [100] * 12
    assert min(run_forecast("1")) > 110


def test_return_model_learns_rare_categories_and_long_shipping_delays(spark):
    high_risk = [{"ship_mode": "Balloon"}, {"wait": 300}]
    low_risk = [{"ship_mode": f"Mode {n % 10}"} for n in range(30)]
    lines, return_rows = [], []
    for year, (n, features) in product(
        (2022, 2023), enumerate((high_risk + low_risk) * 5)
    ):
        order_date = date(year, 1, 1)
        order_id = f"{year}-{n}"
        dates = {
            "order_date": order_date,
            "ship_date": order_date + timedelta(features.get("wait", 20)),
        }
        lines.append(
            line(
                order_id=order_id,
                ship_mode=features.get("ship_mode", "Mode 0"),
                **dates,
            )
        )
        return_rows += [("Yes", order_id)] * (features in high_risk)
    tables = create_dataframe(spark, STG_ORDERS, lines), create_dataframe(
        spark, STG_RETURNS, return_rows
    )
    scored = returns.score_latest_year(*tables).collect()
    assert all((row.return_probability > 0.5) == row.returned for row in scored)


def test_every_order_in_latest_year_is_scored(spark, data_dir):
    scored = jobs.predict_returns(spark, data_dir)
    assert_matches_sql(
        scored.drop("return_probability"), sql.LATEST_YEAR_ORDERS, data_dir
    )
    assert all(
        0 <= value <= 1 for value in collect_column(scored, "return_probability")
    )


def test_return_scores_are_calibrated_and_meet_auc_threshold(spark, large_dir, out_dir):
    scored = jobs.predict_returns(spark, large_dir, out_dir).toPandas()
    positive_count = scored.returned.sum()
    negative_count = (~scored.returned).sum()
    auc = (
        scored.return_probability.rank()[scored.returned].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.70
    assert abs(scored.return_probability.mean() - scored.returned.mean()) <= 0.03
    assert read_quality_metrics(
        spark, out_dir, jobs.RETURN_RISK
    ).roc_area == pytest.approx(auc, abs=0.001)


def test_return_scores_have_no_label_leakage(spark, retail_dir):
    lines, return_flags, *_ = read_extracts(spark, retail_dir)
    full_scores = returns.score_latest_year(lines, return_flags)
    masked_scores = returns.score_latest_year(
        lines, return_flags.join(full_scores, "order_id", "anti")
    )
    expected = collect_column(full_scores, "return_probability")
    assert collect_column(masked_scores, "return_probability") == pytest.approx(
        expected, abs=1e-4
    )


def test_return_probability_defaults_without_prior_year_training_data(spark, tmp_path):
    input_dir = write_tables_with_defaults(
        tmp_path, [line(), line(order_id="SO-2", order_date=date(2023, 1, 1))]
    )
    assert collect_column(
        jobs.predict_returns(spark, input_dir), "return_probability"
    ) == [0.5, 0.5]


def test_customer_rfm_features_match_sql(spark, data_dir):
    customers = jobs.cluster_customers(spark, data_dir)
    assert_matches_sql(customers.drop("cluster"), sql.CUSTOMER_HABITS, data_dir)
    assert set(collect_column(customers, "cluster")) <= set(range(5))


@pytest.mark.parametrize("tables", ["retail_dir", "large_dir"])
def test_clusters_are_compact_and_ordered_by_sales(spark, request, tables):
    customers = jobs.cluster_customers(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = customers[["recency_days", "order_count", "sales"]].to_numpy(float)
    points = np.log1p(features.clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.cluster == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() >= 0.97
    assert squared_distances[np.arange(len(points)), customers.cluster].mean() <= 1.2
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_customers_with_identical_features_share_one_cluster(spark, tmp_path):
    input_dir = write_tables_with_defaults(
        tmp_path, [line(customer_id=key) for key in "ABC"]
    )
    assert collect_column(jobs.cluster_customers(spark, input_dir), "cluster") == [
        0,
        0,
        0,
    ]


def test_unlabelled_and_holdout_products_get_predictions(spark, data_dir):
    predictions = jobs.predict_subcategory(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_subcategory"), sql.PRODUCTS_TO_CLASSIFY, data_dir
    )
    assert None not in collect_column(predictions, "predicted_subcategory")


@pytest.mark.parametrize(
    "tables, accuracy", [("retail_dir", 0.65), ("large_dir", 0.85)]
)
def test_subcategory_holdout_accuracy_meets_threshold(
    spark, request, out_dir, tables, accuracy
):
    predictions = jobs.predict_subcategory(
        spark, request.getfixturevalue(tables), out_dir
    )
    holdout_accuracy = np.mean(
        [label == predicted for _, label, predicted in predictions.dropna().collect()]
    )
    assert holdout_accuracy >= accuracy
    assert read_quality_metrics(
        spark, out_dir, jobs.PROPOSED_SUBCATEGORIES
    ).accuracy == pytest.approx(holdout_accuracy)


def test_holdout_products_are_excluded_from_training(spark, tmp_path):
    labels = {"Desk": "Tables", "Drill": "Tools", "???": None}
    input_dir = write_tables_with_defaults(
        tmp_path, [line(product_name=n, subcategory=s) for n, s in labels.items()]
    )
    predictions = collect_multiset(
        jobs.predict_subcategory(spark, input_dir),
        "product_name",
        "predicted_subcategory",
    )
    assert predictions == {("Drill", "Tables"): 1, ("???", "Tables"): 1}
