"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.sources.staging import stage

NUM_SEGMENTS = 5

_SEED = 7
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 0.002


def compute_customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute each customer's days since last order, order count and total sales."""
    valid_lines = lines.where(all_not_null("customer_id", "order_date"))
    customers = stage(
        select_from_distinct_rows(
            valid_lines, "customer_id", "order_id", "order_date", "sales"
        )
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("sales").alias("sales"),
        )
    )
    last_order_day = F.unix_date("last_order")
    as_of_day = F.lit(customers.agg(F.max(last_order_day)).first()[0]).cast("int")
    recency = (as_of_day - last_order_day).alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "sales")


def segment_customers(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``cluster`` to the ``compute_customer_rfm`` output, numbered from 0 by ascending sales."""
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster", F.lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(_standardise_rfm(rfm_df))
    )
    model = KMeans(
        k=num_segments, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    ).fit(features_df)
    sales_ranks = np.array(model.clusterCenters())[:, -1].argsort().argsort()
    cluster = F.get(F.lit(sales_ranks.tolist()), "prediction")
    return model.transform(features_df).select(
        *rfm_df.columns, cluster.alias("cluster")
    )


def _standardise_rfm(rfm_df: DataFrame) -> Column:
    """Return the z-scores of the log-transformed RFM features, using 0 for a constant feature."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in ("recency_days", "order_count", "sales")
    ]
    stats = rfm_df.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    z_scores = [
        (col - mean) / std if std else F.lit(0.0)
        for col, (mean, std) in zip(log_features, stats)
    ]
    return F.array(*z_scores)
