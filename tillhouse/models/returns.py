"""Order return prediction using logistic regression on features from each order's lines."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.predicates import all_not_null
from tillhouse.operators.dedupe import select_from_distinct_rows
from tillhouse.plans.sales import returned_orders
from tillhouse.sources.staging import stage

# Each value of these columns is a feature, hashed into a fixed number of buckets.
_CATEGORICAL_COLUMNS = ["category", "segment", "ship_mode"]
_NUM_HASH_FEATURES = 1 << 12

_REGULARISATION = 0.001


def score_latest_year(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Train on earlier years and predict ``return_probability`` for the latest year's orders."""
    orders = _aggregate_order_attributes(lines).join(
        returned_orders(returns), "order_id", "left"
    )
    orders = stage(orders.withColumn("returned", all_not_null("came_back")))
    year = F.year("order_date")
    yearly_counts = (
        orders.groupBy(year).agg(F.count("*"), F.count_if("returned")).collect()
    )
    *train_counts, (latest_year, _, _) = sorted(yearly_counts) or [(None, 0, 0)]
    num_train = sum(row[1] for row in train_counts)
    num_returned = sum(row[2] for row in train_counts)

    if 0 < num_returned < num_train:
        labelled_df = _with_features(orders).withColumn(
            "label", F.col("returned").cast("double")
        )
        model = LogisticRegression(regParam=_REGULARISATION).fit(
            labelled_df.where(year < latest_year)
        )
        scored = model.transform(labelled_df)
        probability = vector_to_array("probability")[1]
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed return rate.
        scored = orders
        probability = F.lit((num_returned + 1) / (num_train + 2))
    return scored.where(year == latest_year).select(
        "order_id", "order_date", "returned", probability.alias("return_probability")
    )


def scoring_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the predicted and actual return rates and the ROC AUC."""
    labelled_df = scored.withColumn("label", F.col("returned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(
        labelled_df
    )
    return labelled_df.agg(
        F.count("*").alias("scored_orders"),
        F.avg("label").alias("returned_share"),
        F.avg("return_probability").alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), auc).alias("roc_area"),
    )


def _aggregate_order_attributes(lines: DataFrame) -> DataFrame:
    """Aggregate lines into each order's date, numeric ``measures`` and categorical ``traits``.

    Out-of-range values are treated as missing.
    """
    valid_lines = lines.where(all_not_null("order_id", "order_date"))
    days_to_ship = F.datediff("ship_date", "order_date")
    avg_discount = F.avg(
        F.when(F.col("discount").between(0, 1), F.col("discount").cast("double"))
    )
    avg_log_days = F.avg(F.when(days_to_ship >= 0, F.log1p(days_to_ship)))
    numeric_features = F.array(
        *(F.coalesce(mean, F.lit(0.0)) for mean in (avg_discount, avg_log_days)),
        *(mean.isNull().cast("double") for mean in (avg_discount, avg_log_days)),
        F.log(F.count("*")),
    )
    # Hash values before collect_set to bound the set sizes, even for the largest order.
    hash_buckets = (
        F.pmod(F.hash(F.lit(name), name), F.lit(_NUM_HASH_FEATURES))
        for name in _CATEGORICAL_COLUMNS
    )
    return (
        select_from_distinct_rows(
            valid_lines,
            "order_id",
            "order_date",
            "ship_date",
            "discount",
            *_CATEGORICAL_COLUMNS,
        )
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            numeric_features.alias("measures"),
            F.concat(*map(F.collect_set, hash_buckets)).alias("traits"),
        )
    )


def _with_features(orders: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="traits", outputCol="marks"
    )
    encoded_df = hashing_tf.transform(orders).withColumn(
        "measures", array_to_vector("measures")
    )
    return VectorAssembler(
        inputCols=["measures", "marks"], outputCol="features"
    ).transform(encoded_df)
