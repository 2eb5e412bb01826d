"""Predict a product's subcategory from the words in its name, using weighted voting.

A word's vote for a subcategory is the squared fraction of its occurrences in that subcategory.
A discriminative word such as "drill" therefore outweighs brands and colours, which occur in all
subcategories. The model is a lookup table of votes applied with a join, so it scales to any
vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.functions.predicates import ascending, all_not_null
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage

# A product is held out for testing if the length of its name is divisible by this.
HOLD_OUT_EVERY = 5


def predict_subcategories(lines: DataFrame) -> DataFrame:
    """Return a ``predicted_subcategory`` for each unlabelled or held-out product."""
    product_labels = (
        lines.where(all_not_null("product_name"))
        .select("product_name", "subcategory")
        .distinct()
    )
    deduplicated_df = keep_first(
        product_labels, ["product_name"], ascending(["subcategory"])
    )
    products = stage(
        deduplicated_df.withColumnRenamed("subcategory", "known_subcategory")
    )
    is_train = all_not_null("known_subcategory") & (
        F.length("product_name") % HOLD_OUT_EVERY != 0
    )
    return classify(products.where(~is_train), products.where(is_train))


def classify(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_subcategory``, using the most common class for names with no known words."""
    train_df = train_df.select(
        "product_name", F.col("known_subcategory").alias("candidate")
    )
    scores = (
        lookup(
            _tokenise_names(products.select("product_name")),
            _compute_word_votes(train_df),
            ["word"],
            "inner",
        )
        .groupBy("product_name", "candidate")
        .agg(F.sum("vote").alias("score"))
    )
    top_candidates = keep_first(
        scores, ["product_name"], [F.desc("score"), "candidate"]
    )
    class_counts = (
        train_df.groupBy("candidate").count().orderBy(F.desc("count"), "candidate")
    )
    most_common = class_counts.limit(1).select("candidate").scalar()
    return products.join(top_candidates, "product_name", "left").select(
        *products.columns,
        F.coalesce("candidate", most_common).alias("predicted_subcategory"),
    )


def proposal_quality(proposals: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size and prediction accuracy."""
    num_held_out = F.count("known_subcategory")
    num_correct = F.count_if(
        F.col("known_subcategory") == F.col("predicted_subcategory")
    )
    return proposals.agg(
        num_held_out.alias("held_out"),
        safe_divide(num_correct, num_held_out).alias("accuracy"),
    )


def _tokenise_names(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("product_name"), F.lit("[\\p{L}\\p{N}]+"), 0)
    return products.withColumn("word", F.explode(F.array_distinct(words)))


def _compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute votes per word and subcategory, as decimals so their sum is order-independent."""
    counts = _tokenise_names(train_df).groupBy("word", "candidate").count()
    # Add one to the denominator so that a word seen only once does not get full weight.
    smoothed_totals = counts.groupBy("word").agg((F.sum("count") + 1).alias("uses"))
    vote = (safe_divide("count", "uses") ** 2).cast("decimal(8,7)")
    return lookup(counts, smoothed_totals, ["word"]).select(
        "word", "candidate", vote.alias("vote")
    )
