"""Standardise and impute values using only the data in the extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.predicates import ascending, all_not_null
from tillhouse.functions.text import spelling_key, split_name
from tillhouse.operators.dedupe import keep_first, keep_top
from tillhouse.operators.joins import lookup
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.staging import stage

SPELLED_COLUMNS = (
    "ship_mode",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "region",
    "category",
    "subcategory",
    "product_name",
)
UNKNOWN_LABEL = "Unknown"

_LOCATION_KEY = ["customer_id", "country", "state", "city"]


def spelling_variants(
    rows: DataFrame, columns: Sequence[str] = SPELLED_COLUMNS
) -> DataFrame:
    """Find spellings that differ from the most frequent form only in case or whitespace."""
    group_keys = ["spelling_key", "column_name"]
    spellings = (
        rows.unpivot([], list(columns), "column_name", "spelling")
        .where(all_not_null("spelling"))
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("spelling_key", spelling_key("spelling"))
    )
    canonical = keep_first(
        spellings, group_keys, [F.desc("row_count"), "spelling"]
    ).withColumnsRenamed(
        {"spelling": "standard_spelling", "row_count": "standard_rows"}
    )
    return (
        lookup(spellings, canonical, group_keys, "inner", match_nulls=True)
        .where(F.col("spelling") != F.col("standard_spelling"))
        .select(
            "column_name", "spelling", "standard_spelling", "row_count", "standard_rows"
        )
    )


def standardise_spellings(rows: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace ``variants`` with their standard spellings, joining only on affected columns."""
    for name in sorted(
        row[0] for row in variants.select("column_name").distinct().collect()
    ):
        column_variants = variants.where(F.col("column_name") == name)
        replacements = column_variants.select(
            F.col("spelling").alias(name), "standard_spelling"
        )
        rows = (
            lookup(rows, replacements, [name])
            .withColumn(name, F.coalesce("standard_spelling", name))
            .drop("standard_spelling")
        )
    return rows


def with_postal_codes(lines: DataFrame, *, staged: bool = False) -> DataFrame:
    """Fill a missing postal code where the customer has exactly one in that city.

    ``was_filled`` marks imputed lines. Lines that already have a code skip the join. ``staged``
    materialises the remaining lines, so the result is as cheap to re-read as ``lines``.
    """
    with_code = lines.where(all_not_null("postal_code"))
    unambiguous = (
        with_code.groupBy(*_LOCATION_KEY)
        .agg(
            F.min("postal_code").alias("least"), F.max("postal_code").alias("greatest")
        )
        .where(F.col("least") == F.col("greatest"))
        .select(*_LOCATION_KEY, F.col("least").alias("postal_code"))
    )
    missing_code = lines.where(F.isnull("postal_code")).drop("postal_code")
    filled = lookup(missing_code, unambiguous, _LOCATION_KEY).withColumn(
        "was_filled", all_not_null("postal_code")
    )
    if staged:
        filled = stage(filled)
    return with_code.withColumn("was_filled", F.lit(False)).unionByName(filled)


def impute_missing_labels(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each unlabelled customer the most frequent gender label for their first name.

    As in the source sheet, the label is inferred from the name alone and is not a verified fact.
    """
    customers = (
        lines.where(all_not_null("customer_id"))
        .select("customer_id", "customer_name")
        .distinct()
    )
    unlabelled = (
        keep_first(customers, ["customer_id"], ascending(["customer_name"]))
        .join(labels.select("customer_id").distinct(), "customer_id", "anti")
        .withColumns(split_name(F.trim("customer_name")))
        .withColumn("name", F.lower("first_name"))
    )
    return (
        lookup(unlabelled, _votes_by_name(labels), ["name"])
        .fillna({"gender_label": UNKNOWN_LABEL, "top_votes": 0, "total_votes": 0})
        .select(*labels.columns, "top_votes", "total_votes")
    )


def clean_extracts(extracts: Extracts) -> Extracts:
    """Standardise spellings first to improve match rates, then impute labels and postal codes."""
    standardised = stage(
        standardise_spellings(extracts.lines, stage(spelling_variants(extracts.lines)))
    )
    imputed_labels = impute_missing_labels(standardised, extracts.labels)
    steps = [
        partial(stage, imputed_labels),
        partial(with_postal_codes, standardised, staged=True),
    ]
    staged_labels, filled_lines = run_concurrently(standardised.sparkSession, steps)
    return extracts._replace(
        lines=filled_lines.drop("was_filled"),
        labels=extracts.labels.union(staged_labels.select(*extracts.labels.columns)),
    )


def _votes_by_name(labels: DataFrame) -> DataFrame:
    """Return vote counts and the most frequent label (null if tied) per lowercase first name."""
    votes = (
        labels.where(all_not_null("first_name", "gender_label"))
        .distinct()
        .groupBy(F.lower("first_name").alias("name"), "gender_label")
        .agg(F.count("*").alias("votes"))
    )
    has_unique_mode = (F.count("*") == 1) | (F.max("votes") > F.min("votes"))
    top_labels = (
        keep_top(votes, ["name"], [F.desc("votes")], 2)
        .groupBy("name")
        .agg(
            F.when(has_unique_mode, F.max_by("gender_label", "votes")).alias(
                "gender_label"
            ),
            F.max("votes").alias("top_votes"),
        )
    )
    return top_labels.join(
        votes.groupBy("name").agg(F.sum("votes").alias("total_votes")), "name"
    )
