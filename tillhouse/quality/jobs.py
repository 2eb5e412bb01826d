"""Jobs that profile, validate or clean extracts. Cleaned tables are written to ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.constraints import write_with_quarantine
from tillhouse.quality import cleaning, identity, profiling, validation
from tillhouse.quality.free_ids import assign_free_ids
from tillhouse.schema import STG_ORDERS
from tillhouse.sources.extracts import (
    read_corrections,
    read_labels,
    read_lines,
    read_people,
    read_returns,
)
from tillhouse.sources.store import TableStore, quarantine_of

SPELLING_VARIANTS = "spelling_variants"
IMPUTED_LABELS = "guessed_customer_labels"


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the order extract."""
    return profiling.profile(read_lines(spark, data_dir))


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that violate the warehouse's length or NOT NULL constraints."""
    return profiling.column_domains(read_lines(spark, data_dir))


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate the functional dependencies assumed by the warehouse schema."""
    return profiling.find_dependency_violations(read_lines(spark, data_dir))


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unused and duplicate keys in the three lookup tables."""
    readers = (read_lines, read_returns, read_people, read_labels)
    return profiling.lookup_key_problems(*(read(spark, data_dir) for read in readers))


def customer_name_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer names that need a manual correction."""
    corrections = read_corrections(spark, data_dir)
    return validation.find_irregular_names(read_lines(spark, data_dir), corrections)


def validate_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid order lines, quarantine the rest, and return the failures with their reasons."""
    store = TableStore(spark, out_dir)
    table_name = STG_ORDERS.name
    flagged = validation.flag_invalid_lines(read_lines(spark, data_dir))
    store.commit(write_with_quarantine(store, table_name, flagged, reason="reasons"))
    quarantined = store.read(quarantine_of(table_name))
    return quarantined.select(
        "row_id", "order_id", "customer_id", "product_id", "reasons"
    )


def duplicate_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated extract and report redelivered or re-entered lines."""
    deduplicated = validation.collapse_duplicates(read_lines(spark, data_dir))
    return validation.summarise_duplicates(
        _store_extract(TableStore(spark, out_dir), deduplicated)
    )


def ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where a join on postal code would fan out and overcount sales."""
    return validation.shared_postal_codes(read_lines(spark, data_dir))


def merged_source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source orders whose keys collide once the source order ID is dropped."""
    returns = read_returns(spark, data_dir)
    return validation.find_order_key_collisions(read_lines(spark, data_dir), returns)


def standardize_spellings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the extract using each value's most frequent spelling and return the replacements."""
    store = TableStore(spark, out_dir)
    lines = read_lines(spark, data_dir)
    variants = store.write(SPELLING_VARIANTS, cleaning.spelling_variants(lines))
    standardised = store.write(
        STG_ORDERS.name, cleaning.standardise_spellings(lines, store.load(variants))
    )
    store.commit({SPELLING_VARIANTS: variants, STG_ORDERS.name: standardised})
    return store.read(SPELLING_VARIANTS)


def fill_postal_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the extract with missing postal codes imputed from the customer's other orders."""
    filled = cleaning.with_postal_codes(read_lines(spark, data_dir))
    return _store_extract(TableStore(spark, out_dir), filled).select(
        "row_id",
        "order_id",
        "customer_id",
        "state",
        "city",
        "postal_code",
        "was_filled",
    )


def fill_missing_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write imputed labels for unlabelled customers, whom a migration would otherwise drop."""
    labels = read_labels(spark, data_dir)
    imputed_labels = cleaning.impute_missing_labels(read_lines(spark, data_dir), labels)
    return (
        TableStore(spark, out_dir)
        .replace(IMPUTED_LABELS, imputed_labels)
        .drop("last_name")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of product listings connected by shared IDs or names."""
    return identity.product_families(read_lines(spark, data_dir))


def assign_free_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber products until every product name has a unique ID."""
    return assign_free_ids(read_lines(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers registered under near-identical names."""
    return identity.duplicate_customers(read_lines(spark, data_dir))


def _store_extract(store: TableStore, annotated: DataFrame) -> DataFrame:
    """Commit lines with the extract's schema, and read them back including the added columns."""
    written = store.write(STG_ORDERS.name, annotated)
    store.commit({STG_ORDERS.name: written.narrowed(STG_ORDERS.columns)})
    return store.load(written)
