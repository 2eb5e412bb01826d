"""Recipes that check individual constraints on the source extracts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import first_name
from tillhouse.operators.constraints import (
    domain_report,
    key_usage,
    key_violations,
    reconcile,
)
from tillhouse.schema import STG_CUSTOMER_LABELS
from tillhouse.sources.extracts import read_labels, read_lines


def invalid_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in ``row_id``: null and duplicate values."""
    return key_violations(read_lines(spark, data_dir), "row_id")


def unlabelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have order lines but are missing from the customer labels."""
    usage = key_usage(
        read_lines(spark, data_dir), read_labels(spark, data_dir), "customer_id"
    )
    return usage.where("is_orphan").drop("is_orphan")


def label_sheet_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count length violations and nulls in the customer labels. Only the id is required."""
    key_field, *other_fields = STG_CUSTOMER_LABELS.fields
    return domain_report(
        read_labels(spark, data_dir), [replace(key_field, required=True), *other_fields]
    )


def first_names_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the first name used to infer each label with the one on the customer's orders."""
    order_first_name = first_name("customer_name").alias("ordered_as")
    customers = (
        read_lines(spark, data_dir).select("customer_id", order_first_name).distinct()
    )
    labels = read_labels(spark, data_dir).select("customer_id", "first_name")
    return reconcile(customers, labels, ["customer_id"], "ordered_as", "first_name")
