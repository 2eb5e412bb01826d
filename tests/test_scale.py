"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.samples import make_change, line, write_tables_with_defaults
from tests.support import assert_consecutive_from, collect_column, get_executed_plan
from tillhouse.migration.jobs import refresh_warehouse
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.operators.numbering import with_sequence
from tillhouse.plans.dimensions import build_products
from tillhouse.plans.sales import build_orders
from tillhouse.plans.warehouse import resolve_with_returns
from tillhouse.quality.free_ids import assign_free_ids
from tillhouse.quality.identity import duplicate_customers
from tillhouse.reports.baskets import find_frequent_product_pairs
from tillhouse.reports.cube import build_sales_cube
from tillhouse.reports.jobs import sales_slice
from tillhouse.sources.extracts import read_lines
from tillhouse.streaming.runtime import deduplicate_arrow_batches


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key", "count").agg(F.sum("id"))
    )


def test_salted_lookup_does_not_broadcast(spark):
    df = spark.range(100).withColumn("key", F.lit(0))
    plan = get_executed_plan(
        salted_lookup(df, spark.range(3).toDF("key"), ["key"], "id", 32)
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_keep_first_applies_window_group_limit_before_shuffle(spark, retail_dir):
    plan = get_executed_plan(
        keep_first(read_lines(spark, retail_dir), ["customer_id"], ["row_id"])
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_arrow_batches_are_deduplicated_before_stream_shuffle(spark):
    df = spark.range(0, 30_000, numPartitions=3).select(
        F.when(F.col("id") < 5, F.col("id"))
    )
    deduplicated_keys = collect_column(deduplicate_arrow_batches(df.toDF("key")), "key")
    assert deduplicated_keys == [0, 1, 2, 3, 4, None, None, None]


def test_with_sequence_avoids_window_and_shuffle(spark):
    plan = get_executed_plan(with_sequence(spark.range(0, 100, numPartitions=4), "key"))
    assert "Window" not in plan and "Exchange" not in plan


def test_with_sequence_stays_consecutive_when_task_retries_reorder_rows(spark):
    def fail_then_reorder(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt and TaskContext.get().partitionId() % 2:
            raise OSError("executor lost")

    df = spark.range(0, 1000, numPartitions=4).mapInPandas(fail_then_reorder, "id long")
    numbered_df = with_sequence(df, "key", 1)
    assert_consecutive_from(numbered_df, "key", 1)
    assert_consecutive_from(numbered_df, "id", 0)


def test_build_products_uses_single_scan_of_four_columns(spark, retail_dir):
    plan = get_executed_plan(build_products(read_lines(spark, retail_dir)))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == 4


def test_build_orders_uses_hash_aggregate_for_max_flag(spark, retail_dir):
    resolved, returns = resolve_with_returns(spark, retail_dir)
    plan = get_executed_plan(build_orders(resolved.lines, returns))
    assert set(re.findall(r"(\w+)Aggregate\(keys?=\[[^]]*order_date", plan)) == {"Hash"}


def test_date_filter_prunes_year_partitions(spark, tmp_path, out_dir):
    lines = [line(order_date=date(year, 12, 31)) for year in (2022, 2023)]
    source_dir = write_tables_with_defaults(
        tmp_path, lines, order_changes=[make_change(1, "insert", row_id=2)]
    )
    refresh_warehouse(spark, source_dir, out_dir)
    # Corrupt the 2022 files so that the query fails unless their partition is pruned.
    corrupt_files = list(Path(out_dir).rglob("order_year=2022/*.parquet"))
    for file in corrupt_files:
        file.write_bytes(b"broken")
    assert len(corrupt_files) == 2
    assert collect_column(sales_slice(spark, source_dir, out_dir), "line_count") == [2]


def test_cube_does_not_shuffle_by_id_after_expansion(spark, retail_dir):
    plan = get_executed_plan(build_sales_cube(read_lines(spark, retail_dir)))
    shuffle_keys = re.findall(r"hashpartitioning\((.*rolled_up.*)\)", plan)
    assert shuffle_keys and not any("_id" in keys for keys in shuffle_keys)


def test_product_pairs_avoid_self_join_on_large_basket(spark):
    products_df = spark.range(100_000).withColumn(
        "product_name", F.col("id").cast("string")
    )
    large_order_df = products_df.withColumn("order_id", F.lit("huge"))
    small_orders_df = products_df.withColumn(
        "order_id", F.floor(F.col("id") / 2).cast("string")
    )
    assert (
        find_frequent_product_pairs(large_order_df.union(small_orders_df))
        .where("pair_orders = 2")
        .count()
        == 50_000
    )


def test_duplicate_customers_avoids_all_pairs_comparison_on_skewed_postal_code(spark):
    name_prefix = F.left(F.md5(F.floor(F.col("id") / 2).cast("string")), F.lit(16))
    lines_df = spark.range(50_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.concat(name_prefix, (F.col("id") % 2).cast("string")).alias("customer_name"),
        F.lit(5401).alias("postal_code"),
    )
    assert duplicate_customers(lines_df).where("group_size = 2").count() == 50_000


def test_product_id_collisions_resolve_without_one_pass_per_name(spark):
    name_count = 100_000
    lines_df = spark.range(name_count).select(
        F.lit("AAA-BB-10000001").alias("product_id"),
        F.col("id").cast("string").alias("product_name"),
    )
    stats_df = assign_free_ids(lines_df).agg(
        F.count_distinct("product_id"), F.max("attempt")
    )
    assert stats_df.first() == (name_count, name_count - 1)
