"""Append-only streams that load CSV files into staging and inserted lines into the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import fact_measures, sum_columns
from tillhouse.operators.joins import union_all
from tillhouse.plans.dimensions import build_people, build_products, first_region_ids
from tillhouse.schema import (
    BIGINT,
    DATE,
    DIM_PEOPLE,
    DIM_PRODUCTS,
    MONEY_TOTAL,
    STG_ORDERS,
    Field,
    Table,
)
from tillhouse.sources.delimited import (
    HEADER_LINE,
    number_lines,
    read_text,
    check_no_hidden_files,
    write_sheet,
)
from tillhouse.sources.staging import staging_area
from tillhouse.sources.store import StoredTable, TableStore
from tillhouse.streaming.runtime import (
    prepare_append,
    create_missing_tables,
    create_file_stream_reader,
    create_store_writer,
    join_stored_table,
    deduplicate_arrow_batches,
)

LOADED_FILES = Table(
    "loaded_files",
    (
        Field("file_name"),
        Field("accepted_lines", BIGINT),
        Field("rejected_lines", BIGINT),
        Field("sales", MONEY_TOTAL),
        Field("last_order_date", DATE),
    ),
)
LIVE_SALES = "live_sales"
HELD_SALES = "held_sales"
REGION_KEYS = "region_keys"


def load_exports(source_dir: str, store: TableStore) -> DataStreamWriter:
    """Append each new order file in ``source_dir`` to the staging and quarantine tables.

    The same commit adds one row per file to ``loaded_files``. Files must arrive atomically. A
    file whose name Spark treats as hidden fails the stream until it is renamed.
    """
    check_no_hidden_files(store.spark, source_dir)

    def append_batch(batch_df: DataFrame, _: int) -> Mapping[str, StoredTable]:
        check_no_hidden_files(store.spark, source_dir)
        with staging_area(store.spark):
            lines_df = number_lines(batch_df, source_dir)
            written_tables = write_sheet(store, lines_df, STG_ORDERS)
            headers_df = lines_df.where(F.col("line_no") == HEADER_LINE).select(
                "file_name"
            )
            results_df = union_all(
                [*map(store.load, written_tables.values()), headers_df],
                fill_missing=True,
            )
            file_stats_df = results_df.groupBy("file_name").agg(
                (F.count("line_no") - F.count("reason")).alias("accepted_lines"),
                F.count("reason").alias("rejected_lines"),
                *sum_columns("sales"),
                F.max("order_date").alias("last_order_date"),
            )
            return prepare_append(
                store,
                {
                    **written_tables,
                    **store.write_all({LOADED_FILES.name: file_stats_df}),
                },
            )

    create_missing_tables(store, {LOADED_FILES.name: LOADED_FILES.schema})
    return create_store_writer(
        read_text(create_file_stream_reader(store.spark), source_dir),
        store,
        LOADED_FILES.name,
        append_batch,
    )


def store_dimensions(
    store: TableStore, lines_df: DataFrame, people_df: DataFrame
) -> None:
    """Create the dimension tables for ``conform_inserts``, leaving existing tables unchanged."""
    if REGION_KEYS in store:
        return
    with staging_area(store.spark):
        store.create_if_missing(DIM_PRODUCTS.name, build_products(lines_df))
        dim_people_df = store.create_if_missing(
            DIM_PEOPLE.name, build_people(people_df)
        )
        store.replace(REGION_KEYS, first_region_ids(dim_people_df))


def conform_inserts(changes_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append inserted lines to ``live_sales``, or to ``held_sales`` if a dimension lookup fails."""
    inserts_df = changes_df.where(F.col("change_type") == "insert").select(
        "change_id", "row_id", "product_name", "region", *fact_measures()
    )
    deduplicated_df = deduplicate_arrow_batches(inserts_df).dropDuplicates(
        ["change_id"]
    )
    enriched_df = join_stored_table(
        deduplicated_df, store, DIM_PRODUCTS.name, ["product_name"], "change_id"
    )
    enriched_df = join_stored_table(
        enriched_df, store, REGION_KEYS, ["region"], "change_id"
    )
    status = (
        F.when(F.isnull("product_id"), "unknown_product")
        .when(F.isnull("region_id"), "unknown_region")
        .otherwise("loaded")
    )
    facts_df = enriched_df.select(
        "change_id",
        "row_id",
        "product_id",
        "region_id",
        "sales",
        "quantity",
        "discount_rate_pct",
        "profit",
        status.alias("status"),
    )

    def append_batch(batch_df: DataFrame, _: int) -> Mapping[str, StoredTable]:
        destination = F.when(F.col("status") == "loaded", LIVE_SALES).otherwise(
            HELD_SALES
        )
        columns_by_table = dict.fromkeys((LIVE_SALES, HELD_SALES), batch_df.columns)
        return prepare_append(
            store, store.write_split(batch_df, destination, columns_by_table)
        )

    create_missing_tables(
        store, dict.fromkeys((LIVE_SALES, HELD_SALES), facts_df.schema)
    )
    return create_store_writer(facts_df, store, LIVE_SALES, append_batch)
