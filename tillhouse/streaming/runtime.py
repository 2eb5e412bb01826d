"""Shared streaming utilities: exactly-once commits, upserts and lookup joins."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.predicates import descending
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.schema import Table
from tillhouse.sources.extracts import get_table_path
from tillhouse.sources.filesystem import StoragePath
from tillhouse.sources.store import UPSERTED, StoredTable, TableStore

log = logging.getLogger(__name__)

# Defaults that the session can override. Some jobs keep state for every row seen, so state is
# stored in RocksDB instead of on the heap. No job needs no-data micro-batches to emit results.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Once a table has this many parts in one tier, they are compacted into one part in the next tier.
PARTS_PER_MERGE = 16

FILES_PER_BATCH = 10_000
BROADCAST_BYTES = 16 * 2**20
LOOKUP_SALTS = 32

BatchWriter = Callable[[DataFrame, int], Mapping[str, StoredTable]]


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that splits a backlog into micro-batches, so a failure replays only one.

    Overrides ``maxFileAge``, as Spark skips new files with timestamps over a week old by default.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )


def read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream Parquet files from the table's folder using its declared schema."""
    reader = create_file_stream_reader(spark).schema(table.schema)
    return reader.parquet(get_table_path(data_dir, table), recursiveFileLookup=True)


def create_missing_tables(store: TableStore, schemas: Mapping[str, StructType]) -> None:
    """Create missing tables as empty tables, so they can be read before the first batch."""
    if missing := {
        name: StoredTable(schema, {})
        for name, schema in schemas.items()
        if name not in store
    }:
        store.commit(missing)


def create_store_writer(
    rows: DataFrame, store: TableStore, name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Create a writer that commits the output of ``write_batch`` exactly once per batch.

    The batch ID is committed with the tables. If Spark replays a batch after a crash, the ID
    shows whether it was already committed.
    """
    last_batch_key = f"last_batch_of_{name}"
    checkpoint = get_checkpoint_location(store, name)
    if (
        last_batch_key in store.notes
        and not StoragePath(store.spark, checkpoint).exists()
    ):
        raise FileNotFoundError(
            f"{name} cannot be continued without its checkpoint {checkpoint}"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(last_batch_key, -1):
            store.commit(write_batch(batch_df, batch_id), **{last_batch_key: batch_id})
        else:
            # Spark only saves a batch's state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()

    writer = rows.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", checkpoint)


def prepare_append(
    store: TableStore,
    batch_tables: Mapping[str, StoredTable],
    compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[str, StoredTable]:
    """Return the affected tables with the batch's parts appended, ready to commit.

    Small parts are compacted in tiers, applying ``compact_fn`` to their rows. After n batches a
    table has O(log n) parts, and each row has been rewritten O(log n) times.
    """
    tables = {}
    for name, new_data in batch_tables.items():
        table, tier = store.tables.get(name, StoredTable(new_data.schema, {})), 0
        while True:
            new_parts = {
                f"{tier}:{folder}": folder for folder in new_data.parts.values()
            }
            table = table.plus(StoredTable(new_data.schema, new_parts))
            tier_table = table.without(
                part for part in table.parts if not part.startswith(f"{tier}:")
            )
            if len(tier_table.parts) < PARTS_PER_MERGE:
                break
            new_data = store.write(name, compact_fn(store.load(tier_table)))
            table, tier = table.without(tier_table.parts), tier + 1
        tables[name] = table
    return tables


def get_checkpoint_location(store: TableStore, name: str) -> str:
    """Return a checkpoint path inside the store, so it is moved or deleted with the tables."""
    return f"{store.root.path}/_checkpoints/{name}"


def run(
    spark: SparkSession, writers: Sequence[DataStreamWriter], every: str | None = None
) -> None:
    """Process available data and return, or keep running at interval ``every``, e.g. "1 minute"."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        with _with_default_conf(spark, STREAM_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
            _warn_of_dropped_rows(query)


def deduplicate_arrow_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before a streaming ``dropDuplicates``.

    That operator has no map-side deduplication, so it shuffles all copies of a hot row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            groups = table.group_by(table.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema.toNullable())


def join_stored_table(
    rows: DataFrame,
    store: TableStore,
    name: str,
    join_keys: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Left-join a stream to a stored table. Broadcast it if small on disk, else use a salted join."""
    if store.size(name) <= BROADCAST_BYTES:
        return lookup(rows, F.broadcast(store.read(name)), join_keys)
    return salted_lookup(rows, store.read(name), join_keys, salt_by, LOOKUP_SALTS)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for streaming upserts, with one current row per ``key``.

    Each batch appends its rows as a new part, and reads select the highest ``version`` per key.
    Write cost therefore scales with the batch size, not the table size.
    """

    name: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ("batch",)

    def read(self, store: TableStore) -> DataFrame:
        return store.read(self.name).drop("batch")

    def writer(self, rows: DataFrame, store: TableStore) -> DataStreamWriter:
        """Create a writer that upserts the stream ``rows`` into this table."""

        def add_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
            return batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))

        def upsert_batch(
            batch_df: DataFrame, batch_id: int
        ) -> Mapping[str, StoredTable]:
            updates = store.write(self.name, add_batch_id(batch_df, batch_id))
            return prepare_append(store, {self.name: updates}, self._current)

        upsert_specs = store.notes.get(UPSERTED, {})
        if self.name not in upsert_specs:
            table = store.tables.get(
                self.name, StoredTable(add_batch_id(rows, 0).schema, {})
            )
            upsert_spec = {"key": self.key, "version": self.version}
            store.commit(
                {self.name: table},
                **{UPSERTED: {**upsert_specs, self.name: upsert_spec}},
            )
        return create_store_writer(rows, store, self.name, upsert_batch)

    def _current(self, rows: DataFrame) -> DataFrame:
        return keep_first(rows, self.key, descending(self.version))


def _warn_of_dropped_rows(query: StreamingQuery) -> None:
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
        log.warning(
            "input came out of order: %d rows were behind the watermark", dropped_count
        )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Streaming queries copy them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
