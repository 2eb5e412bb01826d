"""Versioned Parquet tables with atomic multi-table commits.

Data is written to immutable folders. A versioned manifest maps each table to its folders, and
creating the next manifest commits the change atomically. Readers therefore never see a partial
update, and a failed job leaves the previous version readable. A failed write cleans up its own
folder.

A store folder supports one writer at a time. Superseded data stays on disk for active readers;
``TableStore.unused_folders`` lists it for cleanup.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.predicates import descending
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import union_all
from tillhouse.schema import Field
from tillhouse.sources.filesystem import StoragePath, new_folder
from tillhouse.sources.staging import create_scratch_folder

PUBLISHED_LOG = "_published"
PROGRESS_LOG = "_progress"
_DATA_DIR = "data"
_PART_COLUMN = "stored_as"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# GUIDs account for most of the order and fact data, and Snappy can't compress hex digits.
_CODEC = "zstd"

# Manifest note holding the key and version columns of each table that is deduplicated on read.
UPSERTED = "upserted"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and a mapping of part names to folders relative to the store root."""

    schema: StructType
    parts: Mapping[str, str]

    def plus(self, other: StoredTable) -> StoredTable:
        """Return a copy with the parts of ``other`` added, replacing any with the same name."""
        if self.schema.simpleString() != other.schema.simpleString():
            raise ValueError(f"cannot add {other.schema} to a table of {self.schema}")
        return StoredTable(self.schema, {**self.parts, **other.parts})

    def narrowed(self, columns: Sequence[str]) -> StoredTable:
        """Return a table over the same files, with the schema projected to ``columns``."""
        return StoredTable(
            StructType([self.schema[name] for name in columns]), self.parts
        )

    def without(self, parts: Iterable[str]) -> StoredTable:
        excluded = set(parts)
        return StoredTable(
            self.schema, {k: v for k, v in self.parts.items() if k not in excluded}
        )

    def outside(self, column: str, values: Iterable[str | None]) -> StoredTable:
        """Exclude partitions matching ``values``, and parts with no value, which may also match."""
        excluded = {None, *values}
        return self.without(
            part
            for part in self.parts
            if parse_partition_value(part, column) in excluded
        )


class TableStore:
    """A snapshot of the tables under a root folder, at the latest version when opened.

    Without ``root``, tables are written to a session-scoped scratch folder. Pass ``version`` to
    read an earlier snapshot. ``notes`` holds job metadata committed with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        version: int | None = None,
        log: str = PUBLISHED_LOG,
    ):
        self.spark = spark
        self.root = StoragePath(spark, root) if root else create_scratch_folder(spark)
        self._log = self.root / log
        self.version = self._latest_version() if version is None else version
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self._manifest(self.version).read_text())
            self.notes = manifest["notes"]
            self.tables = {
                name: StoredTable(StructType.fromJson(entry["schema"]), entry["parts"])
                for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, partition_fields: Sequence[Field] = ()) -> DataFrame:
        """Read a table, adding any requested partition columns. Missing values are null."""
        if name not in self.tables:
            raise LookupError(f"{self.root.path} has no table {name}")
        df = self.load(self.tables[name], partition_fields)
        if upsert_spec := self.notes.get(UPSERTED, {}).get(name):
            return keep_first(
                df, upsert_spec["key"], descending(upsert_spec["version"])
            )
        return df

    def load(
        self, table: StoredTable, partition_fields: Sequence[Field] = ()
    ) -> DataFrame:
        """Read the files of ``table``, whether or not it has been committed."""

        def load_partition(part: str) -> DataFrame:
            values = {
                f.name: F.lit(parse_partition_value(part, f.name)).cast(f.type)
                for f in partition_fields
            }
            return self.load(table.without(table.parts.keys() - {part})).withColumns(
                values
            )

        if partition_fields:
            return union_all(map(load_partition, table.parts or [""]))
        if not table.parts:
            return self.spark.createDataFrame([], table.schema.toNullable()).limit(0)
        folders = [f"{self.root.path}/{folder}" for folder in table.parts.values()]
        df = self.spark.read.schema(table.schema).parquet(*folders)
        return df.drop(*(name for name in df.columns if name not in table.schema.names))

    def size(self, name: str) -> int:
        """Return the table's size on disk in bytes."""
        return sum(
            (self.root / folder).size() for folder in self.tables[name].parts.values()
        )

    def write(self, name: str, df: DataFrame) -> StoredTable:
        """Write ``df`` as a single part, which is not visible to readers until committed."""
        with new_folder(self.root, f"{_DATA_DIR}/{name}") as folder:
            df.write.parquet(f"{self.root.path}/{folder}", compression=_CODEC)
        return StoredTable(df.schema, {folder: folder})

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Write multiple tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        part_col: Column,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Write one part per ``part_col`` value. Requires non-empty, low-cardinality strings."""
        writer = df.withColumn(_PART_COLUMN, part_col).write.partitionBy(
            _PART_COLUMN, *partition_by
        )
        with new_folder(self.root, f"{_DATA_DIR}/{name}") as folder:
            target = self.root / folder
            writer.parquet(target.path, compression=_CODEC)
        part_dirs = [
            entry for entry in target.names() if entry.startswith(f"{_PART_COLUMN}=")
        ]
        parts = {
            unquote(entry.partition("=")[2]): f"{folder}/{entry}" for entry in part_dirs
        }
        return StoredTable(df.schema, parts)

    def write_split(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> dict[str, StoredTable]:
        """Route the rows of ``df`` to multiple tables in a single pass.

        ``destination`` gives each row's target table, and ``columns_by_table`` each table's columns.
        With ``partition_by``, each partition is a separate part that can be replaced independently.
        """
        table_folders = self.write_parts(
            next(iter(columns_by_table)), df, destination, partition_by
        ).parts
        if undeclared := table_folders.keys() - columns_by_table.keys():
            raise ValueError(
                f"rows were sent to undeclared tables: {sorted(undeclared)}"
            )
        parts = {
            name: self._partitions(folder, partition_by)
            for name, folder in table_folders.items()
        }
        return {
            name: StoredTable(df.schema, parts.get(name, {})).narrowed(columns)
            for name, columns in columns_by_table.items()
        }

    def commit(
        self,
        tables: Mapping[str, StoredTable],
        *,
        drop: Iterable[str] = (),
        **notes: Any,
    ) -> None:
        """Atomically remove the tables in ``drop``, publish ``tables`` and record ``notes``.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        dropped = set(drop)
        tables = {
            **{k: v for k, v in self.tables.items() if k not in dropped},
            **tables,
        }
        notes = {**self.notes, **notes}
        entries = {
            name: {"schema": table.schema.jsonValue(), "parts": dict(table.parts)}
            for name, table in tables.items()
        }
        manifest = json.dumps({"tables": entries, "notes": notes}, indent=1)
        self._manifest(self.version + 1).create_text(manifest)
        self.version, self.tables, self.notes = self.version + 1, tables, notes

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may depend on the old table."""
        self.commit({name: self.write(name, df)})
        return self.read(name)

    def create_if_missing(self, name: str, df: DataFrame) -> DataFrame:
        """Read the table, first creating it from ``df`` if it does not exist."""
        return self.read(name) if name in self.tables else self.replace(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing files, and read the table back."""
        new_data = self.write(name, df)
        self.commit(
            {
                name: (
                    self.tables[name].plus(new_data)
                    if name in self.tables
                    else new_data
                )
            }
        )
        return self.read(name)

    def drop(self, *names: str) -> None:
        """Remove the tables from the manifest, ignoring any that do not exist."""
        if any(name in self.tables for name in names):
            self.commit({}, drop=names)

    def used_folders(self) -> set[str]:
        """Return the folders needed by the latest version or to resume an interrupted migration."""
        return {
            f"{self.root.path}/{folder}"
            for log in (PUBLISHED_LOG, PROGRESS_LOG)
            for table in TableStore(self.spark, self.root.path, log=log).tables.values()
            for folder in table.parts.values()
        }

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed runs. Call only while no job is writing."""
        data_dir = self.root / _DATA_DIR
        referenced = self.used_folders()
        return [
            orphan.path
            for name in data_dir.names()
            for orphan in (data_dir / name).apart_from(referenced)
        ]

    def data_files(self, folders: Sequence[str]) -> DataFrame:
        """List the ``table_name``, ``path`` and ``bytes`` of each file in ``folders``.

        No files are opened. Quarantine files are attributed to the table they were written with.
        """
        files_df = self.spark.read.load(
            list(folders), "binaryFile", recursiveFileLookup=True
        )
        table_name = F.regexp_extract(
            "path", f".*/{_DATA_DIR}/([^/]+)-[0-9a-f]{{32}}/", 1
        )
        return files_df.select(
            table_name.alias("table_name"), "path", F.col("length").alias("bytes")
        )

    def _latest_version(self) -> int:
        manifests = [name for name in self._log.names() if name.endswith(".json")]
        return max((int(name.removesuffix(".json")) for name in manifests), default=0)

    def _manifest(self, version: int) -> StoragePath:
        return self._log / f"{version:010d}.json"

    def _partitions(self, folder: str, columns: Sequence[str]) -> dict[str, str]:
        """Return the leaf partition folders, keyed by relative path, e.g. ``order_year=2023``."""
        paths = [folder]
        for column in columns:
            children = (
                (path, entry) for path in paths for entry in (self.root / path).names()
            )
            paths = [
                f"{path}/{entry}"
                for path, entry in children
                if entry.startswith(f"{column}=")
            ]
        return {path.removeprefix(f"{folder}/"): path for path in paths}


def parse_partition_value(part: str, column: str) -> str | None:
    """Parse a partition column's value from a part name. Return ``None`` if missing or null."""
    value = dict(segment.partition("=")[::2] for segment in part.split("/")).get(
        column, _NULL_PARTITION
    )
    return None if value == _NULL_PARTITION else unquote(value)


def quarantine_of(table_name: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table_name``."""
    return f"{table_name}_quarantine"
