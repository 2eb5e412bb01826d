"""Load the branches' CSV exports into typed staging tables.

Files are read as text and split with Spark expressions. Spark's built-in CSV reader is
unsuitable: it provides no line numbers, skips blank lines, accepts numbers such as ``1e3``, and
doesn't report which field failed to parse. Branches need these diagnostics to fix their files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.identifiers import fingerprint
from tillhouse.functions.parsing import matches_fully, parse_field, describe_parse_error
from tillhouse.operators.joins import lookup
from tillhouse.schema import EXPORT_LINES, SHEETS, Table
from tillhouse.sources.extracts import read_table, get_table_path
from tillhouse.sources.filesystem import StoragePath
from tillhouse.sources.staging import stage, staging_area
from tillhouse.sources.store import StoredTable, TableStore, quarantine_of

ORIGIN_COLUMNS = ["file_name", "line_no"]
REJECTION_COLUMNS = ["line_text", "field_count", "reason", "column_name"]
HEADER_LINE = 1

# Files with equal values in these ``fingerprint_files`` columns have identical lines.
FILE_FINGERPRINT_COLUMNS = ["line_count", "fingerprint_1", "fingerprint_2"]

# Hidden files that are safe to ignore: markers, checksums and in-progress writes.
_IGNORED_FILE_SUFFIXES = ("/_SUCCESS", "/.DS_Store", ".crc", ".tmp")

# Possessive quantifiers keep Java's matcher from recursing once per character of a long field.
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class Dialect:
    """CSV separator and quoting options. Multiline records are not supported.

    If ``quoted`` is false, lines split on every separator and quotes are literal characters.
    If true, a field that starts with a quote ends at its closing quote, as in spreadsheet exports.
    """

    separator: str = ","
    quoted: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                "the separator must be one character, and no quote or line break"
            )

    def split(self, text: Column) -> Column:
        """Split a line into an array of fields, or return null if its quoting is malformed."""
        separator = re.escape(self.separator)
        plain_fields = F.split(text, separator)
        if not self.quoted:
            return plain_fields
        pattern = f'({_QUOTED_FIELD}|(?!")[^{separator}]*+){separator}'
        terminated_line = F.concat(text, F.lit(self.separator))
        fields = F.transform(
            F.regexp_extract_all(terminated_line, F.lit(pattern)), _unquote
        )
        is_well_formed = matches_fully(terminated_line, f"(?:{pattern})++")
        return F.when(~text.contains('"'), plain_fields).when(is_well_formed, fields)


PLAIN = Dialect()
SPREADSHEET = Dialect(quoted=True)


def read_sheet(spark: SparkSession, folder: str, sheet: str) -> DataFrame:
    """Read a sheet's exported lines as ``file_name``, ``line_no`` and ``line_text``.

    ``folder`` contains either the raw files, under ``orders/``, ``returns/``, ``people/``
    and ``labels/``, or the ``export_lines`` archive table. A sheet may have no files.
    """
    if StoragePath(spark, get_table_path(folder, EXPORT_LINES)).exists():
        archive_df = read_table(spark, folder, EXPORT_LINES)
        return archive_df.where(F.col("sheet") == sheet).select(
            *ORIGIN_COLUMNS, "line_text"
        )
    available_sheets = SHEETS.keys() & StoragePath(spark, folder).names()
    if not available_sheets:
        raise FileNotFoundError(
            f"{folder} has no exports: expected subfolders {list(SHEETS)}"
        )
    if sheet not in available_sheets:
        empty_df = spark.createDataFrame([], EXPORT_LINES.schema).limit(0)
        return empty_df.select(*ORIGIN_COLUMNS, "line_text")
    check_no_hidden_files(spark, f"{folder}/{sheet}")
    return number_lines(read_text(spark.read, f"{folder}/{sheet}"), f"{folder}/{sheet}")


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` for unexpected hidden paths, which Spark would silently skip."""
    hidden_paths = StoragePath(spark, folder).hidden_paths()
    if skipped := [
        path for path in hidden_paths if not path.endswith(_IGNORED_FILE_SUFFIXES)
    ]:
        raise ValueError(
            f"names that start with _ or . cannot be loaded; rename {skipped}"
        )


def read_delivery_times(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return each file's earliest ``delivered_at``, or ``None`` if there is no export archive."""
    if not StoragePath(spark, get_table_path(folder, EXPORT_LINES)).exists():
        return None
    lines_by_file = read_table(spark, folder, EXPORT_LINES).groupBy("file_name")
    return lines_by_file.agg(F.min("delivered_at").alias("delivered_at"))


def read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every line under ``folder`` with its source file path and block offset."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name`` (relative to ``folder``) and ``line_no`` to the lines from ``read_text``.

    Large files are read in parallel, one block per task. A line's number is its position in its
    block plus the line count of the preceding blocks, so no file has to go through a single task.
    """
    indexed_df = stage(text_df.withColumn("place", F.monotonically_increasing_id()))
    block_stats_df = indexed_df.groupBy("file", "block").agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    block_offsets_df = block_stats_df.select(
        "file",
        "block",
        _relative_path(F.col("file"), StoragePath(text_df.sparkSession, folder)).alias(
            "file_name"
        ),
        (lines_before - F.col("first_place") + 1).alias("shift"),
    )
    return lookup(indexed_df, stage(block_offsets_df), ["file", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(df: DataFrame, table: Table, dialect: Dialect = PLAIN) -> DataFrame:
    """Parse each line after the header, mapping fields to the columns of ``table`` by position.

    Invalid lines get a ``reason`` and keep their ``line_text``; ``column_name`` identifies the
    first invalid field. These columns are null for valid lines. Empty fields are parsed as null.
    """
    line = F.col("line_text")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    split_df = df.where(F.col("line_no") != HEADER_LINE).withColumn(
        "fields", dialect.split(text)
    )
    values = {
        f.name: parse_field(F.get("fields", i), f) for i, f in enumerate(table.fields)
    }
    typed_df = split_df.withColumns({"field_count": F.array_size("fields"), **values})

    # Searching an array keeps the generated code small enough for the JVM to compile.
    null_flags = F.array(*map(F.isnull, table.columns))
    error_flags = F.zip_with(
        "fields", null_flags, lambda raw, is_null: is_null & (raw != "")
    )
    error_col = F.get(
        F.lit(table.columns), (F.array_position(error_flags, True) - 1).cast("int")
    )
    field_count_matches = F.col("field_count") == len(table.fields)
    error_map = F.create_map(
        *(F.lit(x) for f in table.fields for x in (f.name, describe_parse_error(f)))
    )
    reason = (
        F.when(field_count_matches, F.try_element_at(error_map, F.col("column_name")))
        .when(F.isnull("field_count"), "bad_quoting")
        .otherwise("field_count")
    )
    return (
        typed_df.withColumn("column_name", F.when(field_count_matches, error_col))
        .withColumn("reason", reason)
        .withColumn("line_text", F.when(F.isnotnull("reason"), line))
        .select(*ORIGIN_COLUMNS, *table.columns, *REJECTION_COLUMNS)
    )


def write_sheet(
    store: TableStore, lines_df: DataFrame, table: Table, dialect: Dialect = PLAIN
) -> dict[str, StoredTable]:
    """Write valid lines to the staging table and quarantine the rest, in a single pass."""
    return write_parsed(store, table.name, parse_lines(lines_df, table, dialect))


def write_parsed(
    store: TableStore, name: str, parsed_df: DataFrame
) -> dict[str, StoredTable]:
    """Route the output of ``parse_lines`` to the table ``name`` and its quarantine table."""
    quarantine_name = quarantine_of(name)
    return store.write_split(
        parsed_df,
        F.when(F.isnull("reason"), name).otherwise(quarantine_name),
        {
            name: parsed_df.drop(*REJECTION_COLUMNS).columns,
            quarantine_name: [*ORIGIN_COLUMNS, *REJECTION_COLUMNS],
        },
    )


def load_sheets(
    store: TableStore, folder: str, sheets: Sequence[str], dialect: Dialect = PLAIN
) -> None:
    """Load ``sheets`` from ``folder`` and commit their staging and quarantine tables."""

    def load_sheet(sheet: str) -> dict[str, StoredTable]:
        return write_sheet(
            store, read_sheet(store.spark, folder, sheet), SHEETS[sheet], dialect
        )

    with staging_area(store.spark):
        results = run_concurrently(
            store.spark, [partial(load_sheet, sheet) for sheet in sheets]
        )
    store.commit({name: table for tables in results for name, table in tables.items()})


def fingerprint_files(
    lines_df: DataFrame, deliveries_df: DataFrame | None = None
) -> DataFrame:
    """Compute ``FILE_FINGERPRINT_COLUMNS`` for each file and identify its original.

    ``copy_of`` is the earliest delivered file with identical lines, which may be the file itself.
    On a tie, or without ``deliveries_df``, the file name that sorts first is used.
    """
    hashes = fingerprint(["line_no", "line_text"])
    checksums = [
        F.sum(col.cast("decimal(20,0)")).alias(name) for name, col in hashes.items()
    ]
    files_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"), *checksums
    )
    sort_keys: list[Column | str] = ["file_name"]
    if deliveries_df is not None:
        files_df = lookup(files_df, deliveries_df, ["file_name"])
        sort_keys = [F.isnull("delivered_at"), "delivered_at", *sort_keys]
    files_df = stage(files_df)
    first_file = F.min(F.struct(*sort_keys))["file_name"]
    return lookup(
        files_df,
        files_df.groupBy(*FILE_FINGERPRINT_COLUMNS).agg(first_file.alias("copy_of")),
        FILE_FINGERPRINT_COLUMNS,
    )


def find_duplicate_files(
    lines_df: DataFrame, deliveries_df: DataFrame | None = None
) -> DataFrame:
    """Return duplicate files, with ``copy_of`` naming the earliest file with identical lines."""
    duplicates_df = fingerprint_files(lines_df, deliveries_df).where(
        F.col("file_name") != F.col("copy_of")
    )
    return duplicates_df.select("file_name", "copy_of", "line_count")


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV files with a header and spreadsheet quoting."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(folder, header=True, escape='"', **whitespace_options)


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _relative_path(uri: Column, folder: StoragePath) -> Column:
    path = F.regexp_replace(uri, "\\A[^/]*:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(folder.absolute_path()) + 2))
