"""Helpers for reading and sampling corpus tables and joining results back to documents.

Operators accept any table with ``doc_id`` and ``text`` columns. Both may contain duplicates or
nulls: together they form the document key, so rows that match on both get the same result.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup

KEY_FIELD = "key struct<doc_id: long, text_hash: long>"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_key() -> Column:
    """Return the ``key`` column, which identifies a document without shuffling its text."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``key``) to ``docs``, replacing columns of the same name.

    Results grow with the corpus, so they are never broadcast. They are far narrower than the
    texts, so they form the build side of a shuffle hash join, which avoids sorting the text.
    """
    join_key = f"key_{uuid4().hex}"
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *results.drop("key").columns
    )
    build_side = results.withColumnRenamed("key", join_key).hint("shuffle_hash")
    return lookup(keyed_docs, build_side, [join_key], how).drop(join_key)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_sample(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Sample close to ``limit`` rows, never more. Inputs within the limit are returned in full.

    Sampling on ``row_hash`` is deterministic and filters rows before the single-partition limit.
    """
    sampled = df.where(F.pmod(row_hash, F.lit(max(1, df.count()))) < limit)
    return sampled.orderBy(row_hash).limit(limit)


def sample_labels(labels: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a ``hash_sample`` of ids, with ``label`` true if ``column`` is 1 in any of their rows.

    Rows with a null id or label are ignored. The limit makes the result safe to broadcast.
    """
    valid_labels = labels.where(F.isnotnull("doc_id") & F.isnotnull(column))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col(column).cast("int") == 1).alias("label")
    )
    return hash_sample(doc_labels, F.xxhash64("doc_id"), limit)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect model data to the driver, raising rather than truncating above ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return table
