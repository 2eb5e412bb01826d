"""Deduplicate multi-line passages across a corpus.

Applies the rule from Raffel et al., "Exploring the limits of transfer learning" (2020), to lines.
It runs entirely in the JVM. Duplicate detection shuffles hashes rather than text, and partial
aggregation reduces even a heavily skewed window to its first occurrence before the shuffle.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import join_on_document_key, document_key
from tillhouse.llm.spans import covered_positions, merged, outside, span, total_length
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, stage_result

_WHITESPACE = " \t\r\f\v"

# Use two hashes because a single 64-bit hash would collide across the windows of a large corpus.
_HASH_COLUMNS = ("hash_0", "hash_1")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate runs of ``window`` consecutive lines from ``text``, keeping the first.

    Windows overlap. Occurrences are ordered by ``doc_id``, nulls last, and then by position; a
    hash of the text breaks ties between ids. Lines are trimmed for comparison, and blank lines
    neither count toward a window nor interrupt it.

    Returns every row, adding or replacing ``removed_spans`` (zero-based line numbers, end
    exclusive) and ``n_removed_lines``. Texts that are null, empty or shorter than one window are
    unchanged. Identical rows are treated as one document, not as duplicates of each other.
    """
    spans = F.col("removed_spans")
    return join_on_document_key(docs, _find_duplicate_spans(docs, window)).withColumns(
        {
            "text": _remove_spans(spans),
            "removed_spans": F.coalesce(spans, F.array()),
            "n_removed_lines": F.coalesce(total_length(spans), F.lit(0)),
        }
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""
    spans_col = f"spans_{uuid4().hex}"
    joined_df = join_on_document_key(
        docs, _find_duplicate_spans(docs, window).toDF("key", spans_col)
    )
    deduped_df = joined_df.withColumn("text", _remove_spans(F.col(spans_col)))
    return deduped_df.where(F.isnull(spans_col) | F.col("text").rlike(r"\S")).drop(
        spans_col
    )


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one line")
    return stage_result(
        docs.sparkSession,
        lambda: _merge_duplicate_spans(stage(_hash_line_windows(docs, window))),
    )


def _remove_spans(spans: Column) -> Column:
    remaining_text = F.array_join(outside(F.split("text", "\n"), spans), "\n")
    return F.when(spans.isNull(), F.col("text")).otherwise(remaining_text)


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its hashes and a ``place`` that sorts in corpus order."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_WHITESPACE)).alias("line"), line_number.alias("number")
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), trim_and_number), lambda x: x["line"] != ""
    )

    def hash_window(first_line: Column, index: Column) -> Column:
        window_lines = [F.get("lines", index + offset) for offset in range(window)]
        texts = [line["line"] for line in window_lines]
        hashes = [F.xxhash64(F.lit(name), *texts).alias(name) for name in _HASH_COLUMNS]
        return F.struct(
            *hashes,
            span(first_line["number"], window_lines[-1]["number"] + 1).alias("span"),
        )

    lines_df = docs.select(document_key(), lines.alias("lines"))
    windows_df = lines_df.select("key", F.inline(F.transform("lines", hash_window)))
    position = F.struct(F.isnull("key.doc_id").alias("unnumbered"), "key", "span")
    return windows_df.where(F.isnotnull("span.end")).select(
        *_HASH_COLUMNS, position.alias("place")
    )


def _merge_duplicate_spans(windows_df: DataFrame) -> DataFrame:
    """Return the merged ``removed_spans`` of each document that repeats an earlier window."""
    counts_df = windows_df.groupBy(*_HASH_COLUMNS).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    occurrences_df = lookup(
        windows_df,
        stage(counts_df.where(F.col("n") > 1).drop("n")),
        _HASH_COLUMNS,
        "inner",
    )
    duplicates_df = occurrences_df.where(F.col("place") != F.col("first")).select(
        "place.key", "place.span"
    )
    lines_df = duplicates_df.groupBy("key").agg(
        covered_positions(F.collect_set("span")).alias("lines")
    )
    return lines_df.select("key", merged(F.col("lines")).alias("removed_spans"))
