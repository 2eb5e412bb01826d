"""Cluster near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.corpus import join_on_document_key, document_key
from tillhouse.llm.hamming import BITS, pack_bits, unpack_bits
from tillhouse.llm.pigeonhole import link_fingerprints
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, stage_result

SHINGLE_WORDS, MAX_DISTANCE = 3, 3

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def shingle_simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null or blank text has a fingerprint of zero.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        votes = np.zeros(BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            votes += 2 * unpack_bits(batch).sum(axis=0, dtype=np.uint16).astype(
                int
            ) - len(batch)
        return pack_bits(votes > 0).item()

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_fingerprint(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return apply_text_udf(fingerprint_batch, "fingerprint long")["fingerprint"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component
    is identified by its minimum ``doc_id``, which is null only if all of its ids are null. Texts
    without words are grouped like any others. Other columns are ignored.
    """
    clusters_df = stage_result(
        docs.sparkSession, lambda: _cluster_documents(docs, shingle_words, max_distance)
    )
    return clusters_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept. Hashes break ties, and identical rows are deduplicated.
    """

    def select_representatives() -> DataFrame:
        clusters_df = _cluster_documents(docs, shingle_words, max_distance)
        candidates_df = clusters_df.where(F.equal_null("key.doc_id", "component_id"))
        counts_df = candidates_df.groupBy("component", "key").agg(
            F.count("*").alias("copies")
        )
        return keep_first(counts_df, ["component"], ["key"]).select("key", "copies")

    representatives_df = stage_result(docs.sparkSession, select_representatives)
    unique_df = join_on_document_key(
        docs, representatives_df.where(F.col("copies") == 1).select("key"), "semi"
    )
    duplicate_keys_df = representatives_df.where(F.col("copies") > 1).select("key")
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = join_on_document_key(docs, duplicate_keys_df, "semi").select(
        document_key(), F.struct("*").alias("row")
    )
    return unique_df.union(
        keep_first(duplicates_df, ["key"], [F.xxhash64(F.to_json("row"))]).select(
            "row.*"
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Cluster documents by distinct fingerprint, so exact duplicates are searched only once."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprints_df = stage(
        docs.select(document_key(), shingle_simhash(shingle_words).alias("fingerprint"))
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key.doc_id").alias("least"))
    )
    edges_df = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    clustered_df = lookup(distinct_df, components_df, ["fingerprint"])
    clustered_df = clustered_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    component_ids_df = clustered_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    return lookup(
        fingerprints_df,
        lookup(clustered_df.drop("least"), component_ids_df, ["component"]),
        ["fingerprint"],
    )
