"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Build the sequences with ``assemble_sequences(pack_pieces(tokenise_and_chunk(docs, path)))``.
A sequence holds at most two chunks longer than a third of its capacity, so those are paired first.
The remaining chunks are placed with best-fit decreasing bin packing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    lengths_to_offsets,
    map_batches,
    owners,
    cache_per_worker,
    sanitize_text,
)
from tillhouse.llm.encoding import Encoder
from tillhouse.operators.numbering import with_sequence

CAPACITY = 2048


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = 0
) -> DataFrame:
    """Tokenise each text, append the ``separator`` token id, and split it into chunks.

    Every chunk has ``capacity`` tokens, except that a document's first may be shorter. Returns
    ``doc_id``, the zero-based chunk index ``piece``, its ``start`` in the document, its
    ``length``, and its token ``ids`` as little-endian uint32 bytes. Null or empty text yields only
    the separator. Every row is treated as a document, including duplicates and rows with null
    ids. Other columns are ignored.
    """
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(tokenizer_config))

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        ids, offsets = get_encoder().encode(batch["text"])
        ids, doc_lengths = np.insert(ids, offsets[1:], separator), np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_idx = owners(chunk_offsets)
        chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
        ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
        lengths = np.minimum(ends, capacity)
        chunks = [
            ids[start:stop].tobytes()
            for start, stop in pairwise(lengths_to_offsets(lengths))
        ]
        yield batch["doc_id"].take(doc_idx), chunk_idx, ends - lengths, lengths, chunks

    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    return map_batches(
        texts_df,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    chunks_df: DataFrame, capacity: int = CAPACITY, shard_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Packing uses only ``length``, which must be between 1 and ``capacity``. Chunks are distributed
    round-robin into shards of at most ``shard_size``, so shards have similar length distributions
    regardless of skew. Shards are packed in parallel, with equal lengths taken in row order.
    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    nested_df = chunks_df.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    numbered_df = with_sequence(nested_df, "number", start=0)
    n_shards = max(1, -(-numbered_df.count() // shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        lengths = shard["length"].fill_null(0).to_numpy()
        row_ids = shard["number"].to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every length must be from 1 to {capacity}")
        bin_ids, offsets = place(lengths.tolist(), capacity)
        return pa.table(
            {"number": row_ids, "sequence_id": row_ids[bin_ids], "offset": offsets}
        )

    shard_id = (F.col("number") % n_shards).cast("int").alias("shard")
    sharded_df = numbered_df.select("number", "piece.length", shard_id)
    # Shards are small but CPU-intensive, so AQE must not coalesce their partitions.
    by_shard = sharded_df.repartitionById(n_shards, F.col("shard")).groupBy("shard")
    assignments_df = by_shard.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return numbered_df.join(assignments_df, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("members"), F.sum("length").alias("length")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack ``lengths``, sorted descending, and return each item's bin id and offset.

    A bin's id is the index of its first item.
    """
    bin_ids = list(range(len(lengths)))
    offsets = [0] * len(lengths)
    gaps: list[int] = []
    bins_by_gap: dict[int, list[int]] = defaultdict(list)

    def register_bin(bin_id: int, gap: int) -> None:
        if not bins_by_gap[gap]:
            insort(gaps, gap)
        bins_by_gap[gap].append(bin_id)

    n_large = sum(3 * length > capacity for length in lengths)
    for first, *paired_items in _pair_by_length(lengths[:n_large], capacity):
        for second in paired_items:
            bin_ids[second], offsets[second] = first, lengths[first]
        register_bin(
            first, capacity - sum(lengths[item] for item in (first, *paired_items))
        )

    for item in range(n_large, len(lengths)):
        best_fit_idx = bisect_left(gaps, lengths[item])
        if best_fit_idx < len(gaps):
            gap = gaps[best_fit_idx]
            bin_ids[item], offsets[item] = bins_by_gap[gap].pop(), capacity - gap
            if not bins_by_gap[gap]:
                del gaps[best_fit_idx]
        register_bin(bin_ids[item], capacity - offsets[item] - lengths[item])
    return bin_ids, offsets


def _pair_by_length(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pair the longest remaining item with the longest that fits, maximising the pair count."""
    pending = deque(range(len(lengths)))
    candidates = []
    while pending or candidates:
        first = pending.popleft() if pending else candidates.pop()
        while pending and lengths[first] + lengths[pending[-1]] <= capacity:
            candidates.append(pending.pop())
        yield [first, candidates.pop()] if candidates else [first]
