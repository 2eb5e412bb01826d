import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tillhouse.llm import jobs
from tillhouse.llm.encoding import ID_TYPE, Encoder
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    pack_pieces,
    place,
)


def expected_pieces(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -2048)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(placements, capacity):
    """Return sequence lengths from (sequence, offset, length) rows. Assert no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return list(sequence_lengths.values())


def get_placements(packed):
    return collect_multiset(packed, "sequence_id", "offset", "length").elements()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_file, name):
    rng = Random(2)
    fragments = [*"   \n\n\t\r  　\u0085\x1cab'1.,<é日€", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += EDGE_CASE_TEXTS[1:-2]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids, offsets = Encoder(Path(tokenizer_file(name)).read_text()).encode(
        pa.array(texts)
    )
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1])):
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_realistic_corpus_is_chunked_correctly_and_packed_efficiently(
    spark, corpus_dir, tokenizer_file
):
    packed = jobs.sequence_packing(spark, corpus_dir)
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = expected_pieces(rows, tokenizer_file(jobs.BYTE_BPE))
    assert collect_multiset(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter((*chunk, zlib.crc32(ids)) for *chunk, ids in expected)
    sequence_lengths = get_sequence_lengths(get_placements(packed), 2048)
    assert sum(sequence_lengths) >= 0.995 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs, tokenizer_file):
    tokenizer_path = tokenizer_file(jobs.BYTE_BPE)
    packed = pack_pieces(tokenise_and_chunk(odd_docs, tokenizer_path))
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, ID_TYPE)
        for s in assemble_sequences(packed).collect()
    }
    assert Counter(expected_pieces(EDGE_CASE_ROWS, tokenizer_path)) == Counter(
        (*row[:4], sequences[row.sequence_id][row.offset :][: row.length].tobytes())
        for row in packed.drop("ids").collect()
    )


def test_sequence_ids_are_unique_across_shards_with_identical_chunks(spark):
    chunks = with_conflicting_columns(spark.range(900)).withColumn(
        "length", F.col("id") % 3 * 20 + 10
    )
    sequence_lengths = get_sequence_lengths(
        get_placements(pack_pieces(chunks, 90, shard_size=130)), 90
    )
    assert sum(sequence_lengths) == 27_000 and len(sequence_lengths) <= 300 + 7


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(spark.range(9, 12).toDF("length"), 10).collect()


def test_pairs_large_items_and_places_small_items_by_best_fit():
    assert place([80, 60, 55, 45, 40, 35, 30, 20], 100) == (
        [0, 1, 2, 2, 1, 5, 5, 0],
        [0, 0, 0, 55, 60, 0, 35, 80],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(34, 100), max_size=8))
def test_bin_count_is_optimal_for_large_items(lengths):
    def count_min_bins(items):
        if not items:
            return 0
        first, *rest = items
        subproblems = [
            rest[:i] + rest[i + 1 :]
            for i, size in enumerate(rest)
            if first + size <= 100
        ]
        return 1 + min(map(count_min_bins, [rest, *subproblems]))

    lengths.sort(reverse=True)
    assert len(
        get_sequence_lengths(zip(*place(lengths, 100), lengths), 100)
    ) == count_min_bins(lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_no_two_bins_can_be_merged(lengths):
    lengths.sort(reverse=True)
    bin_loads = sorted(get_sequence_lengths(zip(*place(lengths, 30), lengths), 30))
    assert len(bin_loads) < 2 or bin_loads[0] + bin_loads[1] > 30
