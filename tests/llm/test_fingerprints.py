import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    clustered_fingerprints,
    hamming_distance,
    prose,
    words_of,
)
from tests.support import collect_multiset
from tillhouse.llm import jobs
from tillhouse.llm.fingerprints import (
    choose_block_count,
    find_neighbours,
    hamming_similarity,
    weighted_simhash,
)
from tillhouse.llm.words import combine_hashes


def simhash(text):
    hashes = [xxh64_intdigest(word.encode()) for word in words_of(text)]
    bigram_counts = Counter(zip([0, *hashes], hashes))
    term_hashes = combine_hashes(
        *np.array(list(bigram_counts), np.uint64).reshape(-1, 2).T
    )
    weights = np.array(
        [round(8 * (1 + math.log(count))) for count in bigram_counts.values()]
    )
    bit_sums = (
        np.where(term_hashes >> bit & 1, weights, -weights).sum() for bit in range(64)
    )
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def test_weighted_simhash_matches_reference_on_edge_cases(odd_docs):
    result = odd_docs.select("doc_id", weighted_simhash()).collect()
    assert Counter((doc_id, value % 2**64) for doc_id, value in result) == Counter(
        (doc_id, simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rows = [
        (
            n_shared,
            prose(seed, 200),
            f"{prose(seed, n_shared)} {prose(seed + 100, 200 - n_shared)}",
        )
        for seed in range(20)
        for n_shared in (0, 100, 190, 200)
    ]
    pairs = spark.createDataFrame(rows, "kept int, text string, other string").coalesce(
        1
    )
    scored = pairs.withColumn(
        "near", hamming_similarity(weighted_simhash(), weighted_simhash("other"))
    )
    means = [
        row[1] for row in sorted(scored.groupBy("kept").agg(F.avg("near")).collect())
    ]
    assert means == pytest.approx([0.5, 0.67, 0.9, 1], abs=0.04)


@pytest.mark.parametrize("radius, blocks", [(0, None), (3, None), (3, 6), (5, 7)])
def test_finds_every_neighbour_exactly_once(spark, radius, blocks):
    values = clustered_fingerprints(seed=radius)
    rows = list(enumerate(values + values[::7]))
    fingerprints = spark.createDataFrame(
        [*rows, (-1, None)], "doc_id long, fingerprint long"
    ).coalesce(2)
    result = find_neighbours(fingerprints, radius, blocks, block_size=40).collect()
    assert sorted(row.fingerprint for row in result) == sorted(values)
    for fingerprint, neighbours, n_near, first_near_id in result:
        matches = {
            doc_id: value
            for doc_id, value in rows
            if hamming_distance(fingerprint, value) <= radius
        }
        assert neighbours == sorted(set(matches.values()) - {fingerprint})
        assert (n_near, first_near_id) == (len(matches) - 1, min(matches))


def test_exact_duplicates_and_texts_without_words_count_as_neighbours(
    spark, odd_corpus_dir
):
    result = collect_multiset(
        jobs.document_fingerprints(spark, odd_corpus_dir).drop("fingerprint")
    )
    assert result[50, 1, 50] == 2 and result[2, 3, 0] == result[None, 0, None] == 1


def test_block_count_increases_with_table_size():
    assert [choose_block_count(10**power, 3) for power in (5, 9, 11)] == [4, 5, 6]
