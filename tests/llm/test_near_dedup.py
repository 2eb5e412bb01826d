import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_close_pairs,
    clustered_fingerprints,
    documents,
    find_connected_components,
    prose,
    read_rows,
)
from tests.support import collect_multiset
from tillhouse.llm import jobs, pigeonhole
from tillhouse.llm.hamming import build_tiles
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    values = sorted({value for _, value in fingerprints})
    components = find_connected_components(values, find_close_pairs(values, 3))
    for doc_id, value in fingerprints:
        member_ids = {
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value]
        } - {None}
        yield doc_id, value, min(member_ids, default=None)


def test_realistic_corpus_matches_brute_force(spark, corpus_dir):
    expected = expected_groups(read_rows(corpus_dir, "documents", "doc_id", "text"))
    assert collect_multiset(jobs.near_duplicates(spark, corpus_dir)) == Counter(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    result = find_near_duplicate_groups(odd_docs).collect()
    unsigned = Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in result
    )
    assert unsigned == Counter(expected_groups(EDGE_CASE_ROWS))


def test_keeps_exactly_one_row_per_group(spark):
    long_text, other_text = prose(1, 5000), prose(2)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (9, long_text.upper()),
        (5, None),
        (6, " "),
        (None, other_text),
    ]
    docs = documents(
        spark, [*rows, (4, other_text), (4, other_text), *[(None, "alone")] * 2]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_multiset(deduped, "doc_id") == Counter([(3,), (4,), (5,), (None,)])


@pytest.mark.parametrize(
    "radius, partitions", [(0, None), (3, None), (3, 2), (3, 3), (5, 4)]
)
@pytest.mark.parametrize("entry_cost", [0.01, pigeonhole.ENTRY_COST])
def test_components_match_brute_force_across_threshold_allocations(
    spark, monkeypatch, radius, partitions, entry_cost
):
    monkeypatch.setattr(pigeonhole, "ENTRY_COST", entry_cost)
    values = clustered_fingerprints(seed=radius)
    fingerprints = spark.createDataFrame(np.array(values), "fingerprint long").coalesce(
        2
    )
    edges = pigeonhole.link_fingerprints(
        fingerprints, radius, partitions, block_size=40
    ).collect()
    pairs = find_close_pairs(values, radius)
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs
    )
    assert len(edges) <= min(len(pairs), 4 * len(values))


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    rng = np.random.default_rng(4)
    costs = [
        np.pad(rng.random((50, 4)).cumsum(axis=1), ((0, 0), (1, 0))) for _ in range(3)
    ]
    valid_allocations = [
        alloc for alloc in product(range(-1, 4), repeat=3) if sum(alloc) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs)):
        totals = [
            sum(cost[row, t + 1] for cost, t in zip(costs, alloc))
            for alloc in valid_allocations
        ]
        assert tuple(thresholds) == valid_allocations[np.argmin(totals)]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(5)
    bits = np.tile(rng.integers(0, 2, (2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.1)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(sorted(group) for group in groups) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_bit_partition_count_decreases_with_table_size():
    counts = [
        pigeonhole.choose_partition_count(size, 3)
        for size in (10**5, 3 * 10**8, 10**11)
    ]
    assert counts == [4, 3, 2]


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    skewed_bucket = (
        spark.range(2000)
        .toDF("fingerprint")
        .withColumns(
            {
                "table": F.lit(0),
                "bucket": F.lit(0),
                "probes": F.lit(True),
                "listed": F.lit(True),
            }
        )
    )
    num_tiles, max_size = (
        build_tiles(skewed_bucket, 100)
        .agg(F.count("*"), F.max(F.size("entries")))
        .first()
    )
    assert num_tiles == 20 * 21 / 2 and max_size < 300
