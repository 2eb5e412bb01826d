from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    create_dataframe,
    prose,
    read_rows,
    words_of,
)
from tests.support import collect_multiset, collect_column
from tillhouse.llm import decontamination, jobs
from tillhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)


def find_overlapping_words(text, items):
    """Find overlapping word positions by brute force over every item, alignment and window."""
    words, positions = words_of(text), set()
    for item in (item for item in map(words_of, items) if len(item) >= 8):
        for shift in range(-len(item), len(words)):
            matches = [
                i
                for i, _ in sorted(set(enumerate(item, shift)) & set(enumerate(words)))
            ]
            for start in matches:
                window_matches = [i for i in matches if start <= i < start + 13]
                if len(window_matches) >= min(11, len(item)):
                    positions.update(range(start, window_matches[-1] + 1))
    return positions


@pytest.mark.parametrize(
    ("setting", "value"),
    [("_FILTER_ORDERS", (1, 1)), ("_FILTER_ORDERS", (10, 21)), ("_MOST_CONTEXTS", 0)],
)
def test_overlaps_match_brute_force_across_settings(spark, monkeypatch, setting, value):
    monkeypatch.setattr(decontamination, setting, value)
    rng = Random(6)
    items = [prose(-size, size) for size in (5, 8, 10, 12, 13, 20, 40)]

    def make_excerpt():
        words = rng.choice(items).split()[rng.choice([0, 0, 3]) :]
        return " ".join(word if rng.random() > 0.12 else "other" for word in words)

    texts = [
        f"{prose(100 + n, n % 4)} {make_excerpt()}, {make_excerpt().upper()}"
        for n in range(150)
    ]
    benchmark = create_dataframe(spark, "benchmark", enumerate(items))
    result = flag_contamination(documents(spark, enumerate(texts)), benchmark).collect()
    assert 30 < sum(row.contaminated for row in result) < 140
    for row in result:
        expected = find_overlapping_words(row.text, items)
        assert {i for span in row.overlaps for i in range(*span)} == expected
        assert (row.contaminated, row.n_overlap_words) == (
            bool(expected),
            len(expected),
        )


def test_finds_all_overlaps_with_near_duplicate_benchmark_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_CONTEXTS", 3)
    rng = Random(7)
    template = [f"w{i}" for i in range(18)]

    def make_variant(length):
        start = rng.randint(0, len(template) - length)
        words = template[start : start + length]
        return " ".join(
            word if rng.random() > 0.25 else rng.choice("xy") for word in words
        )

    items = [make_variant(rng.choice([8, 9, 10, 11, 13, 18])) for _ in range(60)]
    docs = documents(
        spark, enumerate(make_variant(rng.randint(8, 18)) for _ in range(150))
    )
    result = flag_contamination(
        docs, create_dataframe(spark, "benchmark", enumerate(items))
    ).collect()
    assert 30 < sum(row.contaminated for row in result) < 140
    for row in result:
        expected = find_overlapping_words(row.text, items)
        assert {i for span in row.overlaps for i in range(*span)} == expected


def test_seed_match_count_is_bounded_for_common_phrases(spark):
    phrase = (
        "which of the following statements best describes the main idea of this passage"
    )
    docs = documents(spark, [(n, f"before{n} {phrase} after{n}") for n in range(20)])

    def count_seed_matches(num_items):
        items = create_dataframe(
            spark,
            "benchmark",
            [(n, f"topic{n} {phrase} hint{n}") for n in range(num_items)],
        )
        return decontamination._find_seed_matches(docs, items, OverlapRule()).count()

    assert 0 < count_seed_matches(100) == count_seed_matches(1000)


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = [f"w{i}" for i in range(13)]
    rows = [
        (
            count,
            " ".join(
                "other" if i in substituted else word for i, word in enumerate(item)
            ),
        )
        for count in (2, 3)
        for substituted in combinations(range(13), count)
    ]
    split_item_rows = [(9, " ".join(item[:7])), (9, " ".join(item[7:]))]
    benchmark = create_dataframe(
        spark, "benchmark", [(8, " ".join(item)), (5, " ".join(item))]
    )
    result = flag_contamination(
        documents(spark, rows + split_item_rows), benchmark
    ).collect()
    assert {(row.doc_id, *row.item_ids) for row in result} == {(2, 5), (3,), (9,)}


def test_flags_only_documents_quoting_benchmark_items(spark, corpus_dir):
    def get_ngrams(text, size):
        words = words_of(text)
        return set(zip(*(words[i:] for i in range(size))))

    items = [text for (text,) in read_rows(corpus_dir, "benchmark", "text")]
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    benchmark_ngrams = set().union(*(get_ngrams(item, 11) for item in items))
    expected = [
        doc_id for doc_id, text in rows if get_ngrams(text, 11) & benchmark_ngrams
    ]
    flagged = jobs.benchmark_contamination(spark, corpus_dir).where("contaminated")
    assert expected and collect_column(flagged, "doc_id") == expected


def test_edge_case_rows_are_kept_unless_contaminated(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[9][1].split()[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (None, prose(51)),
        (4, suffix),
        *[(5, prose(50))] * 2,
    ]
    clean_docs = drop_contaminated(
        odd_docs, create_dataframe(spark, "benchmark", items)
    )
    assert clean_docs.columns == odd_docs.columns
    dropped = Counter(
        [EDGE_CASE_ROWS[9], (50, prose(50)), (50, prose(50)), (51, prose(51))]
    )
    assert (
        collect_multiset(clean_docs, "doc_id", "text")
        == Counter(EDGE_CASE_ROWS) - dropped
    )
    assert drop_contaminated(
        odd_docs, create_dataframe(spark, "benchmark", [])
    ).count() == len(EDGE_CASE_ROWS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
