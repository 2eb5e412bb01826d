from collections import Counter
from random import Random

from tests.llm.samples import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import assert_matches_sql, collect_multiset
from tillhouse.llm import jobs, sql
from tillhouse.llm.line_dedup import drop_repeated_lines, remove_repeated_lines


def test_realistic_corpus_matches_sql(spark, corpus_dir):
    result = jobs.line_dedup(spark, corpus_dir).drop("removed_spans")
    assert_matches_sql(result, sql.LINE_DEDUP, corpus_dir)


def test_densely_overlapping_windows_match_sql(spark, tmp_path):
    rng = Random(1)
    lines = ["a", " a\r", "b", "c", "d", "e", "f", "g", "", " "]
    sizes = [*(rng.randrange(25) for _ in range(60)), 30_000]
    texts = ["\n".join(rng.choices(lines, k=size)) for size in sizes]
    sf_dir = write_corpus(tmp_path, documents=enumerate([*texts, None]))
    assert_matches_sql(
        jobs.line_dedup(spark, sf_dir).drop("removed_spans"), sql.LINE_DEDUP, sf_dir
    )


def test_removes_later_occurrences_and_merges_spans(spark):
    expected = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\n\nb\nc\nd\ny\nb\nc\nd", "x\ny", [(1, 6), (7, 10)]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, "p\nq\nr\ns\np\nq\nr", "p\nq\nr\ns", [(4, 7)]),
        (5, "ab\nc\nd", "ab\nc\nd", []),
        (None, "a\nb\nc", "", [(0, 3)]),
    ]
    docs = documents(spark, [row[:2] for row in expected])
    result = remove_repeated_lines(docs).collect()
    assert Counter(
        (r.doc_id, r.text, *map(tuple, r.removed_spans)) for r in result
    ) == Counter(
        (doc_id, deduped_text, *spans) for doc_id, _, deduped_text, spans in expected
    )
    deduped = drop_repeated_lines(docs)
    assert deduped.columns == docs.columns
    assert collect_multiset(deduped, "doc_id", "text") == Counter(
        (row[0], row[2]) for row in expected[:-1]
    )


def test_deduplicates_passage_across_texts_with_same_id(spark):
    docs = documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    assert collect_multiset(remove_repeated_lines(docs), "n_removed_lines") == {
        (0,): 1,
        (3,): 1,
    }


def test_edge_case_rows_are_unchanged(odd_docs):
    assert collect_multiset(drop_repeated_lines(odd_docs), "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    )
