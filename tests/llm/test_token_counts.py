import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, read_rows
from tests.support import collect_multiset
from tillhouse.llm import jobs
from tillhouse.llm.token_counts import (
    FALLBACK_PENALTY,
    PretokenTrie,
    count_tokens,
    read_pieces,
)

PIECES = {" ": -2, "a": -2, "b": -3, "ab": -5, " ba": -4, "aba": -6, "é": -3, "xx": -1}


def viterbi(pieces):
    """Build a reference scorer that segments a full text in one pass, without pre-tokens or a trie."""
    scores = {piece.encode(): score for piece, score in pieces.items()}
    fallback_score = min(scores.values()) - FALLBACK_PENALTY
    max_length = max(map(len, scores))
    scores = {bytes([byte]): fallback_score for byte in range(256)} | scores

    def score_text(text):
        data = f" {text}".encode() if text else b""
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                i for i in range(max(0, end - max_length), end) if data[i:end] in scores
            )
            best.append(
                max((best[i][0] + scores[data[i:end]], best[i][1] - 1) for i in starts)
            )
        return -best[-1][1], best[-1][0]

    return score_text


def test_token_counts_match_reference_viterbi(spark, corpus_dir, tokenizer_file):
    reference = viterbi(read_pieces(tokenizer_file(jobs.SENTENCE_PIECES)))
    actual = {
        row.doc_id: row[1:] for row in jobs.token_counts(spark, corpus_dir).collect()
    }
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    assert len(actual) == len(rows)
    for doc_id, text in rows[::20]:
        assert actual[doc_id] == pytest.approx(reference(text))


def test_edge_case_rows_match_reference_viterbi(odd_docs):
    reference = viterbi(PIECES)
    actual = collect_multiset(
        count_tokens(odd_docs, PIECES), "doc_id", "n_tokens", "log_probability"
    )
    assert actual == Counter(
        (doc_id, *reference(text)) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("max_nodes", [0, 10_000])
def test_ties_prefer_fewer_tokens_regardless_of_trie_resets(max_nodes):
    rng = Random(3)
    trie = PretokenTrie(PIECES, max_nodes)
    reference = viterbi(PIECES)
    for _ in range(30):
        texts = ["".join(rng.choices("aab é?", k=rng.randrange(12))) for _ in range(20)]
        assert list(zip(*trie.measure(pa.array(texts)))) == [
            reference(text) for text in texts
        ]


def test_shared_prefix_is_scored_once():
    trie = PretokenTrie(PIECES, 100)
    trie.measure(pa.array(["baba babab bab", "baba"]))
    assert len(trie) == len(" babab")


def test_read_pieces_converts_ranks_to_log_probabilities(tokenizer_file):
    pieces = read_pieces(tokenizer_file(jobs.SENTENCE_PIECES))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    assert pieces[" the"] > pieces[" theory"] and "<s>" not in pieces
