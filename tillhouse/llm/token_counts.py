"""Token counting under a unigram model, memoised in a trie of pre-tokens.

A unigram tokenizer (Kudo, "Subword regularization", 2018) picks the most likely segmentation of a
text into pieces. The best score for a prefix doesn't depend on what follows it, so it is computed
once per trie node, and the terminal node of each pre-token stores its token count.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_bytes,
    owners,
    cache_per_worker,
    to_utf8_buffer,
    with_text_fields,
)

# Byte fallback: an out-of-vocabulary byte is a token scored this many nats below the rarest piece.
FALLBACK_PENALTY = 10.0


def read_pieces(model_file: str) -> dict[str, float]:
    """Load a SentencePiece model's pieces and log probabilities, decoding its space markers.

    BPE models store integer ranks instead, which are converted to log probabilities by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], max_nodes: int = 600_000
) -> DataFrame:
    """Add the ``n_tokens`` and ``log_probability`` of each text's most likely segmentation.

    ``pieces`` maps the vocabulary to log probabilities. A space is prepended to each text, and
    ties go to the segmentation with fewer tokens. A null or empty text has no tokens. Rows are
    processed independently, without a shuffle, and existing columns with those names are replaced.

    Each worker caches a trie and resets it once it exceeds ``max_nodes``; results are unaffected.
    """
    get_trie = cache_per_worker(
        docs.sparkSession, lambda: PretokenTrie(pieces, max_nodes)
    )
    return with_text_fields(
        docs,
        lambda texts: get_trie().measure(texts),
        "n_tokens long, log_probability double",
    )


class PretokenTrie:
    """A byte-level trie whose nodes store the best score and token count of their prefix."""

    def __init__(self, pieces: Mapping[str, float], max_nodes: int):
        scores = {piece.encode(): score for piece, score in pieces.items()}
        # Include every suffix of each piece so that the backward search can stop early.
        suffixes = {
            piece[start:]: -math.inf for piece in scores for start in range(len(piece))
        }
        self._pieces = suffixes | scores
        self._fallback = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        self._separates = np.ones(1 << 16, bool)
        self._separates[
            [suffix[0] << 8 | suffix[1] for suffix in suffixes if suffix[1:]]
        ] = False
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def measure(self, texts: pa.Array) -> Sequence[np.ndarray]:
        """Return the token count and log probability of each text."""
        if len(self) > self._max_nodes:
            self._clear()
        pretokens, codes, text_indices = self._split(texts)
        get_terminal = self._terminals.get
        terminals = np.array(
            [
                get_terminal(pretoken) or self._insert(pretoken)
                for pretoken in pretokens
            ],
            np.int64,
        )
        counts, scores = (
            np.bincount(
                text_indices, np.asarray(node_values)[terminals][codes], len(texts)
            )
            for node_values in (self._counts, self._scores)
        )
        return counts.astype(np.int64), scores

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._terminals: dict[bytes, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _split(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Pre-tokenize between bytes that are not adjacent in any piece, so no token is split."""
        data, offsets = to_utf8_buffer(texts)
        lengths = np.diff(offsets)
        data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
        offsets = lengths_to_offsets(lengths + (lengths > 0))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return *dictionary_encode_bytes(data, boundaries), owners(
            np.searchsorted(boundaries, offsets)
        )

    def _insert(self, pretoken: bytes) -> int:
        path = [0]
        for byte in pretoken:
            edge = path[-1] << 8 | byte
            if edge not in self._children:
                self._children[edge] = self._add_node(pretoken, path)
            path.append(self._children[edge])
        self._terminals[pretoken] = path[-1]
        return path[-1]

    def _add_node(self, pretoken: bytes, path: list[int]) -> int:
        """Add the node one byte past ``path``, score it with a Viterbi step and return its id."""
        scores = self._scores
        counts = self._counts
        end = len(path)
        best_score = scores[path[-1]] + self._fallback
        best_count = counts[path[-1]]
        for start in range(end - 1, -1, -1):
            piece_score = self._pieces.get(pretoken[start:end])
            if piece_score is None:
                break
            score = scores[path[start]] + piece_score
            count = counts[path[start]]
            if score > best_score or (score == best_score and count < best_count):
                best_score, best_count = score, count
        scores.append(best_score)
        counts.append(best_count + 1)
        return len(scores) - 1
