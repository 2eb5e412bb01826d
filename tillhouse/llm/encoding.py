"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_bytes,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")

# The word cache is cleared once it exceeds this size, assuming 150 bytes of overhead per entry.
_MEMORY_BYTES, _ENTRY_BYTES = 128 << 20, 150
_WORDS_PER_CALL = 4096

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)`` exactly.

    A byte-level tokenizer never merges across the last whitespace before a word, nor a letter
    with the punctuation after it, so texts can be split there and each part looked up in a cache.
    For any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._opens_word, self._closes_word = _build_word_boundary_tables(
            json.loads(tokenizer_json)
        )
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = to_utf8_buffer(texts)
        word_offsets = self._cuts(data, offsets)
        words, codes = dictionary_encode_bytes(data, word_offsets)
        if self._size > _MEMORY_BYTES:
            self._known, self._size = {}, 0
        uncached = [word for word in words if word not in self._known]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            self._learn(uncached[start : start + _WORDS_PER_CALL])
        encoded = pa.array([self._known[word] for word in words], pa.large_binary())
        ids, id_offsets = to_utf8_buffer(encoded.take(codes))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self._opens_word[data[spaces + 1]]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        spaces = spaces[~is_boundary[spaces + 1]]
        punctuation = np.flatnonzero(self._closes_word[data[1:]])
        is_boundary[punctuation[_IS_LETTER[data[punctuation]]] + 1] = True
        is_boundary[spaces] = is_boundary[spaces[data[spaces] == ord("\n")] + 1] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        spans = pairwise((lengths_to_offsets(counts) * ID_TYPE.itemsize).tolist())
        self._known.update(zip(words, (ids[start:end] for start, end in spans)))
        self._size += len(ids) + sum(map(len, words)) + _ENTRY_BYTES * len(words)


def _build_word_boundary_tables(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build two per-byte masks: split at preceding whitespace, and split after a preceding letter."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    can_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    opens_word = (np.arange(256) > ord(" ")) & can_split
    opens_word[
        _UNICODE_SPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in added_tokens]
    ] = False
    closes_word = np.isin(np.arange(256), list(b".,;:!?")) & can_split
    closes_word[
        [byte for token in added_tokens for byte in token["content"].encode()]
    ] = False
    return opens_word, closes_word
