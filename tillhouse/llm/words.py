"""Vectorised splitting of text batches into lower-case words, with no per-word Python loop."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_bytes,
    to_utf8_buffer,
)

CHAR_CLASSES = SPACE, PUNCTUATION, SYMBOL, DIGIT, CAPITAL, LETTER = range(6)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if character in "#%&*@\\_":
        return SYMBOL
    if category == "Lu":
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], SYMBOL
    )


_ASCII_CHAR_CLASSES = bytes(
    _classify_character(chr(byte)) for byte in range(128)
).ljust(256, b"\0")


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to its character's class in ``CHAR_CLASSES``."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        class_table = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        class_table[distinct_code_points] = [
            _classify_character(chr(cp)) for cp in distinct_code_points
        ]
        classes[non_ascii] = np.repeat(
            class_table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
    return classes


class Words(NamedTuple):
    """The words of a batch of texts as one flat, dictionary-encoded sequence.

    Word ``i`` is ``distinct[codes[i]]`` and is stored at ``data[starts[i]:ends[i]]``. Text ``t``
    starts at word ``offsets[t]`` and byte ``byte_offsets[t]``, and ends where the next one starts.
    """

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return np.fromiter(map(xxh64_intdigest, self.distinct), np.uint64)[self.codes]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def split_words(texts: pa.Array, joiners: bytes = b"") -> Words:
    """Split texts into alphanumeric runs. Runs separated by one of ``joiners`` form one word."""
    lowered = pc.utf8_lower(texts).cast(pa.string())
    data, byte_offsets = to_utf8_buffer(pc.binary_join_element_wise(lowered, "", "\n"))
    in_word = classify_characters(data) >= DIGIT
    if joiners:
        is_joiner = np.logical_or.reduce([data[1:-1] == joiner for joiner in joiners])
        in_word[1:-1] |= is_joiner & in_word[:-2] & in_word[2:]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    distinct, codes = dictionary_encode_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    )
    offsets = np.searchsorted(starts, byte_offsets)
    return Words(distinct, codes, offsets, data, starts, ends, byte_offsets)


def lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or 0 for the first word of a text."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single hash."""
    mixed = first * GOLDEN_RATIO_64 + second
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    return mixed ^ (mixed >> 29)
