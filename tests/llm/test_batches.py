import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, words_of
from tillhouse.llm.batches import SLICE_BYTES, apply_text_udf, slice_by_bytes
from tillhouse.llm.words import split_words


def test_split_words_matches_per_character_reference():
    texts = EDGE_CASE_TEXTS[1:-1] * 2
    words = split_words(pa.array(["left out", *texts])[1:])
    for text, codes in zip(
        texts, np.split(words.codes, words.offsets[1:-1]), strict=True
    ):
        assert [words.distinct[code].decode() for code in codes] == words_of(text)


def test_slice_by_bytes_bounds_slices_without_splitting_texts():
    half_slice = "x" * (SLICE_BYTES // 2)
    oversized = "x" * (3 * SLICE_BYTES)
    slices = list(
        slice_by_bytes(
            pa.array([half_slice, half_slice, "", oversized, None, half_slice])
        )
    )
    assert slices == [slice(0, 2), slice(2, 4), slice(4, 6)]


def test_text_udf_replaces_nulls_and_invalid_utf8(spark):
    # Deliberately malformed input: 0xFF is never valid in UTF-8.
    invalid_utf8 = F.lit(b"a\xff").cast("string")
    texts = spark.range(2).select(F.when(F.col("id") == 1, invalid_utf8).alias("text"))
    udf_inputs = texts.select(
        apply_text_udf(lambda batch: [batch.to_pylist()], "seen string")["seen"]
    )
    assert udf_inputs.collect() == [("",), ("a�",)]
