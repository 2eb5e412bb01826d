"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# Intermediate arrays are many times larger than the input, so limit the text processed at once.
SLICE_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of at most ``SLICE_BYTES`` each, not counting a slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def apply_text_udf(
    func: Callable[[pa.Array], Sequence], schema_ddl: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning a ``schema_ddl`` struct.

    ``func`` takes non-null texts and returns one array per field. Only the text is sent to Python,
    so the table's other columns may have any name and type.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.record_batch(
                    list(func(texts[row_slice])), schema=arrow_schema
                ).to_struct_array()

    return text_udf(sanitize_text(column))


def with_text_fields(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the output fields of ``apply_text_udf`` as columns, replacing any of the same name."""
    result = apply_text_udf(func, schema_ddl)
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema_ddl).names}
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch, returning a DataFrame with ``schema_ddl``.

    ``transform`` yields zero or more output batches, each as a sequence of columns. Input batches
    with a ``text`` column are first split with ``slice_by_bytes``.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    has_text = "text" in df.columns

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in (
                slice_by_bytes(batch["text"]) if has_text else [slice(None)]
            ):
                for columns in transform(batch[row_slice]):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def sum_batches(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute an array of counts per batch and sum the arrays element-wise in Spark."""

    def compute_sparse_counts(batch: pa.RecordBatch) -> Iterator[Sequence]:
        counts = count_func(batch).ravel()
        nonzero_indices = np.flatnonzero(counts)
        yield nonzero_indices, counts[nonzero_indices].astype(np.int64)

    partial_counts = map_batches(df, compute_sparse_counts, "cell long, n long")
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast ``factory`` and return a getter that lazily caches its result per worker process."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_bytes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Split ``data`` at ``offsets``; return the distinct segments and each segment's index in them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to a fixed-size list array with one list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segments' ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
