"""Test corpora and helpers. All text is synthetic, including toxic and malformed samples."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "terms",
    "label",
    "lines",
    "paths",
    "host",
    "fingerprint",
    "count",
    "removed_spans",
    "overlaps",
    "contaminated",
    "n_tokens",
    "lang_pred",
    "length",
    "offset",
    "number",
    "piece",
    "shard",
    "draw",
    "trusted",
    "odd.name",
)


def prose(seed: int, words: int = 60) -> str:
    rng = Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo".split()
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n\x0b\x0c ",
    "word",
    "Two  WORDS",
    "123 456 !!! ...",
    "Ünïcödé İstanbul ǅ 日本語のテキスト 😀   x  y \x00 z\x1f\u0085 é",
    "it's\n\nthey'll \n <|endoftext|>\n\n<|endoftext|> end\r\n",
    "x" * 200_000,
    prose(0, 150_000),
]

# The edge-case texts, followed by a duplicate row, a duplicate ID, null IDs and min/max int64 IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose(50))] * 2,
    *((51, prose(seed)) for seed in (51, 52)),
    *((None, text) for text in (prose(53), None)),
    *((-(2**63), prose(54)), (2**63 - 1, prose(55))),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit("kept"), F.lit(1)))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_dataframe(spark, "documents", rows).select("doc_id", "text")
    )


def create_dataframe(
    spark: SparkSession, table: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows)).coalesce(2)


def as_arrow(table: str, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(TABLES[table], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLES[table]))


def write_corpus(output_dir: Path, **table_rows: Iterable[tuple]) -> str:
    """Write every table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            as_arrow(table, table_rows.get(table, [])), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def clustered_fingerprints(seed: int) -> list[int]:
    """Return distinct signed values: a cluster varying in ten bits, a long chain, and outliers."""
    rng = Random(seed)
    centre = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    free_bits = rng.sample(range(64), 10)
    values = {
        centre ^ sum(1 << bit for bit in free_bits if rng.random() < 0.5)
        for _ in range(150)
    }
    for _ in range(120):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4]))
        )
        values.add(chain_value)
    values |= {rng.getrandbits(64) for _ in range(100)} | {0, 1 << 63, 2**64 - 1}
    return [value - (value >> 63 << 64) for value in sorted(values)]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_close_pairs(values: Sequence[int], radius: int) -> list[tuple[int, int]]:
    return [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def words_of(text: str | None) -> list[str]:
    """Split text into runs of letters, marks and digits, lowercasing each character separately."""
    runs = groupby(text or "", lambda char: unicodedata.category(char)[0] in "LMN")
    return [
        "".join(char.lower()[0] for char in run) for is_word, run in runs if is_word
    ]
