"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: ``docs`` is the previous stage's output, and ``sf_dir``
holds the ``documents``, ``labels`` and ``benchmark`` tables. All but the last return documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jobs import build_packing_plan, train_toxicity_model
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.sources.staging import stage_result


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, read(spark, sf_dir, "labels")))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line passages, keeping the first, and drop documents emptied as a result.

    ``n_chars`` is recomputed, and is null when the text is null.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest ID. Texts with no words form a group."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence. A null or empty text counts as one token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory and read by the next stage.
    It is deleted as soon as the next stage has written its own output.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 1:
            docs = read(spark, sf_dir, "documents")
        else:
            docs = stage_result(spark, partial(run_stages, num_stages - 1))
        _, stage_fn = STAGES[num_stages - 1]
        return stage_fn(spark, docs, sf_dir)

    return stage_result(spark, partial(run_stages, len(STAGES)))
