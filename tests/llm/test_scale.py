"""Tests for the physical plan properties that let the operators scale to a large corpus."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from tillhouse.llm import jobs
from tillhouse.llm.fingerprints import with_near_counts
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_dedup import find_near_duplicate_groups


@pytest.mark.parametrize(
    "job", [jobs.token_counts, jobs.toxicity_scores, jobs.quality_scores]
)
def test_scoring_plan_has_one_python_eval_and_no_shuffle(spark, corpus_dir, job):
    plan = get_executed_plan(job(spark, corpus_dir))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == ["doc_id", "text"]
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_line_dedup_uses_shuffled_hash_join_without_broadcast_or_sort(
    spark, corpus_dir
):
    plan = get_executed_plan(jobs.line_dedup(spark, corpus_dir))
    assert "ShuffledHashJoin" in plan and not re.search("Broadcast|Sort|Python", plan)


def test_dedup_handles_heavily_duplicated_text(spark):
    text = F.when(F.col("id") % 3 == 0, "one\nand the\nsame").otherwise(
        F.col("id").cast("string")
    )
    docs_df = (
        spark.range(0, 90_000, numPartitions=4)
        .select("id", text)
        .toDF("doc_id", "text")
    )
    assert (
        find_near_duplicate_groups(docs_df).where("component_id = 0").count() == 30_000
    )
    assert drop_repeated_lines(docs_df).count() == 60_001


def test_near_counts_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fingerprint = F.when(F.col("doc_id") % 10 > 0, 0).otherwise(F.xxhash64("doc_id"))
    doc_ids_df = spark.range(0, 30_000, numPartitions=8).toDF("doc_id")
    counts_df = with_near_counts(doc_ids_df.withColumn("fingerprint", fingerprint))
    assert "skew=true" in get_executed_plan(counts_df)
