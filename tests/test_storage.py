from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_column
from tillhouse.concurrency import run_concurrently
from tillhouse.sources.staging import (
    get_checkpoint_root,
    stage,
    stage_result,
    staging_area,
)
from tillhouse.sources.store import TableStore


def test_commit_publishes_tables_atomically(spark, out_dir):
    store = TableStore(spark, out_dir)
    pending_tables = store.write_all({"a": spark.range(2), "b": spark.range(3)})
    assert not TableStore(spark, out_dir).tables
    store.commit(pending_tables, purpose="demo")
    reopened_store = TableStore(spark, out_dir)
    assert [reopened_store.read(name).count() for name in "ab"] == [2, 3]
    assert reopened_store.notes == {"purpose": "demo"}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out_dir):
    writer = TableStore(spark, out_dir)
    writer.replace("t", spark.range(2))
    reader = TableStore(spark, out_dir)
    writer.replace("t", writer.read("t").withColumn("id", F.col("id") + 10))

    assert collect_column(reader.read("t"), "id") == [0, 1]
    assert collect_column(TableStore(spark, out_dir, version=1).read("t"), "id") == [
        0,
        1,
    ]
    assert collect_column(TableStore(spark, out_dir).read("t"), "id") == [10, 11]
    assert writer.unused_folders() == [
        f"{out_dir}/{part}" for part in reader.tables["t"].parts
    ]


def test_failed_write_leaves_previous_version_readable(spark, out_dir):
    store = TableStore(spark, out_dir)
    store.replace("t", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "t", spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
        )
    assert collect_column(TableStore(spark, out_dir).read("t"), "id") == [0, 1, 2]
    assert store.unused_folders() == []


def test_stale_writer_cannot_overwrite_commit(spark, out_dir):
    writer = TableStore(spark, out_dir)
    stale_writer = TableStore(spark, out_dir)
    writer.replace("t", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace("t", spark.range(5))


def test_append_validates_schema_and_drop_ignores_missing_tables(spark):
    store = TableStore(spark)
    store.append("t", spark.range(1))
    assert collect_column(store.append("t", spark.range(2)), "id") == [0, 0, 1]
    with pytest.raises(ValueError, match="cannot add"):
        store.append("t", spark.range(1).toDF("other"))
    store.drop("t", "never_there")
    with pytest.raises(LookupError):
        store.read("t")


def test_staging_area_uses_checkpoint_root_and_cleans_up_on_exit(spark):
    with staging_area(spark):
        staged_dfs = run_concurrently(spark, [lambda: stage(spark.range(3))] * 2)
        files = [
            Path(urlparse(uri).path) for df in staged_dfs for uri in df.inputFiles()
        ]
        assert files and all(
            file.is_relative_to(get_checkpoint_root(spark)) for file in files
        )
    assert not any(file.exists() for file in files)


def test_stage_result_keeps_output_and_deletes_intermediates(spark):
    existing_paths = set(Path(get_checkpoint_root(spark)).glob("*/*"))
    result_df = stage_result(
        spark, lambda: stage(stage(spark.range(9))).where("id < 2")
    )
    assert collect_column(result_df, "id") == [0, 1]
    assert len(set(Path(get_checkpoint_root(spark)).glob("*/*")) - existing_paths) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
