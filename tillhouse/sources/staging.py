"""Materialize intermediate results as Parquet on the cluster's shared storage.

A staged result is computed once, survives executor loss and has accurate size statistics, so
Spark broadcasts it only if it is actually small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import TemporaryFolder

_staging_area: ContextVar[TemporaryFolder | None] = ContextVar(
    "staging_area", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder on shared storage that is deleted when the session ends."""
    return TemporaryFolder(spark, get_checkpoint_root(spark))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for all data staged within the block, and delete it on exit."""
    folder = create_scratch_folder(spark)
    token = _staging_area.set(folder)
    try:
        yield folder.path
    finally:
        _staging_area.reset(token)
        folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Outside a staging area, the files are kept until the session ends.
    """
    return _stage_to_folder(
        _staging_area.get() or create_scratch_folder(rows.sparkSession), rows
    )


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_fn`` and delete any intermediate data it staged."""
    folder = _staging_area.get() or create_scratch_folder(spark)
    with staging_area(spark):
        return _stage_to_folder(folder, build_fn())


def _stage_to_folder(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
