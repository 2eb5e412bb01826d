import subprocess
import sys
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.samples import EDGE_CASE_ROWS
from tillhouse.cli import jobs as list_jobs
from tillhouse.llm import jobs
from tillhouse.llm.words import split_words


@pytest.mark.parametrize("job", list_jobs(["llm.jobs"]).values())
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "job, fold, folds, threshold",
    [
        (jobs.toxicity_scores, 0, 5, 0.5),
        (jobs.language_id, 0, 5, None),
        (jobs.quality_scores, 2, 4, 0.7),
    ],
)
def test_models_train_and_score_on_edge_cases(
    spark, odd_corpus_dir, job, fold, folds, threshold
):
    scored = job(spark, odd_corpus_dir).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in scored:
        assigned_fold = zlib.crc32(str(row.doc_id).encode()) % folds
        assert row.held_out == (row.doc_id is not None and assigned_fold == fold)
        assert 0 <= row.score <= 1
        assert threshold is None or row.predicted == (row.score >= threshold)


def test_pickled_task_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(
        lambda: split_words(pa.array(["Two words"])).distinct
    )
    script = "import pickle, sys; sys.modules['tillhouse'] = None\n"
    script += "print(pickle.load(sys.stdin.buffer)())"
    worker = subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, capture_output=True
    )
    assert worker.stdout.strip() == b"[b'two', b'words']"
