import os

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, write_corpus


@pytest.fixture(scope="session")
def corpus_dir():
    """A realistic corpus of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """An edge-case corpus whose tables contain nulls, duplicates and conflicting records."""
    languages = ["aa", "bb", None]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[(*row, languages[i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)],
        labels=[
            *((doc_id, 1, i % 2) for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)),
            *((3, None, None), (4, 0, 1), (777, 1, 1)),
        ],
        benchmark=[(1, None), (2, ""), (None, prose(51)), *[(3, prose(54))] * 2],
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
