from pathlib import Path

import corpus_pipeline
from tests.llm.samples import prose, write_corpus
from tests.support import collect_column
from tillhouse.llm.corpus import read
from tillhouse.sources.staging import get_checkpoint_root, stage


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    passage = "\n".join(prose(n, 20) for n in (501, 502, 503))
    benchmark_text = prose(504, 30)
    long_text = prose(505, 5000)
    # "grumbler" is a synthetic stand-in for a toxic word.
    texts = {n: f"{prose(n)} {'grumbler' * (n < 25)}" for n in range(200)}
    texts |= {
        300: f"{prose(300)} grumbler",
        301: f"{passage}\n{prose(301)}",
        302: f"{prose(302)}\n{passage}",
        303: f"{passage}\n{prose(301)}",
        304: long_text,
        305: f"{long_text} more",
        306: f"{prose(306)} {benchmark_text}",
    }
    sf_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "xx", "web", len(text)) for n, text in texts.items()],
        labels=[(n, 1, int(n < 25)) for n in range(200)],
        benchmark=[(1, benchmark_text)],
    )
    docs = read(spark, sf_dir, "documents")
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_ids_by_stage = [{*range(25), 300}, {303}, {305}, {306}]
    for (_, stage_fn), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = stage(stage_fn(spark, docs, sf_dir))
        remaining_ids = remaining_ids - dropped_ids
        assert docs.dtypes == input_dtypes and collect_column(docs, "doc_id") == sorted(
            remaining_ids
        )
    assert docs.where("doc_id = 302").first() == (
        302,
        prose(302),
        "xx",
        "web",
        len(prose(302)),
    )
    assert (
        set(collect_column(corpus_pipeline.packed(spark, docs, sf_dir), "doc_id"))
        == remaining_ids
    )


def test_handles_edge_cases_and_cleans_up_intermediate_output(spark, odd_corpus_dir):
    existing_paths = set(Path(get_checkpoint_root(spark)).glob("*/*"))
    first_chunks = corpus_pipeline.run(spark, odd_corpus_dir).where("piece = 0")
    assert collect_column(first_chunks, "doc_id") == [
        0,
        *range(3, 10),
        50,
        51,
        2**63 - 1,
        None,
    ]
    assert len(set(Path(get_checkpoint_root(spark)).glob("*/*")) - existing_paths) == 1


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
