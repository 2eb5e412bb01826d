"""Entry points that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import in_fold, read
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.extraction import extract_articles
from tillhouse.llm.fingerprints import weighted_simhash, with_near_counts
from tillhouse.llm.hamming import as_hex
from tillhouse.llm.language import fit_languages, identify_languages
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.near_dedup import find_near_duplicate_groups
from tillhouse.llm.packing import assemble_sequences, tokenise_and_chunk, pack_pieces
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.token_counts import count_tokens, read_pieces
from tillhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tillhouse.sources.staging import stage

# Default public tokenizer vocabularies, located in TOKENIZER_DIR.
BYTE_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"

# Held-out splits for model evaluation, as (fold, number of folds).
HELD_OUT, QUALITY_HELD_OUT = (0, 5), (2, 4)

QUALITY_THRESHOLD = 0.7


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line spans that occurred earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences and its checksum."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_file)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack the ids into sequences of at most 2048 tokens."""
    docs = read(spark, data_dir, "documents")
    return assemble_sequences(
        pack_pieces(
            tokenise_and_chunk(docs, tokenizer_file or _get_tokenizer_path(BYTE_BPE))
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read(spark, data_dir, "labels"))
    )
    return scored.select(*_prediction_columns(HELD_OUT, THRESHOLD), "terms")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(*HELD_OUT)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count and log probability under a unigram model."""
    pieces = read_pieces(model_file or _get_tokenizer_path(SENTENCE_PIECES))
    counts = count_tokens(read(spark, data_dir, "documents"), pieces)
    return counts.select("doc_id", "n_tokens", "log_probability")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 3.
    """
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents and spans that share 11 of 13 consecutive words with a benchmark item."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_overlap_words", "overlaps")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using the DOM paths learned for its host."""
    articles = extract_articles(read(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", length, "path")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the positive labels."""
    docs, labels = (read(spark, data_dir, table) for table in ("documents", "labels"))
    positives = labels.where((F.col("quality") == 1) & ~in_fold(*QUALITY_HELD_OUT))
    scored = score_quality(docs, fit_quality(docs, positives))
    return scored.select(*_prediction_columns(QUALITY_HELD_OUT, QUALITY_THRESHOLD))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's weighted SimHash and count the others within Hamming distance 3."""
    docs = read(spark, data_dir, "documents")
    fingerprints = stage(docs.select("doc_id", weighted_simhash().alias("fingerprint")))
    return with_near_counts(fingerprints).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the held-out fold."""
    return fit_toxicity(docs, labels.where(~in_fold(*HELD_OUT)))


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the packed chunks of ``docs``, with a checksum in place of their token ids."""
    chunks = tokenise_and_chunk(docs, tokenizer_file or _get_tokenizer_path(BYTE_BPE))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"name a tokenizer's file, or set TOKENIZER_DIR to a folder with {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _prediction_columns(
    held_out: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", in_fold(*held_out).alias("held_out"), "score", predicted]
