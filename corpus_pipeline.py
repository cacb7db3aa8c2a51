"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept. Stages take and return a table of
documents with its columns unchanged; the last returns each document's place in the
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.language_id import drop_undetermined, fit_language_model
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.packing import pack_documents
from quayside.llm.queries import SEQUENCE_TOKENS, documents, tokenizer_file
from quayside.llm.secret_scan import mask_secrets
from quayside.llm.simhash import drop_near_duplicates
from quayside.sinks.stores import new_run_folder, write_and_reread


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter.

    The model learns from the documents that state their language. Which language it
    predicts decides nothing: the same documents go if none states its language.
    """
    return drop_undetermined(docs, fit_language_model(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that stand in an earlier document, and documents of which nothing is left."""
    return drop_repeated_lines(docs).where("text <> ''")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most three bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; every document stays."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_credentials),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, each one's result written and read again."""
    docs, folder = documents(spark, sf_dir), new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reread(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
