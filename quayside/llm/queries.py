"""The corpus operators applied to the ``documents``, ``labels`` and ``embeddings`` tables of a folder.

Each function takes a session and the folder, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.fill_in_middle import fill_in_middle, original_text
from quayside.llm.language_id import fit_language_model, identify_languages
from quayside.llm.license_scan import license_summary, scan_licenses
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.nearest import nearest_neighbours
from quayside.llm.packing import pack_documents
from quayside.llm.personal_data import personal_data, personal_data_summary
from quayside.llm.piece_codec import encoding_digests
from quayside.llm.quality import fit_quality_model, score_quality
from quayside.llm.secret_scan import scan_secrets, secret_summary
from quayside.llm.simhash import simhash_groups
from quayside.llm.token_alignment import alignment_digests
from quayside.sources.tables import table_path

SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of the documents, which no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, so that they can be removed before training."""
    return secret_summary(scan_secrets(documents(spark, folder)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens with little padding."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the passages that stand in an earlier one."""
    return drop_repeated_lines(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be good text, learned from the labelled ones."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    scored = score_quality(docs, fit_quality_model(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with the same text stays."""
    return exact_duplicates(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from those that state theirs."""
    docs = documents(spark, folder)
    found = identify_languages(docs.select("doc_id", "text"), fit_language_model(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds emails, addresses, card and phone numbers."""
    return personal_data_summary(personal_data(documents(spark, folder)))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    return encoding_digests(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles that differ in at most three bits."""
    return simhash_groups(documents(spark, folder), shingle_words=3, max_distance=3)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in each document."""
    return alignment_digests(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document as rearranged for learning to fill in a middle, and of the text restored from that."""
    moved = fill_in_middle(documents(spark, folder))
    restored = original_text(F.col("text"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def licenses_named(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where, so that texts can be chosen by their terms."""
    return license_summary(scan_licenses(documents(spark, folder)))
