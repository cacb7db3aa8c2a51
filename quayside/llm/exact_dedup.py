"""Exact deduplication that stays even when one text makes up much of the corpus.

Equal texts are combined in three steps, each comparing the full content: within
each task, then within salted shares of a digest group, and last among the few
winners of the shares. No step ever holds a group's rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.stores import new_run_folder, write_and_reread


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """For every document (``doc_id``, ``text``): the row that stays of its equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the
    largest ``doc_id`` stays. A null text counts as empty. Rows that repeat both id
    and text are one document delivered twice: all count in ``group_size`` and all
    are marked alike. Rows without an id stay only if no equal text has an id.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    shares = salted.groupBy("text_sha256", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = shares.groupBy("text_sha256", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    # Texts of one digest would have to differ for these keys to be ambiguous.
    repeated = write_and_reread(
        groups.where("group_size > 1").select("text_sha256", "keep_id", "group_size"),
        f"{new_run_folder(spark, 'exact-dedup')}/groups",
    )
    members = rows.select("doc_id", "text_sha256").join(repeated, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return members.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
