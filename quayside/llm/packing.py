"""Best-fit packing of token sequences into training sequences of fixed length.

Documents are tokenized, ended with a separator and cut where they exceed the
sequence length. Packing then runs in supersteps, from the longest pieces to the
shortest. All pieces of one length and all sequences with the same free space are
interchangeable, so a superstep matches whole classes: pieces go to the smallest
free space that holds them (the successor), the n-th piece of a class gets the
n-th sequence of that class, and the sequences move to the class of what is left.

Only the number of pieces of each length reaches the driver: at most
``sequence_length`` numbers, whatever the size of the corpus. The ranks within a
class, and each piece's place, are found by Spark over all pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.word_tokens import word_tokenizer
from quayside.sinks.stores import new_run_folder, write_and_reread

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, task_rank bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int, separator_id: int = 0) -> DataFrame:
    """Pieces of at most ``sequence_length`` tokens of every document's ids.

    ``task`` and ``task_rank`` number the pieces of one length within a task; they
    hold only once the result is written, as rows may be read in another order later.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, seen = word_tokenizer(tokenizer_path).encode, TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([separator_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_length)):
                    part = ids[at : at + 4 * sequence_length]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])
            yield out.astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, PIECES)


def best_fit_plan(counts: dict[int, int], sequence_length: int) -> dict[int, list[tuple[int, int, int]]]:
    """Where the pieces of each length go: ``(first rank, first sequence, offset)`` runs, by rank.

    ``counts`` holds the number of pieces of each length. Piece ``r`` of a run that
    begins at rank ``a`` with sequence ``s`` goes to sequence ``s + r - a``.
    """
    free: dict[int, deque[tuple[int, int]]] = {}  # free space -> runs of sequences (first, how many)
    spaces: list[int] = []
    plan: dict[int, list[tuple[int, int, int]]] = {}
    opened = 0

    def release(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in free:
                free[space] = deque()
                bisect.insort(spaces, space)
            free[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left, runs = 0, counts[length], []
        while left:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                space, first, n = sequence_length, opened, -(-left // (sequence_length // length))
                opened += n
            else:
                space = spaces[at]
                first, n = free[space].popleft()
                if not free[space]:
                    del free[space], spaces[at]
            # A space stays the best fit until no further piece of this length fits.
            each = space // length
            filled, more = min(n, left // each), 0
            if filled < n:
                more = left - filled * each  # pieces for one more sequence, which they don't fill
            for sequences, start, pieces in ((filled, first, each), (1, first + filled, more)):
                for nth in range(pieces if sequences else 0):
                    runs.append((rank, start, sequence_length - space + nth * length))
                    rank, left = rank + sequences, left - sequences
            release(space - each * length, first, filled)
            if more:
                release(space - more * length, first + filled, 1)
            untouched = filled + bool(more)
            release(space, first + untouched, n - untouched)
        plan[length] = runs
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of ``sequence_length`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. A null text counts as empty and is the separator alone;
    a null or repeated ``doc_id`` is carried along, each row being packed by itself;
    an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    pieces = write_and_reread(token_pieces(docs, tokenizer_path, sequence_length), f"{folder}/pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(best_fit_plan(counts, sequence_length))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, at in batch.groupby("length").indices.items():
                first_rank, first_sequence, offsets = np.array(plan.value[length]).T
                rank = batch["rank"].to_numpy()[at]
                run = np.searchsorted(first_rank, rank, side="right") - 1
                sequence[at], offset[at] = first_sequence[run] + rank - first_rank[run], offsets[run]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    ranked = pieces.join(bases, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("task_rank")).alias("rank")
    )
    return ranked.mapInPandas(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
