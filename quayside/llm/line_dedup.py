"""Repeated runs of lines, found by winnowing and deleted after their first occurrence.

Each document is a sequence of lines; those without a word don't count. The shortest
stretch of lines from each line with at least ``sure_words`` words is a window, and every
stretch with at least ``block_words`` a block. Of the blocks within a window the one with
the smallest hash is its fingerprint, so equal windows have equal fingerprints, and
neighbouring windows mostly share one. Most fingerprints occur once, which rules out all
windows that have them.

The windows left are joined to their first occurrence. Any repeated run of ``sure_words``
words or more is the union of repeated windows, so a match is extended both ways as far as
the run goes. Shorter runs stay: a licence line or a heading that many documents share. What
gets deleted always stands at an earlier place too, so one copy of every line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sinks.stores import new_run_folder, write_and_reread

# A fingerprint or window that very many documents share is spread over so many tasks.
SHARES = 16
ROWS_AT_ONCE = 100_000

_WINDOWS = "doc string, lo int, hi int, fresh boolean, mark bigint, high bigint, low bigint"


def _hashes(lines: list[str]) -> bytes:
    """128 bits for each line."""
    import xxhash

    return b"".join([xxhash.xxh3_128_digest(line) for line in lines])


def _stretch_ends(words: np.ndarray, least: int) -> list[int]:
    """For each line, the end of the shortest stretch from it with ``least`` words; past the last line where there is none."""
    total = np.concatenate(([0], np.cumsum(words)))
    return np.searchsorted(total, total[:-1] + least).tolist()


def line_windows(text: str, block_words: int, sure_words: int) -> Iterator[tuple[int, int, bool, int, bytes]]:
    """``lo, hi, fresh, mark, hash`` of every window of a text, in order.

    ``hi`` is past the last line, and ``mark`` the fingerprint; ``fresh`` tells whether it is
    at another place than that of the window before.
    """
    import xxhash

    lines = text.split("\n")
    counts = np.array([len(line.split()) for line in lines])
    numbers = np.flatnonzero(counts).tolist()
    raw, words, n = _hashes([lines[i] for i in numbers]), counts[numbers], len(numbers)
    block_end, window_end = _stretch_ends(words, block_words), _stretch_ends(words, sure_words)
    recent: list[tuple[int, int]] = []  # blocks whose hashes rise, as later smaller ones replace the rest
    first = last = 0
    before = -1
    for i in range(n):
        if window_end[i] > n:
            break
        while last < n and block_end[last] <= window_end[i]:
            mark = xxhash.xxh3_64_intdigest(raw[16 * last : 16 * block_end[last]])
            while len(recent) > first and recent[-1][0] >= mark:
                recent.pop()
            recent.append((mark, last))
            last += 1
        while recent[first][1] < i:
            first += 1
        mark, place = recent[first]
        yield numbers[i], numbers[window_end[i] - 1] + 1, place != before, mark, xxhash.xxh3_128_digest(raw[16 * i : 16 * window_end[i]])
        before = place


def _scan(docs: DataFrame, block_words: int, sure_words: int) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, found = [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                own = list(line_windows(text, block_words, sure_words))
                docs += [doc] * len(own)
                found += own
                if len(found) >= ROWS_AT_ONCE:
                    yield table(docs, found)
                    docs, found = [], []
            yield table(docs, found)

    def table(docs: list[str], found: list[tuple]) -> pd.DataFrame:
        lo, hi, fresh, mark, window = zip(*found) if found else [()] * 5
        halves = np.frombuffer(b"".join(window), "<i8").reshape(-1, 2)
        return pd.DataFrame({
            "doc": np.array(docs, object), "lo": np.array(lo, np.int32), "hi": np.array(hi, np.int32), "fresh": np.array(fresh, bool),
            "mark": np.array(mark, np.uint64).view(np.int64), "high": halves[:, 0], "low": halves[:, 1],
        })

    return docs.mapInPandas(scan, _WINDOWS)


def repeated_runs(docs: DataFrame, block_words: int = 25, sure_words: int = 50) -> DataFrame:
    """``doc, lo, hi``: stretches of lines that stand earlier too, of documents ``doc, text``; they may overlap.

    Documents come in the order of ``doc``; each value should name one text.
    """
    folder = new_run_folder(docs.sparkSession, "line-dedup")
    windows = write_and_reread(_scan(docs, block_words, sure_words), f"{folder}/windows")
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    marks = windows.where("fresh").groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark", shares)
    shared = windows.withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(SHARES)).cast("int")).join(marks, ["mark", "share"], "left_semi")
    shared = write_and_reread(shared.select("doc", "lo", "hi", "high", "low", "share"), f"{folder}/shared")
    firsts = shared.groupBy("high", "low").agg(F.min(F.struct("doc", "lo")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = shared.join(firsts.select("high", "low", "first", shares), ["high", "low", "share"]).where(F.struct("doc", "lo") != F.col("first"))
    return later.select("doc", "lo", "hi")


@F.pandas_udf(T.StringType())
def _without_runs(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the lines from each start to before its end; null where there is no text."""

    def cut(text: str, lo: np.ndarray, hi: np.ndarray) -> str:
        lines = text.split("\n")
        depth = np.zeros(len(lines) + 1, np.int64)
        np.add.at(depth, lo, 1)
        np.add.at(depth, hi, -1)
        return "\n".join([lines[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()])

    return pd.Series([None if text is None else cut(text, lo, hi) for text, lo, hi in zip(texts, starts, ends)], dtype=object)


# Otherwise Spark cuts every text again, in another Python worker, for a condition on the result.
_without_runs = _without_runs.asNondeterministic()


def drop_repeated_lines(docs: DataFrame, block_words: int = 25, sure_words: int = 50) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any other columns) without runs of lines that stand earlier too.

    Earlier means in a document with a smaller id, or before in the same document;
    documents without an id come last. All rows and columns are kept; a text that is
    wholly repeated becomes empty. Rows that repeat both id and text are one document
    and are treated alike; rows that share an id alone are different documents. A null
    text stays null. Lines end at a line feed.
    """
    # Ids as text of one length, so that they sort as numbers, negative ones too.
    place = (F.col("row.doc_id").cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string")
    key = F.concat_ws(":", F.coalesce(F.lpad(place, 20, "0"), F.lit("~")), F.hex(F.xxhash64("row.text")))
    packed = docs.select(F.struct("*").alias("row")).withColumn("doc", key)
    texts = packed.select("doc", F.col("row.text").alias("text")).where("text is not null")
    # Rows that repeat id and text give each run several times.
    runs = repeated_runs(texts, block_words, sure_words).groupBy("doc", "lo").agg(F.max("hi").alias("hi"))
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("runs"))
    joined = packed.join(runs, "doc", "left")
    repeated = F.col("runs").isNotNull()
    cut = _without_runs(F.when(repeated, F.col("row.text")), F.col("runs.lo"), F.col("runs.hi"))
    text = F.when(repeated, cut).otherwise(F.col("row.text"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
