"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Two fingerprints within d bits agree on at least one of d + 1 blocks of bits, and
again on one of d + 1 parts of the remaining bits. Fingerprints are dealt out by
these shared bits, and each share is searched with a hierarchical index in Gray
order. A share returns one link for each fingerprint, to the first of its group
there, never all pairs; connected components then join the shares' groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.hamming_index import linked_groups
from quayside.sinks.stores import new_run_folder, write_and_reread

HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority of the hash bits of all word shingles; A-Z count as a-z, only ASCII white space parts words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, code``: the fingerprint of every whole text as a signed long."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "code": np.array(codes, np.int64)})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(scan, "doc_id bigint, code bigint")


def shared_bit_masks(max_distance: int) -> list[int]:
    """Masks of which two 64-bit codes within ``max_distance`` bits agree on at least one."""
    masks = []
    for block in np.array_split(np.arange(64), max_distance + 1):
        rest = np.setdiff1d(np.arange(64), block)
        for part in np.array_split(rest, max_distance + 1):
            masks.append(sum(1 << int(bit) for bit in (*block, *part)))
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(code, first)`` that join all distinct ``code`` values within ``max_distance`` bits."""
    masks = [_signed(mask) for mask in shared_bit_masks(max_distance)]
    shares = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks))))

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within each run of equal ``mask, bits``; a run may span batches."""
        open_run: list[np.ndarray] = []
        open_key = None
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[["mask", "bits"]].to_numpy()
            codes_here = batch["code"].to_numpy().astype(np.uint64)
            starts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            runs = np.split(codes_here, starts)
            found = []
            if open_key == tuple(keys[0]):
                open_run.append(runs.pop(0))
            if runs:
                complete = [np.concatenate(open_run)] if open_run else []
                complete += runs[:-1]
                open_run, open_key = [runs[-1]], tuple(keys[-1])
                found = [linked_groups(run, max_distance) for run in complete if len(run) > 1]
            if found:
                yield _links(found)
        if open_run and sum(map(len, open_run)) > 1:
            yield _links([linked_groups(np.concatenate(open_run), max_distance)])

    dealt = codes.select("code", shares.alias("share")).select("share.*", "code").repartition("mask", "bits")
    return dealt.sortWithinPartitions("mask", "bits").mapInPandas(groups, "code bigint, first bigint").distinct()


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    codes, firsts = (np.concatenate(side).astype(np.int64) for side in zip(*found))
    return pd.DataFrame({"code": codes, "first": firsts})


def _components(codes: DataFrame, max_distance: int, folder: str) -> DataFrame:
    """``codes``, a row for each distinct ``code``, with the ``component`` it is linked to."""
    components = connected_components(fingerprint_links(codes.select("code"), max_distance), folder)
    grouped = codes.join(components, codes["code"] == components["node"], "left")
    return grouped.withColumn("component", F.coalesce("component", "code")).drop("node")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of near-duplicate documents (``doc_id``, ``text``).

    Returns ``doc_id, fingerprint, component_id`` for every row; ``component_id`` is
    the smallest id reachable over fingerprints that differ in at most
    ``max_distance`` bits. Texts without words, null ones included, have fingerprint
    zero and are linked like any other. Repeated rows share a group; a row without
    an id takes its group's smallest id, null if no row of the group has one. Other
    columns are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    coded = write_and_reread(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = write_and_reread(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    grouped = _components(distinct, max_distance, folder)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("code", "component_id")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns are kept. Rows without an id come last; a hash of the text decides
    between rows that share an id, and any one of wholly equal rows stays.
    """
    folder = new_run_folder(docs.sparkSession, "near-copies")

    @F.pandas_udf("bigint")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype=np.int64)

    # Written with their numbers, which a second reading of ``docs`` might deal out otherwise.
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    numbered = numbered.withColumn("code", code(F.coalesce("row.text", F.lit("")))).withColumn("text_hash", F.xxhash64("row.text"))
    rows = write_and_reread(numbered, f"{folder}/rows")
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "text_hash", "number")
    distinct = write_and_reread(rows.groupBy("code").agg(F.min(place).alias("first")), f"{folder}/distinct")
    kept = _components(distinct, max_distance, folder).groupBy("component").agg(F.min("first")["number"].alias("number"))
    dropped = rows.select("number").join(kept.select("number"), "number", "left_anti")
    return rows.join(dropped, "number", "left_anti").select("row.*")
