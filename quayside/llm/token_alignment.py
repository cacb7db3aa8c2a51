"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Where tokens of both end at one offset, the text is
cut into groups, the least stretches that each tokenizer covers with whole tokens. The
shared offsets are found by divide and conquer: in each interval, bisecting one list of
ends for the other's finds the shared end nearest its middle, and both halves are searched
in the same way. All intervals of one depth, over a block of documents, are searched at once.

The tokens that end at a shared offset are linked. Of two such tokens the shorter one's
bytes end the longer one, so the vocabularies alone bound the number of different links: at
most one for each token and each of its suffixes. Their counts over the corpus can
therefore be sent to all tasks, whatever the size of the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.piece_codec import SPACE
from quayside.llm.word_tokens import byte_letters
from quayside.sinks.stores import new_run_folder, write_and_reread

REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40
BLOCK_CHARACTERS = 1 << 20
WORDS_A_TEXT = 500

# No token of either vocabulary crosses from another character to a following space.
_WORD = re.compile(" +[^ ]*")


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose values are in ``b`` too; both rise strictly and end in the same value."""
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), found[0]  # search a[low] to before a[high] of each interval
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle = (low + high) // 2
        up = _nearest(a, b, middle, high, 1)
        missing = up == high
        down = np.where(missing, -1, up)
        down[missing] = _nearest(a, b, middle[missing] - 1, low[missing] - 1, -1)
        cut = np.where(missing, down >= low, True)
        found.append(down[cut])
        # Nothing shared lies between the middle and the cut.
        low, high = (
            np.concatenate((low[cut], up[~missing] + 1)),
            np.concatenate((np.minimum(middle, down)[cut], high[~missing])),
        )
    return np.sort(np.concatenate(found))


def _nearest(a: np.ndarray, b: np.ndarray, at: np.ndarray, stop: np.ndarray, step: int) -> np.ndarray:
    """From each place ``at`` in ``a``, the next one that ``b`` shares, upwards or downwards; ``stop`` if there is none before it."""
    at = at.copy()
    side, back = ("left", 0) if step > 0 else ("right", 1)
    going = np.flatnonzero((stop - at) * step > 0)
    at[(stop - at) * step <= 0] = stop[(stop - at) * step <= 0]
    while len(going):
        own = a[at[going]]
        other = np.searchsorted(b, own, side) - back
        # Below the first end of b there is nothing shared.
        value = np.where(other >= 0, b[other], -1)
        going, value = going[value != own], value[value != own]
        moved = np.searchsorted(a, value, side) - back
        ended = (stop[going] - moved) * step <= 0
        at[going] = np.where(ended, stop[going], moved)
        going = going[~ended]
    return at


class TokenAligner:
    """Encodes texts with a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B) and aligns the tokens.

    Both see a text with a space before it.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        self.tokens = _table({i: bytes(letters.get(c, ord(c)) for c in name) for name, i in self.first.get_vocab().items()}), _table(
            {i: self._piece_bytes(i) for i in range(self.second.vocab_size())}
        )
        self.space = self.second.piece_to_id(SPACE)
        self.sizes = [np.array(list(map(len, tokens))) for tokens in self.tokens]
        # Each id as written within a group and, after all those, at its end.
        self.names = [
            np.array([f"{i}{mark}" for mark in marks for i in range(len(tokens))], object)
            for marks, tokens in zip((",|", ",;"), self.tokens)
        ]
        self.links = possible_links(*self.tokens)
        # Words of late, and those before them, which are forgotten unless they come again.
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.earlier: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.lossy: set[str] = set()

    def _piece_bytes(self, i: int) -> bytes:
        if self.second.is_byte(i):
            return bytes([int(self.second.id_to_piece(i)[3:5], 16)])
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else self.second.id_to_piece(i).replace(SPACE, " ").encode()

    def _ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text; the texts begin with a space."""
        first = [encoding.ids for encoding in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        return first, self.second.encode([text[1:] for text in texts], num_threads=1)  # the model adds the space

    def _learn(self, words: list[str]) -> None:
        """Remember both tokenizers' ids of new words, and which words their tokens don't give again.

        Many words are encoded as one text, which takes far less time than each alone, and the
        ids are cut where the words end. Words of nothing but spaces would run into the next one.
        """
        alone = [word for word in words if word[-1] == " "]
        joined = [word for word in words if word[-1] != " "]
        groups = [joined[at : at + WORDS_A_TEXT] for at in range(0, len(joined), WORDS_A_TEXT)]
        for group, *encoded in zip(groups, *self._ids(["".join(group) for group in groups])):
            data = [word.encode() for word in group]
            cut = [_cut(ids, tokens, size, data) for ids, tokens, size in zip(encoded, self.tokens, self.sizes)]
            if None in cut:
                alone += group
                continue
            for known, ids in zip(self.known, cut):
                known.update(zip(group, ids))
        own, other = (tokens.__getitem__ for tokens in self.tokens)
        for word, a, b in zip(alone, *self._ids(alone)):
            b = b or [self.space]
            if not b"".join(map(own, a)) == word.encode() == b"".join(map(other, b)):
                self.lossy.add(word)
            self.known[0][word], self.known[1][word] = array("I", a).tobytes(), array("I", b).tobytes()

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids of each text; none if it is empty or either's tokens don't give its bytes again."""
        if len(self.known[0]) > REMEMBERED_WORDS // 2:
            self.known, self.earlier = ({}, {}), self.known
            self.lossy.intersection_update(self.earlier[0])
        first, second = self.known
        words = [_WORD.findall(" " + text) if text else [] for text in texts]
        missing = set().union(*words).difference(first)
        again = missing & self.earlier[0].keys()
        for known, earlier in zip(self.known, self.earlier):
            known.update((word, earlier[word]) for word in again)
        new = list(missing - again)
        self._learn(new)
        ids = [
            (b"".join(map(first.__getitem__, own)), b"".join(map(second.__getitem__, own))) if self.lossy.isdisjoint(own) else (b"", b"")
            for own in words
        ]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del first[word], second[word]
                self.lossy.discard(word)
        return ids

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """For each text: both numbers of tokens, the groups as text, and a link for each group.

        Groups read ``a1,a2|b1;a3|b2``; a link is a place in ``self.links``.
        """
        encoded = self.encode(texts)
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in zip(*encoded))
        if not len(a):
            yield from ((0, 0, "", b"") for _ in texts)
            return
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b))]
        cut = shared_ends(*ends)
        cuts = [cut, np.searchsorted(ends[1], ends[0][cut])]
        links = np.searchsorted(self.links, a[cut] << 32 | b[cuts[1]]).astype("<u4")
        # The groups' tokens in writing order, A's before B's, each with the mark that follows it.
        groups, names = [], []
        for ids, last, own in zip((a, b), cuts, self.names):
            closes = np.zeros(len(ids), np.int64)
            closes[last] = 1
            groups.append(2 * (np.cumsum(closes) - closes) + len(groups))
            names.append(own[ids + closes * (len(own) // 2)])
        written = np.concatenate(names)[np.argsort(np.concatenate(groups), kind="stable")].tolist()
        at = group = done = 0
        for first, second in encoded:
            n_a, n_b = len(first) // 4, len(second) // 4
            done += n_a
            until = int(np.searchsorted(cut, done)) if n_a else group
            yield n_a, n_b, "".join(written[at : at + n_a + n_b])[:-1], links[group:until].tobytes()
            at, group = at + n_a + n_b, until


def _table(tokens: dict[int, bytes]) -> list[bytes]:
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _cut(ids: list[int], tokens: list[bytes], sizes: np.ndarray, words: list[bytes]) -> list[bytes] | None:
    """The ids of each word from those of all words together; None if the tokens don't give the words again."""
    if b"".join(map(tokens.__getitem__, ids)) != b"".join(words):
        return None
    own, ends = np.array(ids, "<u4"), np.cumsum(list(map(len, words)))
    token_ends = np.cumsum(sizes[own])
    last = np.searchsorted(token_ends, ends)
    if not np.array_equal(token_ends[last], ends):
        return None
    data, cuts = own.tobytes(), [0, *(4 * last + 4).tolist()]
    return [data[start:end] for start, end in zip(cuts, cuts[1:])]


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """All pairs of tokens of which one ends the other, in order: the first's id in the upper 32 bits, the second's in the lower."""
    pairs = set()
    for longer, shorter, turned in ((first, second, False), (second, first, True)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(shorter):
            if token:
                ids.setdefault(token, []).append(i)
        found = ((i, j) for i, token in enumerate(longer) for at in range(len(token)) for j in ids.get(token[at:], ()))
        pairs.update(j << 32 | i if turned else i << 32 | j for i, j in found)
    return np.array(sorted(pairs), np.int64)


@functools.lru_cache(maxsize=2)
def token_aligner(byte_path: str, piece_path: str) -> TokenAligner:
    """One aligner for each Python worker, with the words it has seen."""
    return TokenAligner(byte_path, piece_path)


def _blocks(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of about ``BLOCK_CHARACTERS`` together, or one longer text alone."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > BLOCK_CHARACTERS:
            yield slice(start, at)
            start, size = at, 0
        size += len(text)
    yield slice(start, len(texts))


def _aligned(docs: DataFrame, byte_path: str, piece_path: str, column: str, shape: Callable[[str], str]) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups``, the groups as ``column`` in the given shape, and ``links``."""
    columns = ["doc_id", "n_a", "n_b", "n_groups", column, "links"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = token_aligner(byte_path, piece_path)
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].tolist()
            for part in _blocks(texts):
                found = aligner.align(texts[part])
                rows = [(i, a, b, len(links) // 4, shape(groups), links) for i, (a, b, groups, links) in zip(ids[part], found)]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(align, f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, {column} string, links binary")


def _link_counts(aligned: DataFrame, links: int) -> np.ndarray:
    """How often the corpus holds each possible link. Each task adds up its own ones first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(links, np.int64)
        for batch in batches:
            for row in batch["links"]:
                np.add.at(n, np.frombuffer(row, "<u4"), 1)
        held = np.flatnonzero(n)
        yield pd.DataFrame({"link": held, "n": n[held]})

    found = aligned.select("links").mapInPandas(count, "link int, n bigint").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(links, np.int64)
    counts[found["link"].to_numpy(np.int64)] = found["n"]
    return counts


def _with_counts(aligned: DataFrame, links: np.ndarray) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``links``."""
    counts, second = _link_counts(aligned, len(links)), links & 0xFFFFFFFF
    highest = np.zeros(second.max() + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[second]))

    @F.pandas_udf("n_links bigint, n_best bigint, count_sum bigint")
    def look_up(rows: pd.Series) -> pd.DataFrame:
        counts, best = shared.value
        own = [np.frombuffer(row, "<u4") for row in rows]
        return pd.DataFrame({"n_links": map(len, own), "n_best": [best[o].sum() for o in own], "count_sum": [counts[o].sum() for o in own]})

    return aligned.withColumn("found", look_up("links")).select("*", "found.*").drop("links", "found")


def _alignment(docs: DataFrame, byte_path: str, piece_path: str, column: str, shape: Callable[[str], str]) -> DataFrame:
    folder = new_run_folder(docs.sparkSession, "token-alignment")
    aligned = write_and_reread(_aligned(docs, byte_path, piece_path, column, shape), f"{folder}/aligned")
    return _with_counts(aligned, token_aligner(byte_path, piece_path).links)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every whole text (``doc_id``, ``text``) under two tokenizers.

    ``byte_path`` names a byte-level BPE file (A), ``piece_path`` a SentencePiece BPE model
    (B). Returns ``doc_id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum``. ``groups``
    lists the ids of each group, A's before B's, as in ``a1,a2|b1;a3|b2``. ``count_sum``
    adds up how often the corpus links each of the text's linked pairs, and ``n_best`` tells
    how many of these are the commonest for their B id.

    A text has no tokens, and zeros throughout, if it is null or empty or if either
    tokenizer's tokens don't give its bytes again. Null and repeated ids are carried along;
    each row counts by itself. Other columns are ignored.
    """
    return _alignment(docs, byte_path, piece_path, "groups", lambda groups: groups)


def alignment_digests(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """As ``align_documents``, with ``groups_sha256`` (empty without tokens) in place of the long ``groups``."""

    def digest(groups: str) -> str:
        return groups and hashlib.sha256(groups.encode()).hexdigest()

    return _alignment(docs, byte_path, piece_path, "groups_sha256", digest)
