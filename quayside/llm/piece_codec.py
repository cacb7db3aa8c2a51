"""Encoding and decoding with a SentencePiece BPE model, in time linear in the text.

BPE keeps a boundary between two neighbouring tokens or not whatever stands around
them, so the encoding of every prefix of a text ends in exactly one possible token.
An automaton over the vocabulary lists the tokens that end at each position; the one
that can follow the last token of the prefix before it is stored in a table. The
ids are read from that table backwards.

No token crosses from a letter to a following space, so texts are encoded word by
word, and each Python worker remembers the words it has seen.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_LENGTH = 40

SPACE = "▁"  # stands for a space within the vocabulary
_WORD = re.compile(" +[^ ]*")


class PieceCodec:
    """Encodes to and decodes from the ids of a BPE model with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.end_id = model.eos_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.automaton = ahocorasick.Automaton()
        for i, text in self.text.items():
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[str, str]] = {}

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives just these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            first, second = self.text[left], self.text[right]
            parts = list(first + second)
            while len(parts) > 1:
                scores = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
                best = max((s for s in scores if s is not None), default=None)
                if best is None:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = parts == [first, second]
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word together with the spaces before it."""
        last: list[int] = [-1] * (len(word) + 1)  # -1: the text's start or a character without a token
        for end, (token, length) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before < 0 or self._stays_apart(before, token):
                    last[end + 1] = token
        ids: list[int] = []
        at = len(word)
        while at:
            if (token := last[at]) >= 0:
                ids.append(token)
                at -= len(self.text[token])
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
        return ids[::-1]

    def decode_word(self, ids: list[int]) -> str:
        """Text of ids, runs of byte tokens read as UTF-8."""
        parts = [self.text[i].encode() if i in self.text else bytes([self.byte_of[i]]) for i in ids]
        return b"".join(parts).decode("utf-8", "replace")

    def _word(self, word: str) -> tuple[str, str]:
        ids = self.encode_word(word)
        text = self.decode_word(ids)
        found = " ".join(map(str, ids)), word if text == word else text
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def round_trip(self, text: str) -> tuple[str, str]:
        """The ids of a text, as decimals joined by spaces with the end id last, and the decoded ids."""
        known, new = self.words.get, self._word
        words = _WORD.findall(" " + text.replace(SPACE, " ")) if text else []
        found = [known(w) or new(w) for w in words]
        ids = [ids for ids, _ in found]
        ids.append(str(self.end_id))
        return " ".join(ids), "".join([part for _, part in found])[1:]


@functools.lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each Python worker, with the words it has seen."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every whole text (``doc_id``, ``text``): ``doc_id, ids, decoded``.

    ``ids`` is a string of decimals joined by spaces, ending in the end id. A null
    text counts as empty: the end id alone. Null and repeated ids are carried along.
    """
    return _round_trips(docs, model_path, lambda ids, text: (ids, text), "doc_id bigint, ids string, decoded string")


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """As ``encode_documents``, with ``n_tokens, ids_sha256, decoded_sha256`` in place of the long strings."""

    def digest(ids: str, text: str) -> tuple[int, str, str]:
        return ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _round_trips(docs, model_path, digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _round_trips(docs: DataFrame, model_path: str, shape, schema: str) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model_path)
        for batch in batches:
            rows = [(i, *shape(*codec.round_trip(text))) for i, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, schema)
