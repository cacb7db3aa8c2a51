"""Finding the licences that texts name, with a positional index of rare words.

Each known statement is indexed under those of its words that the fewest documents of the
corpus hold, with their positions. A document's words are looked up in that index. Every
hit tells where the statement would have to begin; the statement's other indexed words
must stand at their places from there, and its key phrases must stand within it.

All of this is done within each document's row by SQL functions, so the corpus is not
shuffled, and the work on a text grows with its length alone.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.license_texts import PHRASES, STATEMENTS

INDEXED_WORDS = 6
LEAST_SHARE = 0.6  # of a statement's indexed words that must stand at their places
SLACK = 4  # words that may have been put into a statement

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_APART = 1 << 32  # more words than any text has, so places of different statements never meet
_TEMPLATES = (
    "array<struct<label:string,phrase:boolean,length:int,least:double,"
    "words:array<struct<word:string,at:int>>,keys:array<string>>>"
)
_INDEX = "map<string,array<struct<template:bigint,at:int>>>"
_FOUND = "array<struct<start:bigint,label:string,phrase:boolean,share:double>>"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _split(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def document_counts(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """How many documents hold each of ``words``, without those that none holds."""
    wanted = F.array(*map(F.lit, sorted(words)))
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), wanted)).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # a row for each word at most


def _rare_word_index(listed: list[tuple[str, list[str], list[str], bool]], counts: dict[str, int]) -> tuple[list, dict]:
    """What must stand where for each statement, and for each rare word its statements and places in them.

    Statements with a mandatory word that no document holds are left out.
    """
    templates, index = [], {}
    for label, words, keys, phrase in listed:
        if not all(word in counts for key in keys for word in key.split()):
            continue
        rare = sorted((counts[word], word, at) for at, word in enumerate(words) if word in counts)
        least, checked = (1.0, rare) if phrase else (LEAST_SHARE, rare[:INDEXED_WORDS])
        # Of so many words one must be in its place if enough of all are.
        for _, word, at in checked[: len(checked) - math.ceil(least * len(checked)) + 1]:
            index.setdefault(word, []).append({"template": len(templates), "at": at})
        places = [{"word": word, "at": at} for _, word, at in checked]
        templates.append({"label": label, "phrase": phrase, "length": len(words), "least": least, "words": places, "keys": keys})
    return templates, index


def _constant(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _matches(words: Column, templates: list[dict], index: dict[str, list]) -> Column:
    """Every statement and phrase found in an array of words, in the order of their places."""
    known, places = _constant(templates, _TEMPLATES), _constant(index, _INDEX)

    def begins(at: Column) -> Column:
        """Where each statement would begin if the word at ``at`` is its own."""
        return F.transform(places[F.get(words, at)], lambda p: p["template"] * _APART + at + _APART // 2 - p["at"])

    def checked(place: Column) -> Column:
        start = place % _APART - _APART // 2
        own = F.get(known, (place / _APART).cast("int"))
        standing = F.filter(own["words"], lambda w: F.get(words, (start + w["at"]).cast("int")) == w["word"])
        return F.struct(
            own["label"].alias("label"), own["phrase"].alias("phrase"), start.alias("start"),
            (F.size(standing) / F.size(own["words"])).alias("share"), own["least"].alias("least"),
            own["length"].alias("length"), own["keys"].alias("keys"),
        )

    def whole(match: Column) -> Column:
        """Whether enough words stand at their places, and the key phrases within reach."""
        first = F.greatest(match["start"] - SLACK, F.lit(0))
        stretch = F.slice(words, (first + 1).cast("int"), match["length"] + 2 * SLACK)
        text = F.concat(F.lit(" "), F.array_join(stretch, " "), F.lit(" "))
        keys = F.forall(match["keys"], lambda key: F.contains(text, F.concat(F.lit(" "), key, F.lit(" "))))
        return (match["share"] >= match["least"]) & (match["phrase"] | keys)

    hits = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda at: F.get(words, at).isin(*index))
    found = F.filter(F.transform(F.array_distinct(F.flatten(F.transform(hits, begins))), checked), whole)
    found = F.transform(found, lambda m: F.struct(*(m[name].alias(name) for name in ("start", "label", "phrase", "share"))))
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, index))), F.array_sort(found))


def scan_licenses(
    docs: DataFrame, statements: list[tuple[str, str, list[str]]] = STATEMENTS, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """``docs`` (``text``, any other columns) with ``n_words`` and ``licenses``, replacing columns of these names.

    ``statements`` are ``(label, text, key phrases)``; ``phrases`` give a label wherever their
    words stand together. ``licenses`` lists every place found by ``start``, the number of
    words before it (negative where a statement's beginning is cut off), with ``label``,
    ``phrase`` (whether a phrase or a statement was found) and ``share``, the part of the
    statement's rare words that stand at their places.

    Null and empty texts have no words and name no licence. All rows and columns are kept.
    """
    listed = [(label, _split(text), keys, False) for label, text, keys in statements]
    listed += [(label, _split(text), [text], True) for label, text in phrases.items()]
    counts = document_counts(docs, {word for _, words, _, _ in listed for word in words})
    templates, index = _rare_word_index(listed, counts)
    none = F.array().cast(_FOUND)
    packed = docs.drop("n_words", "licenses").select(F.struct("*").alias("row"))
    split = packed.withColumn("words", words_of(F.col("row.text")))
    found = F.coalesce(_matches(F.col("words"), templates, index), none) if index else none
    return split.select("row", F.size("words").cast("bigint").alias("n_words"), found.alias("licenses")).select("row.*", "n_words", "licenses")


def license_summary(scanned: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of ``scan_licenses``' result.

    The number of phrases, the places of the first and last one, and the labels that
    phrases alone and all finds give. ``score`` is the highest share found, or 0.
    """
    phrases = F.filter("licenses", lambda m: m["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return scanned.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"),
    )
