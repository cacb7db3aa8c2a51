"""Token alignment, fill-in-the-middle and licence scans against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import token_alignment
from quayside.llm.fill_in_middle import fill_in_middle, original_text
from quayside.llm.license_scan import license_summary, scan_licenses
from quayside.llm.license_texts import PHRASES
from quayside.llm.queries import documents, tokenizer_file
from quayside.llm.token_alignment import align_documents, alignment_digests, shared_ends
from quayside.llm.word_tokens import byte_letters

ODD = [None, "", " ", "  two  spaces ", "a\tb\n\nc \r\n", "Été À LA ñandú", "数字 ½ ²", "<s> </s> ▁x", "\x00\x1c", "😀" * 40,
       "x" * 30_000, "<|endoftext|> a <|endoftext|>b", " " * 500 + "a", "a <P> b", "a < P> <M", " a\x85 b"]


def mixed(parts: list[str], n: int, seed: int) -> list[str]:
    own = random.Random(seed)
    return ["".join(own.choices(parts, k=own.randint(1, 40))) for _ in range(n)]


def corpus(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "clash", 1.0, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, form string, found double, n int, words int")


def test_shared_ends_are_the_intersection():
    own = np.random.default_rng(5)
    for _ in range(500):
        last = int(own.integers(1, 80))
        a, b = (np.append(np.flatnonzero(own.random(last) < own.random()), last) for _ in range(2))
        assert a[shared_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()


def plain_alignment(first, second, text):
    """Numbers of tokens, groups and links by the libraries' own tokens, or None."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    encoded = first.encode(f" {text}", add_special_tokens=False)
    a = [bytes(letters.get(c, ord(c)) for c in token) for token in encoded.tokens]
    ids = second.encode(text)
    b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if not text or b"".join(a) != f" {text}".encode() or b"".join(b) != f" {text}".encode():
        return None
    ends = {sum(map(len, a[: i + 1])): i for i in range(len(a))}
    groups, links, at, last_a, last_b = [], [], 0, 0, 0
    for j, token in enumerate(b):
        at += len(token)
        if at in ends:
            i = ends[at]
            groups.append(",".join(map(str, encoded.ids[last_a : i + 1])) + "|" + ",".join(map(str, ids[last_b : j + 1])))
            links.append((encoded.ids[i], ids[j]))
            last_a, last_b = i + 1, j + 1
    return len(a), len(b), ";".join(groups), links


def test_tokens_align_like_the_libraries_tokens(spark, sf0001):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    texts = [t for t in ODD if len(t or "") < 1000]
    texts += mixed(["a", "the", " ", "   ", "\n", "é", "==", "ing", "中", "▁", "0", "'s", "　", "<|endoftext|>"], 400, 3)
    texts += [r.text[:3000] for r in documents(spark, sf0001).limit(40).collect()] * 2
    plain = [plain_alignment(first, second, text or "") for text in texts]
    counts = Counter(link for p in plain if p for link in p[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = align_documents(corpus(spark, texts), *paths).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_a, n_b, groups, links = plain[r.doc_id] or (0, 0, "", [])
        sums = sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links)
        assert tuple(r)[1:] == (n_a, n_b, len(links), groups, len(links), *sums)
    digests = {r.doc_id: r.groups_sha256 for r in alignment_digests(corpus(spark, texts), *paths).collect()}
    assert all(digests[r.doc_id] == (r.groups and hashlib.sha256(r.groups.encode()).hexdigest()) for r in rows)
    assert align_documents(corpus(spark, texts).limit(0), *paths).collect() == []


def plain_middle(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    start, end = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, start), (start, end), (end, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_recurring_words_are_encoded_once(monkeypatch):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    texts = [f"often {n}  " + " ".join(f"w{n}x{i}" for i in range(10)) + " " * (n % 4) for n in range(20)]
    together = token_alignment.TokenAligner(*paths).encode(texts)
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 40)
    aligner, learnt = token_alignment.TokenAligner(*paths), Counter()
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (learnt.update(words), learn(words)))
    assert [aligner.encode([text])[0] for text in texts] == together
    assert learnt[" often"] == 1 and len(aligner.known[0]) + len(aligner.earlier[0]) < 80


def test_texts_are_rearranged_and_restored(spark):
    texts = ODD * 5 + mixed(["a", "é", " ", "\n", "\t\t", "😀", "<", "P>", "<S>", ">", "word"], 500, 8)
    moved = fill_in_middle(corpus(spark, texts))
    assert moved.columns == ["doc_id", "text", "found", "words", "n", "form", "prefix_chars", "middle_chars"]
    rows = moved.withColumn("back", original_text(F.col("text"), F.col("form"))).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == plain_middle(r.doc_id, text)
        assert r.back == text
    without_id = corpus(spark, ["a b c"] * 3).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert len({tuple(r) for r in fill_in_middle(without_id).collect()}) == 1
    assert fill_in_middle(corpus(spark, texts).limit(0)).collect() == []


# Statements in usual wordings, one with a word put in and one that breaks off.
NAMED = {
    "mit": "x 1\n# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    " files (the \"Software\"), to deal in the Software without restriction, including",
    "apache-2.0": "Licensed under the Apache\n * License, Version 2.0 (the \"License\");",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "cc-by,cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "agpl,gpl": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either",
    "": "the mit licence of apache, released and permitted under license version 2",
}


def test_licences_are_found_and_phrases_counted(spark):
    texts = [*NAMED.values(), *ODD, *mixed([f"{w}{s}" for w in ("all", "Rights", "RESERVED", "cc", "by", "general", "public", "license", "é", "x1")
                                            for s in (" ", "-", ".\n")], 600, 2)]
    rows = license_summary(scan_licenses(corpus(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        assert tuple(r)[1:6] == (len(words), len(found), min(starts, default=None), max(starts, default=None), labels)
        assert set(labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    by_id = {r.doc_id: r.labels for r in rows}
    assert [by_id[i] for i in range(len(NAMED))] == list(NAMED)
    nothing = license_summary(scan_licenses(corpus(spark, [None, "no such thing"]))).collect()
    assert {(r.labels, r.score) for r in nothing} == {("", 0.0)}
    assert scan_licenses(corpus(spark, texts).limit(0)).collect() == []
