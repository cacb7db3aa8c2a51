"""Tokenizing, packing, classifiers and scans on small texts, most of them made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.language_id import drop_undetermined, fit_language_model, identify_languages
from quayside.llm.packing import best_fit_plan, pack_documents
from quayside.llm.personal_data import personal_data, personal_data_summary
from quayside.llm.piece_codec import encode_documents, encoding_digests
from quayside.llm.queries import documents, held_out, tokenizer_file
from quayside.llm.quality import fit_quality_model, score_quality
from quayside.llm.secret_scan import mask_secrets, ordinary_unevenness, scan_secrets, secret_summary

ODD = [None, "", " ", "  two  spaces ", "a\tb\n\nc", "Été À LA ñandú", "İstanbul Σας", "数字 ½ ²", "<s> </s> ▁x", "\x00\x1c", "it's 've 1234_x__!!", "😀" * 40, "é", "x" * 30_000,
       "a <|endoftext|> b", "<|StartOfText|>c", "<|endoftext|"]


def corpus(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, score double")


def test_pieces_encode_and_decode_like_the_library(spark, sf0001):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    own = random.Random(1)
    mixed = ["".join(own.choices(["a", "the", " ", "   ", "\n", "é", "==", "-", "ing", "中", "▁", "0"], k=30)) for _ in range(300)]
    texts = [*ODD, *mixed, *(r.text for r in documents(spark, sf0001).limit(60).collect())]
    got = {r.doc_id: r for r in encode_documents(corpus(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert (got[i].ids, got[i].decoded) == (" ".join(map(str, ids)), library.decode(ids))
    digest = encoding_digests(corpus(spark, ["a b"]), path).first()
    assert (digest.n_tokens, digest.ids_sha256) == (3, hashlib.sha256(got and " ".join(map(str, library.encode("a b", add_eos=True))).encode()).hexdigest())


def test_packed_pieces_are_the_library_s_tokens(spark, sf0001):
    from tokenizers import Tokenizer

    path, length = tokenizer_file("word_bpe_49k.json"), 256
    library = Tokenizer.from_file(path)
    texts = [*ODD, *(r.text for r in documents(spark, sf0001).collect())]
    rows = pack_documents(corpus(spark, texts), path, length).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    count = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), length)):
            part, r = ids[start : start + length], pieces[i, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
            count += 1
    assert count == len(rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= length
    assert len(sequences) <= 1.02 * sum(sequences.values()) / length + 1


def test_plan_equals_best_fit_decreasing():
    own = random.Random(4)
    for _ in range(50):
        lengths = sorted((own.randint(1, 50) for _ in range(own.randint(1, 80))), reverse=True)
        free = []
        for n in lengths:
            fits = [f for f in free if f >= n]
            free.remove(min(fits)) if fits else None
            free.append((min(fits) if fits else 50) - n)
        plan = best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 50)
        used = set()
        for n, runs in plan.items():
            for (first, sequence, _), after in zip(runs, [*(r[0] for r in runs[1:]), lengths.count(n)]):
                used |= set(range(sequence, sequence + after - first))
        assert len(used) == len(free)


def test_languages_of_unseen_documents(spark, sf001):
    docs = documents(spark, sf001)
    found = identify_languages(docs, fit_language_model(docs, ~held_out())).where(held_out())
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = identify_languages(corpus(spark, ODD), fit_language_model(docs)).collect()
    assert len(odd) == len(ODD)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in odd)
    kept = drop_undetermined(corpus(spark, ODD), fit_language_model(docs))
    assert {tuple(r) for r in kept.collect()} == {(r.doc_id, r.text, "clash", 1.0) for r in odd if r.lang_pred != "und"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert fit_language_model(unlabelled).languages == []


def test_a_text_repeated_very_often_leaves_the_others_of_its_language_to_learn_from(spark):
    own = random.Random(4)
    syllables = {"xa": ["ba", "do", "ki"], "xb": ["ba", "do", "sch"], "xc": ["ri", "mo", "ba"]}  # made-up languages

    def text(lang):
        return " ".join("".join(own.choices(syllables[lang], k=own.randint(1, 4))) for _ in range(30))

    rows = [(text(lang), lang) for lang in syllables for _ in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(100_000).select(F.lit("ri ri mo").alias("text"), F.lit("xb").alias("lang"))
    asked = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(50)], "text string, lang string")
    found = identify_languages(asked, fit_language_model(docs.union(copies)))
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_of_unseen_documents(spark, sf001):
    docs, labels = documents(spark, sf001), spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = fit_quality_model(docs, labels, ~held_out())
    scored = score_quality(docs, model).where(held_out()).join(labels, "doc_id")
    by_label = {r.quality: r.right for r in scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert min(by_label.values()) > 0.9
    assert all(0 <= r.score <= 1 for r in score_quality(corpus(spark, ODD), model).collect())
    copied = docs.union(docs.withColumn("text", F.concat("text", F.lit("!"))))
    assert np.array_equal(fit_quality_model(copied, labels, ~held_out()).weights, model.weights)
    none = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(corpus(spark, ODD), none).collect()} == {0.5}


# Identifiers made up for the test.
PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_known_identifiers_match_a_plain_scan(spark):
    own = random.Random(3)
    parts = ["a@b.com", "@", ".", "x", "1.2.3.4", "256.1.1.1", "007", "4532015112830366", "4532 0151 1283 0366", "+1 (988) 555-2485", "+", "-", " ", "é😀", "c_d@e.f.g", "12", "\n"]
    texts = [*ODD, "7" * 50_000, "a@b" * 9_000, "5 " * 20_000, *("".join(own.choices(parts, k=14)) for _ in range(400))]
    got = {r.doc_id: r for r in personal_data_summary(personal_data(corpus(spark, texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, p) in enumerate(PII.items()) for m in re.finditer(p, text or "") if is_valid(k, m[0]))
        assert got[i].base_sha256 == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest(), text[:80]


def test_contexts_give_away_unseen_numbers(spark):
    texts = [f"You can call me +1 (555) 010-{1000 + i} today" for i in range(12)] + ["Or call me 555/010/7788 tonight", "It costs about 555/010/7788 now"]
    spans = {r.doc_id: r.spans for r in personal_data_summary(personal_data(corpus(spark, texts))).collect()}
    assert spans[12] == "phone_like:11:23" and spans[13] == ""


def test_contexts_with_many_unseen_numbers(spark):
    # numbers made up for the test
    known = [f"{c} +1 (555) 010-{1000 + i} today" for c in ("You can call me", "Please ask for") for i in range(12)]
    unseen = [f"You can call me 555/010/{2000 + i} today" for i in range(20)]
    refuted = [f"Please ask for room{i} today" for i in range(12)] + ["Please ask for 555/010/7788 today"]
    spans = {r.doc_id: r.spans for r in personal_data_summary(personal_data(corpus(spark, known + unseen + refuted))).collect()}
    assert {spans[i] for i in range(24, 44)} == {"phone_like:16:28"}
    assert {spans[i] for i in range(44, 57)} == {""}


def test_secrets(spark):
    own = random.Random(6)
    # keys made up for the test
    keys = [base64.b64encode(own.randbytes(45)).decode() for _ in range(30)]
    names = ["".join(own.choices(["Get", "Http", "Request", "Handler", "Factory", "Value", "Of", "The", "List"], k=8)) for _ in range(400)]
    texts = [f"run {k} now" for k in keys] + [f"call {n} here" for n in names]
    texts += ['passWord="abcdef" AKIA' + "A" * 16 + " " + "0f" * 12, "token: abc", *ODD]
    got = {r.doc_id: r for r in scan_secrets(corpus(spark, texts)).collect()}
    assert sum(bool(got[i].random) for i in range(30)) >= 25
    assert not any(got[i].random for i in range(30, 430))
    summary = {r.doc_id: r for r in secret_summary(scan_secrets(corpus(spark, texts))).collect()}
    assert summary[430].spans == "assign:0:16,access:18:38,hex:39:63"
    assert (summary[431].spans, summary[431].n_assign) == ("", 0)
    docs = corpus(spark, texts)
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert mask_secrets(docs).columns == docs.columns
    assert masked[430] == '[secret]" [secret] [secret]' and masked[431] == "token: abc" and masked[432] is None


def found_keys(spark, texts):
    return sum(bool(r.random) for r in scan_secrets(corpus(spark, texts)).collect())


def test_secrets_where_most_candidates_are_keys(spark):
    own = random.Random(7)
    # keys made up for the test
    texts = [f"send {base64.b64encode(own.randbytes(n)).decode()} to the harbour office" for n in (24, 30, 45) for _ in range(60)]
    assert found_keys(spark, texts) >= 150


def test_secrets_right_after_an_equals_sign(spark):
    own = random.Random(8)
    # keys made up for the test
    names = ["AWS_SECRET_ACCESS_KEY=", "KEY=", "https://example.com/?sig="]
    texts = [f"{name}{base64.b64encode(own.randbytes(30)).decode()}\n" for name in names for _ in range(30)]
    assert found_keys(spark, texts) >= 75


def test_secrets_in_upper_case(spark):
    own = random.Random(9)
    # keys made up for the test
    texts = [f"send {own.randbytes(20).hex().upper()} to the harbour office" for _ in range(60)]
    assert found_keys(spark, texts) >= 50


@pytest.mark.parametrize("operator", [
    personal_data, scan_secrets, mask_secrets, lambda d: pack_documents(d, tokenizer_file("word_bpe_49k.json")),
    lambda d: encode_documents(d, tokenizer_file("piece_bpe_32k.model")),
])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_ordinary_text_is_measured_to_its_end():
    words = "the harbour master reads the list of ships that are due and tells the crews where to moor " * 3
    assert ordinary_unevenness("1 " * 5000) is None
    assert ordinary_unevenness("1 " * 5000 + words) == ordinary_unevenness(words) is not None
