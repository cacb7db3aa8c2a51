"""The corpus pipeline over small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Names that the operators use for columns of their own.
CLASHING = ["row", "found", "score", "lang_pred", "doc", "runs", "component_id", "dropped_id", "code", "known", "length"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)


def words(own: random.Random, n: int) -> str:
    return " ".join("".join(own.choices("abcdefghijklmnoprstuvw", k=own.randint(3, 9))) for _ in range(n))


def written(spark, folder, texts) -> str:
    rows = [(i, t, lang, None, None, *CLASHING) for i, t, lang in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_each_stage_on_odd_rows(spark, tmp_path):
    own = random.Random(2)
    passage, original = words(own, 70), words(own, 400)
    texts = [
        (1, f"{words(own, 60)}\n{passage}\n{words(own, 60)}", "xx"),
        (2, f"{words(own, 60)}\n{passage}\n{words(own, 60)}", "xx"),
        (3, original, "xx"),
        (4, original.replace(" ", "  ", 3), None),  # the same words, so the same fingerprint
        (5, f"{words(own, 80)} password=hunter2hunter2 {words(own, 80)}", "yy"),  # a password made up for the test
        (6, None, "xx"), (7, "", None), (8, "12 34 !?", "yy"),
        (9, words(own, 30_000), "yy"), (9, "another text of the same id", None),
        (10, "short", "xx"), (10, "short", "xx"), (None, "a text without an id", None),
    ]
    folder = written(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), SCHEMA)
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert all(tuple(r)[5:] == tuple(CLASHING) for r in kept[name].values()), name
    languages, lines, copies, secrets = kept.values()
    assert set(languages) == {1, 2, 3, 4, 5, 9, 10, None}
    assert passage in lines[1].text and passage not in lines[2].text
    assert set(copies) == set(languages) - {4}
    assert "hunter2" in copies[5].text and "hunter2" not in secrets[5].text
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(secrets)
    assert sum(r.doc_id == 9 and r.start == 0 for r in packed) == 2


def test_texts_without_letters_go_where_no_language_is_stated(spark, tmp_path):
    folder = written(spark, tmp_path, [(1, "no language is stated", None), (2, "12 34 !?", None), (3, None, None), (4, "", None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()] == [1]


@pytest.mark.parametrize("texts", [[], [(1, None, None)], [(1, "no language is stated here", None)]])
def test_tables_without_languages(spark, tmp_path, texts):
    packed = corpus_pipeline.run(spark, written(spark, tmp_path, texts)).collect()
    assert len(packed) == sum(t is not None for _, t, _ in texts)
