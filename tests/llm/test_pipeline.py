"""Every stage of the corpus pipeline on small tables that the tests make up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import language, repeats, shards

DOCS = "doc_id long, text string, lang string, source string, n_chars int, note string"


def _row(key, text, lang="xx"):
    return key, text, lang, "s", len(text or ""), "own"


def _words(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(count))


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _words(50, 30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, benchmark, stage):
    docs = spark.createDataFrame([], DOCS)
    out = stage(spark, docs, benchmark)
    assert out.count() == 0 and (stage is corpus_pipeline.encode_documents or out.columns == docs.columns)


def test_language_stage_fills_unknown_languages_and_drops_texts_without_letters(spark, benchmark):
    rows = [_row(i, " ".join(random.Random(i).choices(["kalu", "timo", "sare"] if i % 2 else ["wgrth", "pflnz", "schtk"], k=40)), "aa" if i % 2 else "bb")
            for i in range(60)]
    rows += [_row(100, "kalu timo sare " * 9, None), _row(101, "12 34"), _row(102, None), _row(103, "pflnz")]
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert set(kept) == {*range(60), 100, 103} and kept[100] == "aa" and kept[103] == "xx"


def test_language_stage_without_any_known_language_keeps_texts(spark, benchmark):
    docs = spark.createDataFrame([_row(1, "some text", None), _row(2, "", None)], DOCS)
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.keep_identified(spark, docs, benchmark).collect()] == [(1, None)]


def test_passages_and_leaks_go_and_clean_texts_stay(spark, benchmark):
    shared = _words(7, 40)
    rows = [_row(1, f"{_words(1, 60)} {shared}"), _row(2, f"{shared} {_words(2, 60)}"), _row(3, _words(3, 60)),
            _row(4, f"{_words(4, 60)} {_words(50, 30)} {_words(5, 20)}")]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, DOCS), benchmark)
    texts = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    assert texts[1] == (rows[0][1], rows[0][4]) and texts[2][0].strip() == _words(2, 60) and texts[2][1] == len(texts[2][0])
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, cut, benchmark).collect()} == {1, 2, 3}


def test_last_stage_gives_ids_and_the_text_they_stand_for(spark, benchmark):
    docs = spark.createDataFrame([_row(1, "One two, three."), _row(2, None)], DOCS)
    rows = {r.doc_id: r for r in corpus_pipeline.encode_documents(spark, docs, benchmark).collect()}
    assert rows[1].n_tokens == len(rows[1].ids) > 0 and "".join(rows[1].decoded.split()).lower().startswith("one")
    assert rows[2].n_tokens == 0 and rows[2].decoded == ""


def test_a_language_of_many_copies_is_learned(spark):
    texts = [" ".join(random.Random(i).choices(["kalu", "timo", "sare"], k=30)) for i in range(5)]
    many = spark.range(30_000).selectExpr("'aa' AS lang", "id % 5 AS which").join(
        spark.createDataFrame(list(enumerate(texts)), "which long, text string"), "which")
    few = spark.createDataFrame([("bb", " ".join(random.Random(i).choices(["wgrth", "pflnz", "schtk"], k=30))) for i in range(50)], "lang string, text string")
    assert language.fit_language(many.select("lang", "text").unionByName(few)).languages == ["aa", "bb"]


def test_columns_with_names_of_the_work_tables_pass_through(spark):
    docs = spark.createDataFrame([(1, "some text", "k", 5), (2, None, "l", 6)], "doc_id long, text string, _kept string, shard int")
    assert [tuple(r) for r in repeats.drop_repeats(docs).collect()] == [(1, "some text", "k", 5)]
    cut = shards.balanced_shards(docs, F.col("doc_id"), ["doc_id"], 2)
    assert sorted((r.doc_id, r._kept, r.shard) for r in cut.collect()) == [(1, "k", 0), (2, "l", 1)]
