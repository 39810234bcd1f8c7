"""The corpus pipeline and each of its stages. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CHOICE = random.Random(11)
TONGUES = {
    "aa": ["the", "and", "with", "thing", "water", "over", "people", "never", "house", "small", "where", "light"],
    "bb": ["der", "und", "mit", "ding", "wasser", "über", "leute", "niemals", "haus", "klein", "wo", "licht"],
}
#: Columns that have names of the operators' own results, and a gap that only the language stage fills.
COLUMNS = "doc_id long, text string, lang string, n_chars long, score double, kept string, n_bytes int, _lettered string, lang_pred string"


def prose(lang: str, n: int) -> str:
    return " ".join(CHOICE.choices([a + b for a in TONGUES[lang] for b in TONGUES[lang]], k=n))


def documents(spark, texts: dict[int, str | None], lang=None):
    rows = [(k, t, lang, len(t or ""), 0.25, "k", 7, "x", "zz") for k, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def as_given(row) -> bool:
    return tuple(row)[4:] == (0.25, "k", 7, "x", "zz")


def test_language_stage(spark):
    taught = documents(spark, {k: prose("aa", 60) for k in range(20)}, "aa").union(documents(spark, {20 + k: prose("bb", 60) for k in range(20)}, "bb"))
    noise = "".join(CHOICE.choices([chr(c) for c in range(0x3400, 0x9FFF)], k=300))
    asked = documents(spark, {100: prose("aa", 30), 101: prose("bb", 30), 102: noise, 103: "12 34", 104: None, 105: ""})
    docs = taught.union(asked)
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.schema.names == docs.columns
    found = {r["doc_id"]: r for r in left.collect()}
    assert set(found) == {*range(40), 100, 101} and all(map(as_given, found.values()))
    assert (found[3]["lang"], found[100]["lang"], found[101]["lang"]) == ("aa", "aa", "bb")


def test_near_duplicate_stage(spark):
    text = prose("aa", 80)
    docs = documents(spark, {5: text, 3: text + " more", 9: prose("aa", 80), 11: "", 12: None})
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {r["doc_id"] for r in left} == {3, 9, 11, 12} and all(map(as_given, left))


def test_repeated_passage_stage(spark):
    passage = prose("bb", 20)
    docs = documents(spark, {1: passage, 2: "start " + passage + " end", 3: "short"})
    left = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert (left[1]["text"], left[2]["text"], left[3]["text"]) == (passage, "start  end", "short")
    assert left[2]["n_chars"] == 10 and all(map(as_given, left.values()))


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with a benchmark of one item, which one of the documents quotes."""
    item = prose("aa", 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    base = prose("aa", 120)
    texts = {1: base, 2: base + " again", 3: prose("bb", 50) + " " + item, 4: prose("bb", 90), 5: "?!", 6: None, 7: prose("aa", 1500)}
    documents(spark, texts, "aa").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_benchmark_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, tables).collect()
    assert {r["doc_id"] for r in left} == {1, 2, 4, 5, 6, 7} and all(map(as_given, left))


def test_run_packs_what_every_stage_keeps(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in pieces} == {1, 4, 7}
    assert {r["doc_id"] for r in pieces if r["piece"]} == {7} and max(r["length"] for r in pieces) == 1024


def test_run_over_an_empty_corpus(spark, tables, tmp_path):
    empty = tmp_path / "empty"
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(str(empty / "benchmark.parquet"))
    documents(spark, {}).write.parquet(str(empty / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
