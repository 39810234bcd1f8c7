"""Corpus operators against plain Python versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesstrata.llm import class_ngrams, decontamination, inner_products, language_id, packing
from salesstrata.llm import repeated_text, shingle_join, token_counts, toxicity, warc_archive
from salesstrata.llm.components import connected_components

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdeé", k=random.randint(2, 7))) for _ in range(300)]


def prose(n: int, vocabulary=VOCABULARY) -> str:
    return " ".join(random.choices(vocabulary, k=n))


PASSAGE = prose(30)
BASE = prose(80).split()


def edited(k: int) -> str:
    return " ".join(w if i % 40 != k % 40 else f"edit{k}" for i, w in enumerate(BASE))


TEXTS = [
    None, "", " \n\t ", "one", "one two three", "ONE two\nthree", prose(60), prose(2000), PASSAGE, PASSAGE + " " + prose(40),
    prose(40) + "\n" + PASSAGE, " ".join(BASE), " ".join(BASE).upper().replace("É", "é"), *(edited(k) for k in range(6)), "x" * 300, "é" * 90, "é" * 91, "<|endoftext|> a", "\x00 zero",
]
ODD = "doc_id long, text string, kept string, n string, block string, lang string"


def table(spark, texts=TEXTS):
    """Documents with columns whose names the operators use themselves, and a row without an id."""
    rows = [(k, t, "k", "n", "b", None) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, PASSAGE, "k", "n", "b", "xx")] if texts else [], ODD)


def word_list(text) -> list[bytes]:
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return (text or "").encode().translate(lower).split()


def test_near_duplicates_equal_all_pairs(spark):
    chain = prose(130).split()  # each part is near the next one only, so most are far from any centre
    texts = TEXTS + [" ".join(chain[k : k + 60]) for k in range(0, 70, 5)]
    sets = []
    for text in texts:
        w = word_list(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(table(spark, texts)).collect()}
    assert found.pop(None)[1] is None
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    parts = shingle_join.near_duplicates(table(spark, texts), group_shingles=100)  # groups in many parts
    assert {r["doc_id"]: r["component_id"] for r in parts.collect() if r["doc_id"] is not None} == dict(enumerate(root))
    assert shingle_join.near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    assert dict(map(tuple, connected_components(edges).collect())) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeats_equal_a_scan_of_all_windows(spark):
    seen, expected = {}, {}
    for doc, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p : p + 50], doc) < doc:
                gone[p : p + 50] = b"\1" * 50
        runs = sum(1 for run in bytes(gone).split(b"\0") if run)
        expected[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    rows = repeated_text.remove_repeats(table(spark), block_bytes=500).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert found.pop(None)[3] == PASSAGE.encode()
    assert found == expected
    assert repeated_text.remove_repeats(table(spark, [])).count() == 0


def test_only_characters_cut_in_half_go_with_a_passage(spark):
    shared = "\u00e9" + "x" * 60  # the second byte of é is also that of ĩ
    docs = spark.createDataFrame([(1, shared, 61), (2, "a\ufffd \u0129" + "x" * 60 + " \ufffdb", 67)], "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {1: (shared, 61), 2: ("a\ufffd  \ufffdb", 6)}


def test_packing_is_gapless_and_exact(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = collections.defaultdict(list)
    places = collections.defaultdict(list)
    for r in packing.pack(table(spark), path, capacity=64).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        assert sorted(pieces[doc]) == [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    for members in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(members))])
        assert [o for o, _ in sorted(members)] == ends[:-1].tolist() and ends[-1] <= 64
    total = sum(n for m in places.values() for _, n in m)
    assert len(places) <= total // 64 + 4
    assert packing.pack(table(spark, []), path).count() == 0


def test_plan_uses_every_piece_once():
    counts = np.random.RandomState(3).randint(0, 50, 129)
    counts[0] = 0
    used = np.zeros(129, int)
    for pattern, times in packing.plan(counts, 128):
        assert sum(pattern) <= 128
        np.add.at(used, list(pattern), times)
    assert (used == counts).all()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    whole = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    for huge in (50_000, 100):
        found = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(table(spark), path, huge=huge).collect()}
        assert {k: found[k] for k in range(len(TEXTS))} == {k: whole(t) for k, t in enumerate(TEXTS)}
    starts = lambda t: np.array([s for s, _ in tokenizer.encode(t, add_special_tokens=False).offsets], np.int64)
    for text in (prose(900), "ab" * 900 + " " + "cé" * 500 + " x", prose(50) + "q" * 700):
        assert token_counts.count_in_chunks(text, starts, chunk=300, overlap=4) == whole(text)


def test_top_products_equal_brute_force(spark):
    values = np.random.RandomState(2).randn(300, 8).astype("float32")
    values[40:60] = values[3]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [math.nan] * 8), (903, [math.inf] * 8)]
    vectors = inner_products.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = inner_products.top_products(vectors, vectors.where("vec_id % 10 = 0"), block_size=32, query_block=8, lead=2).collect()
    whole = np.floor(values.astype(float) * 256).astype(int)
    expected = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        expected += [(q, rank, k, int(scores[k])) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert inner_products.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long, html = "<p>é\r\n\r\n</p>" * 100, [None, "", "short", "short", "<p>é\r\n\r\n</p>" * 100, "<p>é\r\n\r\n</p>" * 100, "y" * 999, "y" * 999]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://x/{k}\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    warc_archive.write_archive(pages, str(tmp_path / "a"))
    records = warc_archive.read_archive(spark, str(tmp_path / "a"))
    assert {r["page_id"]: r["payload"] for r in records.collect()} == {k: h or "" for k, h in enumerate(html)}
    found = {r["page_id"]: tuple(r)[1:] for r in warc_archive.describe_records(records).collect()}
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert found[k] == (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 5) if k == 4 else ("response", None)))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    warc_archive.export_warc(records.coalesce(1), str(tmp_path / "w"))
    text = "".join(r[0] for r in spark.read.text(str(tmp_path / "w"), wholetext=True).collect())
    assert text.count("WARC/1.1\r\n") == 8 and text.count(long) == 1


def test_passages_are_found_and_clean_texts_are_not(spark):
    items = [(1, PASSAGE), (2, prose(25)), (3, None), (4, "one two three"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    close = " ".join("changed" if k == 15 else w for k, w in enumerate(PASSAGE.split()))
    docs = table(spark, [*TEXTS, prose(50) + " " + close])
    for at_once in (50_000, 1):
        found = decontamination.find_passages(docs, benchmark, items_at_once=at_once).collect()
        pairs = {(r["doc_id"], r["item_id"]) for r in found}
        assert pairs == {(8, 1), (9, 1), (10, 1), (None, 1), (4, 4), (5, 4)}  # one change costs 5 of 26 shingles: 21 / 31
    looser = decontamination.find_passages(docs, benchmark, threshold=0.6).collect()
    assert (len(TEXTS), 1) in {(r["doc_id"], r["item_id"]) for r in looser}


def test_languages_held_out(spark):
    tongues = {"aa": ["the", "and", "with", "thing"], "bb": ["der", "und", "mit", "ding"]}
    rows = [(k, prose(12, tongues[lang]), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "bb"), (902, "the", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 60"))
    found = {r["doc_id"]: (r["lang"], r["lang_pred"], r["score"]) for r in language_id.identify(docs, model).collect()}
    assert all(found[k][0] == found[k][1] for k in range(60, 80))
    assert found[900][1:] == found[901][1:] == ("und", 0.0) and found[902][1] == "aa"
    assert language_id.fit(docs.where("lang = 'zz'")) is None


def test_a_language_of_few_long_texts_is_learned(spark):
    rows = [("the thing", "aa")] * 5 + [(f"{k} " + "der ding " * 2000, "bb") for k in range(3)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), sample_bytes=100)
    assert model.languages == ["aa", "bb"]


def test_a_corpus_without_language_labels_is_kept(spark):
    docs = spark.createDataFrame([(1, "one two", None), (2, "é", None), (3, "12 34", None), (4, "", None), (5, None, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2}


def test_code_lengths_add_up_to_one():
    codes, _ = language_id.gram_codes(pa.array(["abracadabra"]), 1)
    rows = [("x", d, int(c), 1) for d in (0, 1) for c in codes & np.uint64(256 ** (d + 1) - 1)]
    counts = pd.DataFrame(rows, columns=["lang", "depth", "code", "n"]).groupby(["lang", "depth", "code"], as_index=False).sum()
    model = language_id.ContextTrees(counts, 1)
    first = model.code_lengths(pa.array(["a"]))[0, 0]
    total = sum(2 ** -(model.code_lengths(pa.array(["a" + chr(b)]))[0, 0] - first) for b in range(128))
    assert 0.5 < total <= 1.001  # escapes keep some weight for bytes that longer contexts know


def test_toxicity_held_out(spark):
    rows = [(k, prose(30) + (" vileword" + "xyz"[k % 3] if k % 4 == 0 else ""), 1, int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 1, 0)], "doc_id long, text string, quality int, toxic int")
    labels = docs.where("doc_id < 300").select("doc_id", "quality", "toxic")
    models = toxicity.fit(docs.drop("quality", "toxic"), labels, ["quality", "toxic"])
    found = {r["doc_id"]: r["toxic_pred"] for r in toxicity.score(docs, models, ["quality", "toxic"]).collect()}
    assert [found[k] for k in range(300, 400)] == [int(k % 4 == 0) for k in range(300, 400)] and found[900] == 0
    assert toxicity.fit(docs, labels.limit(0), ["toxic"]) == []


def test_class_scores_beat_single_words(spark):
    halves = [VOCABULARY[:150], VOCABULARY[150:]]
    texts = [prose(40, halves[k % 2]) for k in range(200)] + [None, "", "never-seen"]
    docs = spark.createDataFrame([(k, t, k % 5 == 0 or k > 199) for k, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    rows = class_ngrams.score_texts(docs, classes=4).collect()
    taught = collections.Counter(w for k, t in enumerate(texts) if k % 5 and k < 200 for w in [*word_list(t), None])
    n = sum(taught.values())
    for r in rows:
        tokens = [*word_list(texts[r["doc_id"]]), None]
        base = sum(math.log10((taught[w] + 1) / (n + len(taught) + 1)) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(taught[w] > 0 for w in tokens), n)
        assert r["base_score"] == pytest.approx(base)
    held_out = [r for r in rows if r["held_out"] and r["doc_id"] < 200]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.2 * len(held_out) * 40
    assert class_ngrams.score_texts(docs.limit(0)).count() == 0


def test_words_outside_the_core_are_clustered_by_each_other(spark):
    draw = lambda side: f"{side}{random.randrange(5) if random.random() < 0.05 else random.randrange(5, 600)}"
    texts = [" ".join(draw("ab"[k % 2]) for k in range(40)) for _ in range(600)]  # many words never meet one of the ten common ones
    docs = spark.createDataFrame([(k, t, k % 5 == 0) for k, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    scored = class_ngrams.score_texts(docs, classes=4, core=10).where("held_out")
    gain = scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.2


def test_a_common_word_takes_one_row_of_neighbour_classes():
    codes = np.random.RandomState(4).choice(6, 30_000, p=[0.9, 0.02, 0.02, 0.02, 0.02, 0.02])
    kind = np.array([0, 1, 2, 3, 1, 2])  # class 3 stands for unknown
    cells, times = class_ngrams.neighbour_sums(codes, kind, 3)
    expected = collections.Counter()
    for before, word, after in zip([5, *codes], codes, [*codes[1:], 5]):
        expected.update(word * 6 + shift + kind[w] for shift, w in ((0, before), (3, after)) if kind[w] < 3)
    assert dict(zip(cells.tolist(), times.tolist())) == expected and len(cells) <= 6 * 6


def test_long_runs_of_blanks_are_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a b" + " " * 2_000_000 + "\n" * 60_000 + "c"
    with open(path, encoding="utf-8") as f:
        assert packing.encoder(f.read())(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_encoder_falls_back_to_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    assert json.loads(definition)["normalizer"]
    assert packing.encoder(definition)("A b").tolist() == Tokenizer.from_str(definition).encode("A b", add_special_tokens=False).ids
