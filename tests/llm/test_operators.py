"""The corpus operators against plain versions of their rules, on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import bpe, decontaminate, language, near_texts, near_vectors, repeats, scoring, shards, url_rules, warc
from fleetlens.llm.components import connected_components

DOCS = "doc_id long, text string, note string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words, near and exact copies, shared passages, and odd ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeéiorstn", k=draw.randint(2, 8))) for _ in range(400)]
    found = [" ".join(draw.choices(words, k=draw.randint(30, 160))) for _ in range(40)]
    for i in range(12):
        own = found[i].split()
        own[draw.randrange(len(own))] = "changed"
        found += [" ".join(own), found[i].upper() if i % 2 else found[i], found[i + 1][:150] + found[i + 20]]
    return [*found, None, "", " \n\t", "one", "One", "one two three", "a" * 300, "a" * 200, "ab " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


def _components(ids, links) -> dict[int, int]:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    low = _components(range(len(sets)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_texts.near_duplicates(docs).collect()}
    assert got == {i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def test_pipeline_drops_near_copies_from_similarity_80_percent(spark):
    # Made-up words; one changed word leaves 46 of 56 shingles (0.82) in common, and 35 of 45 (0.78).
    rows = []
    for first, size in ((1, 55), (3, 44)):
        own = [f"w{first}x{i}" for i in range(size)]
        rows += [(first, " ".join(own)), (first + 1, " ".join([*own[:20], "changed", *own[21:]]))]
    kept = corpus_pipeline.keep_first_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4}
    assert near_texts.banding(85) == (7, 36) and near_texts.banding(80) == (7, 59)


def test_sketches_agree_as_often_as_sets_do():
    values = np.arange(1000, dtype=np.uint64)
    both = near_texts.sketches(np.concatenate([values[:800], values[200:]]), np.array([0, 800, 1600]), 2000)
    assert abs((both[0] == both[1]).mean() - 0.6) < 0.05
    assert (near_texts.sketches(values[:1], np.array([0, 1]), 50) != near_texts._EMPTY).all()


def test_removed_bytes_equal_a_scan_of_all_strings(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(t.encode() if t else b"" for t in texts):
        own = [text[p:p + 50] for p in range(len(text) - 49)]
        gone = [any(own[p] in seen for p in range(max(0, k - 49), min(k + 1, len(own)))) for k in range(len(text))]
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
        seen.update(own)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_maximal_repeats_have_all_occurrences():
    data = np.frombuffer(b"xabcabcy-zabcabcq", np.uint8)
    starts = np.arange(len(data))
    order, found = repeats.maximal_repeats(data, starts, np.full(len(data), len(data)), np.append(-1, data[:-1].astype(int)), 3)
    got = {(data[order[a]:order[a] + n].tobytes(), tuple(sorted(order[a:b + 1].tolist()))) for n, a, b in found}
    assert got == {(b"abcabc", (1, 10)), (b"abc", (1, 4, 10, 13))}


def test_edited_passages_are_found_and_clean_texts_are_kept(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("bcdefghi", k=6))
    items = [[word() for _ in range(draw.randint(15, 50))] for _ in range(60)]
    rows, want = [(-1, None), (-2, ""), (-3, " ".join(word() for _ in range(3000)))], set()
    for i, item in enumerate(items):
        own = list(item)
        for _ in range(len(own) // 10):
            own[draw.randrange(len(own))] = word()
        own.insert(draw.randrange(len(own)), word())
        rows.append((i, " ".join([word() for _ in range(80)] + own + [word() for _ in range(80)]).upper()))
        want.add((i, i))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (900, None), (901, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert got <= want and len(got) >= 0.95 * len(want)
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {r[0] for r in rows} - {d for d, _ in got}


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 16))
    vectors = np.concatenate([base, base + 0.15 * draw.normal(size=base.shape), base[:5], base[:3] * 2])
    rows = [(i, v.tolist(), i % 30 % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 1), (904, base[0].tolist(), None), (905, [], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(i, j) for i in range(len(unit)) for j in range(i) if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    low = _components([r[0] for r in rows], links)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (sum(i in pair for pair in links), low[i]) for i in low}


def test_shards_are_even_and_gapless(docs):
    size = F.octet_length(F.coalesce("text", F.lit("")))
    rows = shards.balanced_shards(docs, size, ["doc_id"], 7).select("*", size.alias("size")).collect()
    sums = [sum(r["size"] for r in rows if r.shard == k) for k in range(7)]
    assert len(rows) == docs.count() and max(sums) - min(sums) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows))) for k in range(7))
    assert [r.shard for r in sorted(rows, key=lambda r: r.doc_id)] == sorted(r.shard for r in rows)


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {1: "http://A.example.NET/en/1?q", 2: "https://example.net/de/", 3: "x.org/net/", 4: None, 5: "http://notnet", 6: "ftp://net", 7: "http://net/"}
    urls |= {i: f"http://spam.example.org/buy/{i}" for i in range(100, 140)} | {i: f"http://fine.example.org/read/{i}" for i in range(200, 260)}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labels = spark.createDataFrame([(i, i < 200) for i in urls if i >= 100 and i != 139], "page_id long, bad boolean")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert [(got[i].rule, got[i].verdict) for i in (1, 2, 3, 4, 5, 6, 7)] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("net/", "block")]
    assert (got[1].host, got[1].path, got[3].host) == ("a.example.net", "/en/1", "")
    assert got[139].verdict == "block" and got[259].verdict == "allow"


def test_url_rules_need_no_share_of_all_pages(spark):
    # Made-up URLs: one small bad site among many good pages, and a path that is bad on one host only.
    urls = [(f"http://fine.example.org/read/{i}", False) for i in range(20_000)] + [(f"http://small.example.net/{i}", True) for i in range(26)]
    urls += [(f"http://{host}/{path}/{i}", host + path == "mixed.testbuy") for host, path in (("mixed.test", "buy"), ("mixed.test", "news"), ("other.test", "buy")) for i in range(30)]
    urls += [(f"http://bad.example.com/{i}", True) for i in range(30_000)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(urls)], "page_id long, url string, bad boolean")
    got = url_rules.judge_urls(rows.select("page_id", "url"), rows.select("page_id", "bad"), {}).select("page_id", "verdict").toPandas()
    want = {i: "block" if bad else "allow" for i, (_, bad) in enumerate(urls)}
    assert dict(zip(got["page_id"], got["verdict"])) == want


def test_url_rules_under_a_long_shared_path(spark):
    # Made-up URLs: 30 bad pages below 30 segments that they all share, two of which good pages have too.
    path = "/".join(f"s{k}" for k in range(30))
    urls = [(f"http://a.test/{path}/{i}", True) for i in range(30)] + [(f"http://a.test/s3/s4/{i}", False) for i in range(40)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate([*urls, ("http://b.test/s7", None), ("http://b.test/s3", None)])],
                                 "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in url_rules.judge_urls(rows.select("page_id", "url"), rows.select("page_id", "bad"), {}).collect()}
    assert [got[i].verdict == "block" for i in range(72)] == [True] * 30 + [False] * 40 + [True, False]
    assert got[70].matched == ["path=s7"]
    tokens, rules = url_rules.mine_rules(spark.createDataFrame([([f"s{k}" for k in range(30)], True)] * 30, "tokens array<string>, bad boolean"))
    assert (tokens.count(), rules.count()) == (30, 1)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["ßu", "erg", "öt"], "cc": ["qui", "ça", "ent"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(draw.choices(list(sounds), k=240))]
    network = language.fit_language(spark.createDataFrame(rows[:160], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "", None), (902, "12 !? ½", None)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(
        spark.createDataFrame(rows[160:] + odd, "doc_id long, text string, lang_pred string"), network).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows[160:]) and all(got[i] == ("und", 0.0) for i in (900, 901, 902))


def test_archives_give_pages_back(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = {3: long, 1: long, 2: "short", 4: "short", 5: None, 6: "x" * 3_000_000, 7: "a\r\n\r\nb" * 30}
    table = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    index = warc.archive_pages(table, str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {
        i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, h in pages.items()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1}
    assert all(bytes(r.payload) == (pages[i] or "").encode() for i, r in got.items() if r.record_type == "response")


def test_single_records_are_read_from_their_frame_alone(spark, tmp_path):
    draw = random.Random(5)
    pages = {i: "".join(draw.choices("abcdefgh", k=400_000)) for i in range(9)}
    table = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in pages.items()], "page_id long, url string, html string").coalesce(1)
    index = warc.archive_pages(table, str(tmp_path))
    places = {r.page_id: r for r in index.collect()}
    wanted = places[4]
    frames = sorted({r.frame_offset for r in places.values() if r.file == wanted.file})
    assert len(frames) > 2
    # All frames but the record's own are overwritten, on purpose for this test.
    path = tmp_path / wanted.file
    data = bytearray(path.read_bytes())
    for begin, end in zip(frames, [*frames[1:], len(data)]):
        if begin != wanted.frame_offset:
            data[begin:end] = bytes(end - begin)
    path.write_bytes(data)
    got = warc.read_records(index.where("page_id = 4"), str(tmp_path)).collect()
    assert [(r.page_id, bytes(r.payload)) for r in got] == [(4, pages[4].encode())]
    assert warc.read_records(index.where("page_id = 77"), str(tmp_path)).count() == 0


def test_ids_equal_the_tokenizer_on_whole_texts(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, config = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    rows = bpe.decode_ids(bpe.encode_texts(docs, config), config).collect()
    for r in rows:
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == whole.decode(ids, skip_special_tokens=False) and r.note == "x"


def test_scores_beat_counts_on_held_out_texts(spark):
    draw = random.Random(3)
    kinds = [["".join(draw.choices(letters, k=4)) for _ in range(80)] for letters in ("abcd", "wxyz")]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=100)), i % 7 == 0) for i in range(600)] + [(900, None, True), (901, "", False)]
    got = {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    tokens = [w for _, t, h in rows if not h for w in [*(t or "").split(), None]]
    one = got[7]
    base = sum(np.log10((tokens.count(w) + 1) / (len(tokens) + len(set(tokens)) + 1)) for w in [*rows[7][1].split(), None])
    assert (one.n_tokens, one.train_tokens, got[900].n_tokens) == (101, len(tokens), 1) and abs(one.base_score - base) < 1e-6


def test_context_tells_less_frequent_words_apart(spark):
    draw = random.Random(6)
    common = [f"c{i}" for i in range(4200)]
    filler = common * 31
    draw.shuffle(filler)
    # Made-up texts: each of 20 rarer words stands three places after a cue of its own.
    rows = [(i, " ".join([*filler[i * 200:i * 200 + 200], f"cue{i % 20}", *draw.choices(common, k=2), f"rare{i % 20}"]), False) for i in range(600)]
    for i in range(400):
        between = draw.choices(common, k=2)
        rows += [(1000 + i, " ".join([f"cue{i % 20}", *between, f"rare{i % 20}"]), True),
                 (2000 + i, " ".join([f"cue{i % 20}", *between, f"rare{(i + 7) % 20}"]), True)]
    got = {r.doc_id: r.score for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert np.mean([got[1000 + i] - got[2000 + i] for i in range(400)]) > 0.1


def test_word_probabilities_sum_to_one():
    draw = np.random.default_rng(4)
    vocabulary = scoring.Vocabulary(draw.integers(0, 1 << 63, 9000, dtype=np.uint64), np.arange(9000) // 2 + 1)
    first = scoring.first_model(vocabulary, int(vocabulary.counts.sum()))
    model = first._replace(classes=draw.normal(size=first.classes.shape).astype(np.float32), words=draw.normal(size=first.words.shape).astype(np.float32))
    rank = np.arange(-1, vocabulary.own)
    rows, before = scoring.features(np.arange(4, dtype=np.uint64), np.arange(4), np.array([0, 4]))
    rows, before = (np.repeat(x[:, 3:], len(rank), axis=1) for x in (rows, before))
    assert vocabulary.modelled.all() and abs(np.exp(scoring.log_odds(model, rank, rows, before)).sum() - 1) < 0.01


def test_weight_updates_equal_plain_steps_and_stay_small():
    draw = np.random.default_rng(8)
    error = draw.normal(size=(9000, 6)).astype(np.float32)
    # One feature of many tokens, some of a few, and most of one.
    rows = np.stack([np.where(np.arange(9000) < 300, 7, draw.integers(0, 40000, 9000)), draw.permutation(9000)]).astype(np.uint16)
    weights, seen = draw.normal(size=(40000, 6)).astype(np.float32), np.zeros((40000, 6), np.float32)
    plain, squares = weights.astype(float), np.zeros((40000, 6))
    for row in rows:
        slope = np.zeros_like(plain)
        np.add.at(slope, row, error)
        squares += slope ** 2
        plain -= scoring.RATE * slope / np.sqrt(squares + 1)
    scoring._update(weights, seen, rows, error)
    assert np.allclose(weights, plain, atol=1e-4) and np.allclose(seen, squares, rtol=1e-3, atol=1e-4)
    # What a step holds beside the errors must not grow with them, or it leaves the processor's cache.
    error, row = np.ones((40000, 64), np.float32), np.arange(40000, dtype=np.uint16)[None]
    weights, seen = np.zeros((40000, 64), np.float32), np.zeros((40000, 64), np.float32)
    tracemalloc.start()
    try:
        scoring._update(weights, seen, row, error)
        assert tracemalloc.get_traced_memory()[1] < error.nbytes / 4
    finally:
        tracemalloc.stop()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_texts.near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert shards.balanced_shards(none, F.length("text"), ["doc_id"], 4).count() == 0
    assert scoring.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_weight_changes_sum_alike_in_steps():
    rng = np.random.default_rng(1)
    rows = [pa.record_batch([pa.array(["words"]), pa.array([rng.normal(size=(5, 3)).astype(np.float16).tobytes()]),
                             pa.array([rng.random(5).astype(np.float32).tobytes()])], ["layer", "change", "weight"]) for _ in range(6)]
    merge = scoring._sum_changes({"words": 3})
    once, steps = next(merge(iter(rows))), next(merge(iter([*merge(iter(rows[:2])), *merge(iter(rows[2:]))])))
    for column, kind in ((1, np.float16), (2, np.float32)):
        a, b = (np.frombuffer(x.column(column)[0].as_py(), kind) for x in (once, steps))
        assert np.allclose(a, b, atol=5e-3)
