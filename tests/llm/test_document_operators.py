"""Fill-in-the-middle, toxicity and filter audit against plain versions of their rules, on rows the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import filter_audit, infilling, queries, toxicity


def _plain_infill(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_cuts_and_comes_back_exactly(spark):
    draw = random.Random(1)
    texts = [None, "", "a", "é", "a<P>b", "<", "<P", ">", "<S", "<<P", "x" * 700_000, " \n\t\x00", "𝒳é日" * 50]
    texts += ["".join(draw.choices("ab é日𝒳<>PSM\n", k=draw.randint(0, 40))) for _ in range(400)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "no key", "own"), (3, "é", "own"), (3, "é", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = infilling.restore_texts(infilling.infill(docs)).collect()
    want = sorted(((k, t, *_plain_infill(k, t), t or "") for k, t, _ in rows), key=str)
    assert sorted((tuple(r) for r in got), key=str) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_infilling_of_an_empty_table_keeps_the_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, restored int")
    out = infilling.restore_texts(infilling.infill(docs))
    assert out.count() == 0 and out.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]


# Made-up prose and insults; the insults stand in for real ones.
WORDS = "water stone river light window garden paper music travel market winter summer evening morning people story".split()
INSULTS = ["grobnik", "fulzort", "wrimpel", "snarvuk"]


def _prose(draw, insults=0):
    words = draw.choices(WORDS, k=draw.randint(20, 90))
    for _ in range(insults):
        words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
    return ". ".join(" ".join(words[i:i + 12]) for i in range(0, len(words), 12))


@pytest.fixture(scope="module")
def machine(spark):
    draw = random.Random(5)
    rows = [(i, _prose(draw, 0 if i % 4 else 3), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(901, 1), (5, None)], "doc_id long, toxic int")
    return toxicity.fit_toxicity(docs, labels)


def test_toxic_texts_are_told_from_clean_ones_also_when_written_apart(spark, machine):
    draw = random.Random(6)
    base = _prose(draw)
    held = {f"clean {i}": _prose(draw) for i in range(40)} | {f"toxic {i}": _prose(draw, 3) for i in range(40)}
    held |= {"toxic spaced": base + " g r o b n i k and f-u-l-z-o-r-t", "toxic inserted": base + " grobxnik fulzzort. wrimpelx snarvuuk.",
             "toxic upper": base + " GROBNIK!!! FULZORT", "toxic late": (base + ". ") * 4000 + "grobnik fulzort", "clean empty": "",
             "clean null": None, "clean blank": " .!\n", "clean long word": "w" * 100_000, "clean repeated": "water " * 5000}
    scored = toxicity.score_toxicity(spark.createDataFrame(list(held.items()), "name string, text string")
                                     .withColumn("score", F.lit("own")).repartition(3), machine).collect()
    assert len(scored) == len(held) and all(0 <= r.score <= 1 for r in scored)
    assert [r.name for r in scored if (r.score >= 0.5) != r.name.startswith("toxic")] == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_toxicity_without_both_labels_scores_the_share_of_toxic_texts(spark, labels):
    docs = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], "doc_id long, text string")
    found = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {round(r.score, 3) for r in toxicity.score_toxicity(docs, found).collect()}
    known = [t for i, t in labels if i < 3]
    assert scores == {round((sum(known) + 0.5) / (len(known) + 2), 3)}


def test_word_kernel_counts_common_subsequences():
    def units(*words):
        return toxicity.split_units(np.frombuffer(b"\n".join(w.encode() for w in words), np.uint8), np.array([0, sum(map(len, words)) + len(words) - 1]))

    def features(word):
        found = {}
        for i in range(len(word)):
            for k in range(i + 2, min(len(word), i + toxicity.REACH)):
                for j in range(i + 1, k):
                    key = word[i] + word[j] + word[k]
                    found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return found

    words = ["idiot", "xidiyot", "triton", "ab", "stone"]
    u = units(*words)
    got = toxicity.likeness(u.letters, u.starts, toxicity.landmarks(u.letters, u.starts)) ** (1 / toxicity.SHARPNESS)
    size = [sum(v * v for v in features(w).values()) ** 0.5 or 1 for w in words]
    want = [[sum(v * features(b).get(k, 0) for k, v in features(a).items()) / size[i] / size[j] for j, b in enumerate(words)] for i, a in enumerate(words)]
    assert np.allclose(got, want, atol=1e-3)


def _plain_audit(rows, labels):
    """Every order applied one filter after another."""
    first, found = {}, {}
    for key, text, _ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    fails = {}
    for key, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[key] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": key > first[text]}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                removed = [i for i in left if fails[i][f]]
                redundant = sum(fails[i][f] for i in ids) - len(removed)
                left = [i for i in left if not fails[i][f]]
                total[f] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
        for key in found:
            if key[0] == part:
                found[key].append(total[key[1][key[2] - 1]])
    return found


def test_filter_audit_equals_running_every_order(spark, tmp_path):
    draw = random.Random(2)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(draw.choice([30, 400]))] + ["ABC", "a|b"][:draw.randint(0, 2)], k=draw.randint(1, 130))) for _ in range(60)]
    rows = [(i, draw.choice([*texts, None, "", "\x0b x y "]), draw.choice(["s1", "s2", None, ""])) for i in range(200)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 220, 2)}
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == _plain_audit(rows, labels)


def test_copies_of_one_document_in_repeated_rows_are_no_later_copies(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (5, "y")], "id int, digest string")
    got = sorted(tuple(r) for r in filter_audit.count_copies(rows, "digest", "id").collect())
    assert got == [("x", False, 2), ("x", True, 1), ("y", False, 1)]


def test_lattice_counts_every_order_once():
    for n in (1, 3, 5):
        edges = filter_audit.lattice_edges(n)
        for f in range(n):
            assert sum(w for _, g, w in edges if g == f) == len(list(permutations(range(n))))
    assert len(filter_audit.order_steps("ABCDE")) == 600
