"""Trained models: held-out accuracy, and exact parts against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import corpus, folded, vocabulary
from tourneycast.llm import language, quality, suffix_tree


def test_unigram_score_and_tree(spark):
    docs, texts = corpus(spark, 6, 200)
    held = {d: d % 5 == 0 for d in texts}
    got = {r.doc_id: r for r in suffix_tree.score_documents(docs.withColumn("held_out", F.col("doc_id") % 5 == 0)).collect()}
    words = {d: [*folded(t), None] for d, t in texts.items()}
    count = Counter(w for d in texts if not held[d] for w in words[d])
    total = sum(count.values())
    for d in texts:
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words[d])
        assert got[d].n_tokens == len(words[d]) and got[d].n_known == sum(count[w] > 0 for w in words[d])
        assert got[d].train_tokens == total and got[d].base_score == pytest.approx(base, rel=1e-9)
    assert sum(got[d].score for d in texts if held[d]) > sum(got[d].base_score for d in texts if held[d])


def test_tree_probabilities_add_up():
    rng = np.random.default_rng(3)
    stream = rng.choice(np.frombuffer(b"aaaabbc \n", np.uint8), 40_000)
    packed = suffix_tree.packed_contexts(stream, 10, len(stream))
    pairs = np.bincount((packed & np.uint64(0xFFFF)).astype(int), minlength=1 << 16).reshape(256, 256)
    after_one = suffix_tree._first_levels(pairs)
    tree = suffix_tree.SuffixTree(*suffix_tree.grow_branches(*np.unique(packed, return_counts=True), after_one, 3.0), after_one)
    for context in packed[:50] >> np.uint64(8):
        every = (context << np.uint64(8) | np.arange(256, dtype=np.uint64)) & suffix_tree._mask(suffix_tree.DEPTH)
        assert (10.0 ** tree.log10(every).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_rare_strings_stay_in_the_tree_of_a_large_corpus(spark):
    rng = random.Random(4)
    words = vocabulary(rng, 50)
    filler = [" ".join(rng.choices(words, k=60_000)) for _ in range(30)]
    rare = "qyxwvk " * 2
    rows = [(i, t) for i, t in enumerate([*filler, *[rare] * 6, rare])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.col("doc_id") == len(rows) - 1)
    last = suffix_tree.score_documents(docs).filter("doc_id = 36").first()
    assert sum(len(t) for t in filler) > 8_000_000 and last.score > -8


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    tongues = {"aa": vocabulary(rng, 200, "ba ce di fo gu"), "bb": vocabulary(rng, 200, "stra kto bre"), "cc": vocabulary(rng, 200, "éa ño üs")}
    rows = [(i, " ".join(rng.choice(tongues[lang]) for _ in range(rng.randint(2, 40))), lang)
            for i, lang in enumerate(rng.choices(list(tongues), k=400))]
    train = spark.createDataFrame(rows[:300], "doc_id long, text string, lang string")
    test = spark.createDataFrame([*((i, t) for i, t, _ in rows[300:]), (900, None), (901, "12 %"), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(test, language.train(train)).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[300:]]) > 0.97
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, None))
    assert all(0 <= r.score <= 1 for r in got.values())
    nobody = language.identify(test, language.train(train.filter("lang is null")))
    assert {r.lang_pred for r in nobody.collect()} == {"und"}


def test_quality_views_find_bad_words_and_bad_layout(spark, empty):
    rng = random.Random(3)
    words = vocabulary(rng, 300)
    rows, labels = [], []
    for i in range(900):
        kind = rng.choices(["clean", "rude", "noise"], [6, 2, 2])[0]
        text = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        if kind == "rude":  # made-up stand-ins for abuse
            text[3], text[9] = rng.choice(["grumf", "blurg"]), "Grumf!"
        rows.append((i, " ".join(w + "#&%" if kind == "noise" else w for w in text), None, "s1", None, None, None))
        if i < 600:
            labels.append((i, 0 if kind == "noise" else 1, int(kind == "rude")))
        else:
            rows[-1] = (*rows[-1][:5], kind, None)
    docs = spark.createDataFrame(rows, empty.schema)
    marks = spark.createDataFrame([*labels, (None, 1, 0), (5000, None, None), labels[0]], "doc_id long, quality int, toxic int")
    got = quality.score_documents(docs, quality.train(docs, marks)).filter("doc_id >= 600").collect()
    right = [r.wanted == (r["size"] == "clean") for r in got]
    assert np.mean(right) > 0.95 and docs.columns[:6] == got[0].__fields__[:6]
    nothing = quality.train(empty, marks)
    assert quality.score_documents(empty, nothing).count() == 0
    assert quality.score_documents(docs, quality.train(docs, marks.limit(0))).filter("wanted").count() == 900
