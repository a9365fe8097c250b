"""Duplicate removal against brute force on made-up corpora."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tests.llm.made_up import corpus, folded
from tourneycast.llm.lines import drop_repeated_lines
from tourneycast.llm.near import near_duplicates, run_lengths
from tourneycast.llm.passages import drop_repeated_passages, nearest_smaller, previous_factors


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines(spark, seed):
    docs, texts = corpus(spark, seed)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    seen: set = set()
    for doc in sorted(texts):
        raw = (texts[doc] or "").split("\n")
        lines = [(k, tuple(folded(x))) for k, x in enumerate(raw) if folded(x)]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(w for _, w in lines[a:b])
                if sum(map(len, run)) >= 20:
                    if run in seen:
                        gone |= {k for k, _ in lines[a:b]}
                    seen.add(run)
        assert (got[doc].text or "") == "\n".join(x for k, x in enumerate(raw) if k not in gone)
        assert got[doc].n_removed == len(gone) and got[doc].size == "x"
    assert sum(r.n_removed for r in got.values()) > 20


def test_repeated_runs_go_up_to_their_last_line(spark):
    long = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"{long}\nshort one\nend\nalpha"), (2, f"{long}\nshort one\nend\nomega")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}[2] == "omega"


@pytest.mark.parametrize("seed", [1, 3])
def test_repeated_passages(spark, seed):
    docs, texts = corpus(spark, seed)
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    seen: set = set()
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = True
            seen.add(data[a:a + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        row = got[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), int(gone.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_previous_factors_match_their_definition():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 99, 400, dtype=np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(text, 100)
    position = np.arange(len(rows))
    same = lambda a, b: int(np.argmin(np.append(a == b, False)))
    want = [max([same(rows[i], rows[j]) for j in range(i)], default=0) for i in position]
    assert previous_factors(rows, position).tolist() == want


def test_nearest_smaller_follows_long_chains():
    place = np.arange(50)[::-1]
    assert nearest_smaller(place, np.full(50, 7)).tolist() == [0] * 50
    assert nearest_smaller(place[::-1], np.arange(50)).tolist() == list(range(50))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(spark, width, percent):
    docs, texts = corpus(spark, 4, 160)
    sets = {}
    for doc, text in texts.items():
        words = folded(text)
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = {r.doc_id: r for r in near_duplicates(docs, width, percent).collect()}
    assert {d: r.component_id for d, r in got.items()} == root
    assert all(r.n_shingles == len(sets[d]) and r.kept == (root[d] == d) for d, r in got.items())
    assert len(set(root.values())) < len(texts) - 20


def test_similar_small_sets_always_share_an_indexed_run():
    for union in range(1, 65):
        missing = union * 15 // 100
        longest = -(-(union - missing) // (missing + 1))
        for size in range(union - missing, union + 1):
            assert min(run_lengths(size, 85)) <= longest


def test_empty_table_and_rows_without_id(spark, empty):
    lone = spark.createDataFrame([(None, "a b c d e " * 30, None, None, 1, "x", "y")] * 2, empty.schema)
    assert drop_repeated_lines(empty).count() == drop_repeated_passages(empty).count() == near_duplicates(empty).count() == 0
    assert [r.n_removed for r in drop_repeated_lines(lone).collect()] == [0, 0]
    assert [r.n_removed for r in drop_repeated_passages(lone).collect()] == [0, 0]
    assert [r.kept for r in near_duplicates(lone).collect()] == [True, True]
