"""Token counts, filter audit and spelling variants against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import SCHEMA, corpus
from tourneycast.llm import variants
from tourneycast.llm.audit import audit_filters
from tourneycast.llm.tokens import count_tokens
from tourneycast.llm.variants import spelling_variants


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


# Signs, digits, runs of blanks, letters beyond the basic plane, and a special string.
ODD_TEXTS = ["it's  two\t\n  lines\r\n", "x<|endoftext|> y", "12345 67,89", "\U00016ed0\U0001e900 \U0001f600é́ ", " 　 ", "a" * 5000]


def test_token_counts(spark, tokenizer):
    docs, texts = corpus(spark, 7)
    odd = spark.createDataFrame([(None, t, None, None, 0, "", "") for t in ODD_TEXTS], SCHEMA)
    library = Tokenizer.from_str(tokenizer)
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                   for i, t in [*texts.items(), *((None, t) for t in ODD_TEXTS)])
    got = count_tokens(docs.unionByName(odd), tokenizer, limit=50).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 50) for r in got)


def expected_audit(rows: list[tuple[int, str, str]], good: set[int], toxic: set[int]) -> dict:
    first: dict[str, int] = {}
    for i, text, _ in rows:
        first[text] = min(first.get(text, i), i)
    want = {(part, "".join(order), step): [0] * 7 for part in {r[2] for r in rows} for order in permutations("ABCDE") for step in range(1, 6)}
    shares: Counter = Counter()
    for i, text, part in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i > first[text]}
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                removed = fails[name] and not gone
                shares[part, name] += removed
                only = fails[name] and sum(fails.values()) == 1
                facts = (not gone and not fails[name], removed, fails[name] and gone, only, removed and i in good, removed and i in toxic)
                row = want[part, "".join(order), step]
                for k, fact in enumerate(facts):
                    row[k] += fact
                gone |= fails[name]
    for (part, order, step), row in want.items():
        row[6] = shares[part, order[step - 1]]
    return want


def test_filter_audit(spark):
    docs, texts = corpus(spark, 8)
    sources = {r.doc_id: r.source or "" for r in docs.collect()}
    ids = sorted(texts)
    good, toxic = set(ids[::3]), set(ids[::7])
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in ids] + [(None, 1, 1), (ids[0], 1, 1)],
                                   "doc_id long, quality int, toxic int")
    want = expected_audit([(i, texts[i] or "", sources[i]) for i in ids], good, toxic)
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert got == want


def expected_forms(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall(r"[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    near = defaultdict(set)
    for a in known:
        for b in known:
            longer, shorter = (a, b) if len(a) > len(b) else (b, a)
            if (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                    or len(longer) == len(shorter) + 1 and any(longer[:k] + longer[k + 1:] == shorter for k in range(len(longer)))):
                near[a].add(b)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-known[x], x))
        if known[best] >= 3 * known[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.mark.parametrize("chunks", [1024, 1])
def test_spelling_variants(spark, monkeypatch, chunks):
    monkeypatch.setattr(variants, "PASS_CHUNKS", chunks)
    docs, texts = corpus(spark, 9, 60)
    # Made-up slips: a chain of forms, doubled letters, accents, and a word longer than any filter range.
    slips = " ".join(["garden"] * 40 + ["gardn"] * 9 + ["gardnn"] * 3 + ["éàßé"] * 7 + ["ÉÀßé", "éàßéé", "éàßéé"] + ["x" * 90] * 2 + ["x" * 91] * 8)
    more = spark.createDataFrame([(None, slips, None, None, 0, "", "")], SCHEMA)
    got = spelling_variants(docs.unionByName(more), min_letters=4, ratio=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == expected_forms([*texts.values(), slips])


def test_empty_tables(spark, empty, tokenizer):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert count_tokens(empty, tokenizer).count() == 0
    assert audit_filters(empty, labels).count() == 0
    assert spelling_variants(empty).count() == 0
