"""Small corpora made up for the tests, with the odd cases every operator must take."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def vocabulary(rng: random.Random, n: int, syllables: str = "ba ce di fo gu la me ni po ru sa te vi xo zu") -> list[str]:
    return ["".join(rng.choice(syllables.split()) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def corpus(spark: SparkSession, seed: int = 1, n: int = 120) -> tuple[DataFrame, dict[int, str | None]]:
    """Documents with copies, near copies, shared passages, nulls, blanks, signs, one long text, and clashing columns."""
    rng = random.Random(seed)
    words = vocabulary(rng, 400)
    line = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passage = "\n".join(line(15) for _ in range(4))
    texts: list[str | None] = [None, "", " \n\t ", "One", "ÄÖ ß é x 中文", "Same Same Same " * 40, line(9000)]
    while len(texts) < n:
        kind, old = rng.random(), rng.choice(texts[6:])
        if kind < 0.15:
            texts.append(old)
        elif kind < 0.3:
            part = old.split(" ")
            part[rng.randrange(len(part))] = "edited"
            texts.append(" ".join(part))
        elif kind < 0.45:
            texts.append(f"{line(20)}\n{passage}\n{line(10)}")
        else:
            texts.append("\n".join(line(rng.randint(1, 30)).capitalize() + "." for _ in range(rng.randint(1, 8))))
    ids = rng.sample(range(10_000), n)
    texts_by_id = dict(zip(ids, texts, strict=True))
    rows = [(i, t, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s1", "s2", "s3", None]), len(t or ""), "x", "y")
            for i, t in texts_by_id.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), texts_by_id


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> list[str]:
    """Words by the library's rule: A-Z folded, split at ASCII white space only."""
    import re
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
