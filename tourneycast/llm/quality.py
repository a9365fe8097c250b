"""Document quality by co-training two views.

The text view sees which words a document holds and which
beginnings of words it repeats, since inflected forms are rare one by one; the page view sees its
metadata and layout (source, language, length, shares of capitals, symbols,
digits and distinct words). Each is a logistic model over hashed yes/no
features. Over a few rounds each view labels the unlabelled documents it is
sure of, by its precision on held-back labels, for the other view to learn from. A
small logistic model over both calibrated views, fitted on held-back labels,
gives the final score of every document.

Models learn from at most `LABELLED_ROWS` labelled and `POOL_ROWS` unlabelled
documents; every document is scored on its whole text. A document is unwanted
if its quality label is 0 or its toxic label is 1. Null text is an empty text.
With labels of one kind only, every document gets that kind's share as score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored, unused_name
from tourneycast.llm.words import LETTERS, SPACE, hash_words, mix, pieces, text_bytes

LABELLED_ROWS = 8000
POOL_ROWS = 4000
ROUNDS = 3
SURE = 0.98
SURE_ROWS = 20
WORD_BITS = 18
STEM = 5
REPEATS = 3
MIN_TIE = 5.0
BINS = 12
LAYOUT = ("bytes", "capitals", "symbols", "digits", "lines", "distinct", "word_length")

_CAPITAL, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[65:91] = True
_DIGIT[48:58] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:127] = True
_SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123), *b".,'\"-?!;:()"]] = False


def _stems(letters: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Bucket of the first `STEM` bytes of each word, or -1 for a shorter word."""
    padded = np.append(_FOLDED[letters], np.full(STEM, 32, np.uint8))
    stem, whole = np.zeros(len(start), np.uint64), np.ones(len(start), bool)
    for k in range(STEM):
        byte = padded[start + k]
        stem = stem * np.uint64(256) + byte
        whole &= ~SPACE[byte]
    return np.where(whole, (mix(stem) >> np.uint64(64 - WORD_BITS)).astype(np.int32), -1)


def _views(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of words and of repeated stems, and layout figures, of each text."""
    data, bounds = text_bytes(column)
    for a, b in pieces(bounds):
        part, edges = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
        letters = LETTERS[part]
        words, text, start = hash_words(letters, edges)
        buckets = (words >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        stems = _stems(letters, start)
        ends = np.searchsorted(text, np.arange(b - a + 1))
        shares = []
        for kind in (_CAPITAL, _SYMBOL, _DIGIT, SPACE):
            total = np.concatenate([[0], np.cumsum(kind[part], dtype=np.int64)])
            shares.append(total[edges[1:]] - total[edges[:-1]])
        breaks = np.searchsorted(np.flatnonzero(part == 10), edges)
        for i in range(b - a):
            found = np.unique(buckets[ends[i]:ends[i + 1]])
            stem, times = np.unique(stems[ends[i]:ends[i + 1]], return_counts=True)
            repeated = stem[(times >= REPEATS) & (stem >= 0)]
            size, n = max(int(edges[i + 1] - edges[i]), 1), max(int(ends[i + 1] - ends[i]), 1)
            yield np.union1d(found, repeated), np.array([np.log(size), shares[0][i] / size, shares[1][i] / size, shares[2][i] / size,
                                   (breaks[i + 1] - breaks[i]) / n, len(found) / n ** 0.8,
                                   (size - shares[3][i]) / n], np.float64)


@dataclass
class View:
    """A logistic model over yes/no features, with Platt calibration."""

    size: int
    weight: np.ndarray = field(init=False)
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        self.weight = np.zeros(self.size, np.float32)

    def raw(self, features: list[np.ndarray]) -> np.ndarray:
        ends = np.cumsum([len(f) for f in features])
        total = np.concatenate([[0.0], np.cumsum(self.weight[np.concatenate([*features, np.zeros(0, np.int32)])
                                                             .astype(np.int64)], dtype=np.float64)])
        return total[ends] - total[np.concatenate([[0], ends[:-1]])] + self.bias

    def logit(self, features: list[np.ndarray]) -> np.ndarray:
        return np.clip(self.slope * self.raw(features) + self.shift, -12, 12)

    def fit(self, features: list[np.ndarray], y: np.ndarray, least: float, steps: int = 250, ridge: float = 0.03) -> None:
        """Keep the features that depart from the average by `least` standard errors, then minimise the log loss."""
        row = np.repeat(np.arange(len(y)), [len(f) for f in features])
        column = np.concatenate(features).astype(np.int64)
        bad = np.bincount(column, weights=y[row], minlength=self.size)
        seen = np.bincount(column, minlength=self.size)
        share = y.mean()
        tie = np.abs(bad - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
        chosen = np.flatnonzero((tie > least) & (seen >= 3))
        slot = np.full(self.size, -1)
        slot[chosen] = np.arange(len(chosen))
        inside = slot[column] >= 0
        row, column = row[inside], slot[column[inside]]
        w, bias = np.zeros(len(chosen) + 1), np.log(share / (1 - share))
        w[-1] = bias
        first, second = np.zeros_like(w), np.zeros_like(w)
        for t in range(1, steps + 1):
            z = np.bincount(row, weights=w[column], minlength=len(y)) + w[-1]
            error = _chance(z) - y
            slope = np.append(np.bincount(column, weights=error[row], minlength=len(chosen)) + ridge * w[:-1], error.sum())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            w -= 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-9)
        self.weight = np.zeros(self.size, np.float32)
        self.weight[chosen], self.bias = w[:-1], float(w[-1])

    def calibrate(self, features: list[np.ndarray], y: np.ndarray) -> None:
        self.slope, self.shift = _logistic(np.c_[self.raw(features)], y)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept of a small logistic regression, by Newton steps."""
    x = np.c_[np.clip(x, -20, 20), np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.05)
    for _ in range(25):
        p = _chance(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def _sure_beyond(logit: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logits below and above which held-back rows are right in a share of `SURE`, on `SURE_ROWS` or more."""
    limits = []
    for sign, right in ((1, y == 0), (-1, y == 1)):
        order = np.argsort(sign * logit, kind="stable")
        n = np.arange(1, len(order) + 1)
        good = np.flatnonzero((np.cumsum(right[order]) >= SURE * n) & (n >= SURE_ROWS))
        limits.append(logit[order[good[-1]]] if len(good) else -sign * np.inf)
    return limits[0], limits[1]


@dataclass
class QualityModel:
    """Both views, the bin edges of the page view, and how the views are combined."""

    text: View
    page: View
    edges: np.ndarray
    blend: np.ndarray

    def score(self, words: list[np.ndarray], page: list[np.ndarray]) -> np.ndarray:
        """Columns: probability that a document is wanted, by both views, by text, by page."""
        a, b = self.text.logit(words), self.page.logit(page)
        return _chance(-np.c_[np.c_[a, b, np.ones(len(a))] @ self.blend, a, b])


def _page_features(layout: np.ndarray, names: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """One bin per layout figure, then the hashed source and language."""
    bins = np.stack([np.searchsorted(edges[j], layout[:, j], "right") + j * (BINS + 1) for j in range(len(LAYOUT))], 1)
    return list(np.c_[bins, names + len(LAYOUT) * (BINS + 1)].astype(np.int32))


def co_train(words: list[np.ndarray], layout: np.ndarray, names: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit on rows with y 1 (unwanted) or 0; rows with y -1 are the unlabelled pool."""
    labelled = np.flatnonzero(y >= 0)
    edges = np.quantile(layout[labelled] if len(labelled) else layout, np.linspace(0.02, 0.98, BINS), axis=0).T
    page = _page_features(layout, names, edges)
    views = {"text": (View(1 << WORD_BITS), words, MIN_TIE),
             "page": (View(len(LAYOUT) * (BINS + 1) + 512), page, 0.0)}
    take = lambda rows, data: [data[i] for i in rows]
    held, base = labelled[np.arange(len(labelled)) % 4 == 3], labelled[np.arange(len(labelled)) % 4 != 3]
    if len(set(y[base])) < 2 or len(set(y[held])) < 2:
        share = np.clip(y[labelled].mean() if len(labelled) else 0.0, 0.01, 0.99)
        return QualityModel(views["text"][0], views["page"][0], edges, np.array([0, 0, np.log(share / (1 - share))]))
    pool = np.flatnonzero(y < 0)
    learned = {"text": y.copy(), "page": y.copy()}
    for turn in range(ROUNDS + 1):
        for name, (view, data, least) in views.items():
            extra = pool[learned[name][pool] >= 0]
            rows = np.concatenate([base, extra])
            view.fit(take(rows, data), learned[name][rows].astype(float), least)
            view.calibrate(take(held, data), y[held].astype(float))
        if turn == ROUNDS or not len(pool):
            break
        for name, other in (("text", "page"), ("page", "text")):
            view, data, _ = views[name]
            low, high = _sure_beyond(view.logit(take(held, data)), y[held])
            logit = view.logit(take(pool, data))
            learned[other][pool] = np.where(logit > high, 1, np.where(logit < low, 0, -1))
    logits = np.c_[views["text"][0].logit(take(held, words)), views["page"][0].logit(take(held, page))]
    return QualityModel(views["text"][0], views["page"][0], edges, _logistic(logits, y[held].astype(float)))


def _names(docs: DataFrame) -> list:
    """Hashed source and language, as feature numbers."""
    return [F.pmod(F.xxhash64(F.coalesce(F.col("source"), F.lit(""))), F.lit(384)).cast("int").alias("source_slot"),
            (F.pmod(F.xxhash64(F.coalesce(F.col("lang"), F.lit(""))), F.lit(128)) + 384).cast("int").alias("lang_slot")]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on `docs` (doc_id, text, lang, source) and `labels` (doc_id, quality, toxic)."""
    unwanted = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)
    known = (labels.filter("doc_id is not null and (quality is not null or toxic is not null)")
             .groupBy(F.col("doc_id").alias("id")).agg(F.max(unwanted).alias("y")))
    known = known.join(docs.select(F.col("doc_id").alias("id")), "id", "left_semi")
    pool = (docs.select(F.col("doc_id").alias("id")).filter("id is not null").distinct()
            .join(known, "id", "left_anti").withColumn("y", F.lit(-1)))
    by_hash = (F.xxhash64("id"), "id")
    sample = stored(known.orderBy(*by_hash).limit(LABELLED_ROWS)
                    .unionByName(pool.orderBy(*by_hash).limit(POOL_ROWS)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_views(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["y"], batch["source_slot"], batch["lang_slot"],
                 pa.array([w.tobytes() for w, _ in found], pa.binary()),
                 pa.array([x.tobytes() for _, x in found], pa.binary())],
                ["doc_id", "y", "source_slot", "lang_slot", "words", "layout"])

    rows = (docs.join(sample, F.col("doc_id") == F.col("id")).select("doc_id", "text", "y", *_names(docs))
            .mapInArrow(features, "doc_id long, y int, source_slot int, lang_slot int, words binary, layout binary")
            .toPandas().sort_values(["doc_id", "layout"], kind="stable"))
    layout = np.frombuffer(b"".join(rows["layout"]), np.float64).reshape(-1, len(LAYOUT))
    if not len(rows):
        layout = np.zeros((1, len(LAYOUT)))
        return co_train([np.zeros(0, np.int32)], layout, np.zeros((1, 2), int), np.array([0]))
    return co_train([np.frombuffer(w, np.int32) for w in rows["words"]], layout,
                    rows[["source_slot", "lang_slot"]].to_numpy(), rows["y"].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Every row of `docs` with score, text_score, page_score and wanted."""
    docs = docs.drop("score", "text_score", "page_score", "wanted")
    columns = docs.columns
    slots = [unused_name(docs, c) for c in ("source_slot", "lang_slot")]
    added = ["score", "text_score", "page_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, layout = zip(*_views(batch["text"]), strict=True) if len(batch) else ((), ())
            names = np.c_[*(batch[c].to_numpy() for c in slots)]
            page = _page_features(np.array(layout).reshape(-1, len(LAYOUT)), names, model.edges)
            scores = model.score(list(words), page) if len(batch) else np.zeros((0, 3))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *(pa.array(scores[:, j]) for j in range(3))], [*columns, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.select("*", *(x.alias(c) for x, c in zip(_names(docs), slots, strict=True))).mapInArrow(score, f"{schema}, score double, text_score double, page_score double")
            .withColumn("wanted", F.col("score") >= threshold))


def document_quality(spark, folder: str) -> DataFrame:
    """Probability that each document is worth keeping, and whether it is kept."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", "source")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, model).drop("text", "lang", "source")
