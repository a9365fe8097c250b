"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average embedding of its hashed byte 2-, 3- and 4-grams; a
linear softmax over that average gives the languages. Embeddings and softmax
are trained together by stochastic gradient descent on a bounded sample that
takes every language in turn. Because both layers are linear, scoring needs
only their product: one row of logits per n-gram bucket.

Scores are softmax probabilities, with a temperature fitted on held-back
sample rows. `rejected` marks texts whose score is below the level at which
the held-back rows reach `MIN_PRECISION`. A null text, and one without a
letter, is `und` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored
from tourneycast.llm.words import pieces, text_bytes

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
SAMPLE_ROWS = 6000
EPOCHS = 12
BATCH = 64
MIN_PRECISION = 0.98
UNKNOWN = "und"


def _profiles(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the share of its byte n-grams that falls into each bucket."""
    data, bounds = text_bytes(column)
    for a, b in pieces(bounds, 1 << 20):
        part = data[bounds[a]:bounds[b]]
        folded = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint32)
        gram, buckets = folded, []
        for n in (2, 3, 4):
            gram = (gram[:-1] << np.uint32(8)) | folded[n - 1:] if len(gram) > 1 else gram[:0]
            buckets.append(((gram * np.uint32(0x9E3779B1)) ^ np.uint32(n)) >> np.uint32(32 - BUCKET_BITS))
        for i in range(a, b):
            first, last = bounds[i] - bounds[a], bounds[i + 1] - bounds[a]
            counts = np.zeros(BUCKETS, np.float32)
            for n, found in zip((2, 3, 4), buckets, strict=True):
                counts += np.bincount(found[first:max(first, last - n + 1)], minlength=BUCKETS)
            yield counts / max(counts.sum(), 1)


@dataclass
class LanguageModel:
    """Logits per bucket, with the temperature already divided out."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    reject_below: float

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and probability of the best language of each profile."""
        chance = _softmax(profiles @ self.logits + self.bias)
        return chance.argmax(1), chance.max(1)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _shares(profiles: np.ndarray) -> np.ndarray:
    """Rows of counts as shares of their sum."""
    x = profiles.astype(np.float32)
    return x / np.maximum(x.sum(1, keepdims=True), 1)


def fit(profiles: np.ndarray, labels: list[str], seed: int = 7) -> LanguageModel:
    """Train on profiles (rows x BUCKETS, any scale) and their languages; every tenth row calibrates."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weight = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    spread = [np.full_like(p, 1e-8) for p in (embed, weight, bias)]
    held = np.arange(len(y)) % 10 == 9 if len(y) >= 100 else np.zeros(len(y), bool)
    train = np.flatnonzero(~held)
    for _ in range(max(EPOCHS, 2000 * BATCH // max(len(train), 1) // 4)):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // BATCH)):
            x = _shares(profiles[rows])
            hidden = x @ embed
            error = _softmax(hidden @ weight + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            steps = (x.T @ (error @ weight.T), hidden.T @ error, error.sum(0))
            for value, total, step in zip((embed, weight, bias), spread, steps, strict=True):
                total += step * step
                value -= 0.1 * step / np.sqrt(total)
    z, truth = (_shares(profiles[held]) @ embed) @ weight + bias, y[held]
    heat, reject = 1.0, 0.0
    if len(truth):
        def loss(t: float) -> float:
            return -np.log(_softmax(z / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        heat = min(np.geomspace(0.25, 4, 33), key=loss)
        best, right = _softmax(z / heat).max(1), z.argmax(1) == truth
        order = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= MIN_PRECISION)
        reject = float(best[order][good[-1]]) if len(good) and good[-1] < len(order) - 1 else 0.0
    return LanguageModel(languages, (embed @ weight / heat).astype(np.float32), bias / heat, reject)


def train_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most `rows` labelled documents, the same number of each language where they last."""
    known = docs.filter("lang is not null and text is not null and doc_id is not null").filter(F.length("text") > 0)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = stored(known.select("doc_id", "lang", turn.alias("turn")).filter(F.col("turn") <= rows)
                    .orderBy("turn", "lang").limit(rows).select(F.col("doc_id").alias("id"), F.col("lang").alias("label")))
    return known.join(picked, F.col("doc_id") == F.col("id")).select("doc_id", "text", "label")


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on a sample of `docs` (doc_id, text, lang), or None if no document has a language."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [(x * 65535).astype(np.uint16).tobytes() for x in _profiles(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(blobs, pa.binary())],
                                             ["doc_id", "label", "profile"])

    sample = (train_sample(docs, rows).mapInArrow(profile, "doc_id long, label string, profile binary")
              .toPandas().sort_values("doc_id", kind="stable"))
    if sample.empty:
        return None
    labels = list(sample["label"])
    profiles = np.frombuffer(b"".join(sample.pop("profile")), np.uint16).reshape(-1, BUCKETS)
    return fit(profiles, labels)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of `docs` (doc_id, text)."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, block = [], [], []
            lettered = batch["lettered"].to_numpy(zero_copy_only=False)

            def flush() -> None:
                best, chance = model.predict(np.stack(block))
                names.extend(model.languages[i] for i in best)
                scores.extend(chance.astype(float))
                block.clear()

            for x in _profiles(batch["text"]) if model else ():
                block.append(x)
                if len(block) == 128:
                    flush()
            if block:
                flush()
            if not model:
                names, scores, lettered = [UNKNOWN] * len(batch), [0.0] * len(batch), lettered & False
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([n if ok else UNKNOWN for n, ok in zip(names, lettered, strict=True)], pa.string()),
                pa.array(np.where(lettered, np.clip(scores, 0, 1), 0.0), pa.float64()),
                pa.array(~lettered | (np.asarray(scores) < (model.reject_below if model else 1)), pa.bool_()),
            ], ["doc_id", "lang_pred", "score", "rejected"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", "text", lettered.alias("lettered"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in one of `folds` folds, by the CRC-32 of its id as text; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    model = train(docs.filter(~held_out(4, 2)).select("doc_id", "text", "lang"))
    found = identify(docs, model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")
