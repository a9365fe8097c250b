"""Spelling variants of words, found by probing their edits in Bloom filters.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Every word's deletions and replacements are generated as hashes and probed
in Bloom filters of the vocabulary, one range per word length. Each near pair is
generated once: from the longer word, or from the one with the smaller letter. Only
the edits that a filter holds become strings and are joined with the vocabulary,
which removes false positives.

Filters are broadcast in parts of at most `PASS_CHUNKS` chunks. A vocabulary with more
takes several passes over its edits, so a broadcast never outgrows that size.

A word's form is its most frequent near word (ties: the smallest), if that occurs at
least `ratio` times as often; `root` follows forms to the last. Null texts have no
words. Repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import stored
from tourneycast.llm.words import INVERSE, MULTIPLIER, mix, powers

# Runs of A-Z, a-z and U+00C0-U+00FF in UTF-8, after A-Z became lower case.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
HELD_WORDS = 250_000

VALUE = mix(np.arange(1, 257, dtype=np.uint64))
SHARDS = 64  # longer words share the last one
SLOTS = 1 << 13  # of 64 bits, in a chunk
WORDS_PER_CHUNK = SLOTS * 2
PASS_CHUNKS = 1024  # 64 MB
PROBES = 1 << 18


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all letter runs of `docs` (text), with A-Z folded."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()),
                                               pa.array(list(found.values()), pa.int64())], ["word", "n"])
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(RUN.findall((text.as_py() or "").encode().lower()))
                if len(found) > HELD_WORDS:
                    yield listed()
                    found = Counter()
        yield listed()
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """Words as one array of letters (one byte each), with hashes of all their beginnings."""

    def __init__(self, words: list[str]) -> None:
        self.size = np.array([len(w) for w in words], np.int64)
        self.letter = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.first = np.cumsum(self.size) - self.size
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.at = np.arange(len(self.letter)) - self.first[self.word]
        self.power = powers(MULTIPLIER, int(self.size.max(initial=1)))
        total = np.cumsum(VALUE[self.letter] * self.power[self.at], dtype=np.uint64)
        before = np.append(np.uint64(0), total)[self.first]
        self.upto = total - before[self.word]  # hash of the word up to this letter
        self.hash = self.upto[self.first + self.size - 1] if len(words) else total


def filter_slots(value: np.ndarray, length: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the 64-bit slot of each hashed word, and the four bits it has there.

    The chunks of length shard s are numbers start[s] to start[s + 1].
    """
    value = mix(value)
    shard = np.minimum(length, SHARDS - 1)
    slots = ((start[shard + 1] - start[shard]) * SLOTS).astype(np.uint64)
    slot = ((value >> np.uint64(32)) * slots) >> np.uint64(32)
    bits = np.zeros_like(value)
    for k in range(4):
        bits |= np.uint64(1) << ((value >> np.uint64(6 * k)) & np.uint64(63))
    return slot.astype(np.int64) + start[shard] * SLOTS, bits


def build_filters(vocabulary: DataFrame, start: np.ndarray, low: int, high: int) -> np.ndarray:
    """The slots of chunks `low` to `high`, each chunk filled by one small group of words."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Letters(batch["word"].to_pylist())
            slot, bits = filter_slots(words.hash, words.size, start)
            inside = (slot >= low * SLOTS) & (slot < high * SLOTS)
            yield pa.RecordBatch.from_arrays([pa.array(slot[inside] // SLOTS), pa.array(slot[inside] % SLOTS),
                                              pa.array(bits[inside].view(np.int64))], ["chunk", "slot", "bits"])

    def fill(group: pa.Table) -> pa.Table:
        held = np.zeros(SLOTS, np.uint64)
        np.bitwise_or.at(held, group["slot"].to_numpy(), group["bits"].to_numpy().view(np.uint64))
        return pa.table({"chunk": group["chunk"][:1], "held": pa.array([held.tobytes()], pa.binary())})

    held = np.zeros((high - low, SLOTS), np.uint64)
    for row in (vocabulary.select("word").mapInArrow(place, "chunk long, slot long, bits long")
                .groupBy("chunk").applyInArrow(fill, "chunk long, held binary").toLocalIterator()):
        held[row["chunk"] - low] = np.frombuffer(row["held"], np.uint64)
    return held.ravel()


def edits(words: Letters, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, length, position in `words.letter` and new letter (0: deleted) of each edit that stands for its pair."""
    last = words.hash[words.word]
    before = np.where(words.at > 0, np.append(np.uint64(0), words.upto[:-1]), np.uint64(0))
    # Deleting either of two equal neighbours gives the same word.
    same = np.concatenate([[False], words.letter[1:] == words.letter[:-1]]) & (words.at > 0)
    place = np.flatnonzero(~same)
    yield (before + (last - words.upto) * np.uint64(INVERSE))[place], words.size[words.word[place]] - 1, place, np.zeros(len(place), np.uint8)
    step = max(1, PROBES // max(len(alphabet), 1))
    for a in range(0, len(words.letter), step):
        letter = words.letter[a:a + step]
        old, new = np.nonzero(letter[:, None] < alphabet)
        place = old + a
        change = (VALUE[alphabet[new]] - VALUE[letter[old]]) * words.power[words.at[place]]
        yield last[place] + change, words.size[words.word[place]], place, alphabet[new]


def edited(words: Letters, place: np.ndarray, letter: np.ndarray) -> list[str]:
    """The words after the given edits."""
    found = []
    for at, new in zip(place.tolist(), letter.tolist(), strict=True):
        first = words.first[words.word[at]]
        whole = words.letter[first:first + words.size[words.word[at]]].tobytes()
        found.append((whole[:at - first] + (bytes([new]) if new else b"") + whole[at - first + 1:]).decode("latin-1"))
    return found


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): every pair of near words of `vocabulary` (word, n), once."""
    rows = dict(vocabulary.groupBy(F.least(F.length("word"), F.lit(SHARDS - 1)).alias("shard")).count().collect())
    start = np.concatenate([[0], np.cumsum([-(-rows.get(s, 0) // WORDS_PER_CHUNK) for s in range(SHARDS)])]).astype(np.int64)
    # At most the 96 letters that a run may hold.
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.sort(np.array([ord(r["letter"]) for r in letters if r["letter"]], np.uint8))
    context, found = vocabulary.sparkSession.sparkContext, None
    for low in range(0, int(start[-1]), PASS_CHUNKS):
        high = min(low + PASS_CHUNKS, int(start[-1]))
        filters = context.broadcast(build_filters(vocabulary, start, low, high))

        def probe(batches: Iterator[pa.RecordBatch], low=low, high=high, filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = Letters(batch["word"].to_pylist())
                for value, length, place, letter in edits(words, alphabet):
                    slot, bits = filter_slots(value, length, start)
                    slot -= low * SLOTS
                    inside = (slot >= 0) & (slot < (high - low) * SLOTS) & (start[np.minimum(length, SHARDS - 1) + 1] > start[np.minimum(length, SHARDS - 1)])
                    hit = np.flatnonzero(inside)
                    hit = hit[(filters.value[slot[hit]] & bits[hit]) == bits[hit]]
                    owner = pa.array(words.word[place[hit]])
                    yield pa.RecordBatch.from_arrays([batch["word"].take(owner), batch["n"].take(owner),
                                                      pa.array(edited(words, place[hit], letter[hit]), pa.string())], ["a", "n_a", "b"])

        likely = vocabulary.select("word", "n").mapInArrow(probe, "a string, n_a long, b string")
        pairs = stored(likely.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b"))
        filters.unpersist()
        found = pairs if found is None else found.unionByName(pairs)
    return found if found is not None else vocabulary.select(
        F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("word").alias("b"), F.col("n").alias("n_b")).limit(0)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of `forms` (word, form).

    A form occurs several times as often as its word, so chains are short. Each step doubles the distance.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return found


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of `docs` (text) with enough letters and occurrences."""
    counts = word_counts(docs).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    vocabulary = stored(counts.repartition("word"))
    pairs = near_pairs(vocabulary)
    both = (pairs.select(F.col("a").alias("near"), F.col("n_a").alias("m"), F.col("b").alias("word"))
            .unionByName(pairs.select(F.col("b").alias("near"), F.col("n_b").alias("m"), F.col("a").alias("word"))))
    best = (both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.m")).alias("m")))
    chosen = F.col("m") >= F.col("n") * ratio
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("m")).alias("form_n")))
    return (found.join(roots(found.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
