"""Benchmark items inside documents, by SimHash fingerprints of item-sized windows.

Documents are read in windows of an item's length; one that is a little shorter
than an item is a window as a whole. Window and item are compared
on their five-word shingles, each weighted by how often it occurs: the sum of
smaller weights over the sum of larger ones must reach `SIMILARITY`.

Candidates come from fingerprints: each bit is the one that most shingles of the
window have in that place, so similar windows differ in few bits. Fingerprints
are cut into blocks. Two that differ in at most `RADIUS` bits differ in at most
`FLIPS` bits of some block, so a join of windows with all such neighbours of the
items' blocks finds every one of these pairs. At a similarity of exactly 0.8
about 15 % of the bits differ, and the radius is 32 %.

Only windows that can reach the similarity get a fingerprint. A table of
fixed size, one slot per shingle hash, holds the length of the item that has
the shingle (or `SEVERAL`); a window must find its own length in enough slots.

Words ignore the case of all letters, and ASCII signs. Items of fewer than five words have no
shingle and match nothing, as do null texts. Results have one row per document
and item, with the best window. Rows without an id are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored
from tourneycast.llm.words import LETTERS, MULTIPLIER, hash_words, mix, pieces, shingles, text_bytes

WIDTH = 5
SIMILARITY = 0.8
SLOT_BITS = 22
SEVERAL = 65535
BLOCKS = 8
BLOCK_BITS = 12
FLIPS = 3
RADIUS = BLOCKS * (FLIPS + 1) - 1
WINDOW_SHINGLES = 1 << 17    # fingerprinted at a time
SCHEMA = "id long, length int, print array<int>, shingles binary"


def fingerprints(lists: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingles, one number per block of bits."""
    values = np.stack([mix(lists), mix(lists ^ np.uint64(MULTIPLIER))], axis=2)
    bits = np.unpackbits(values.view(np.uint8), axis=2)[:, :, :BLOCKS * BLOCK_BITS]
    most = 2 * bits.sum(1, dtype=np.int64) > lists.shape[1]
    return most.reshape(len(lists), BLOCKS, BLOCK_BITS) @ (1 << np.arange(BLOCK_BITS))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Index and shingle hashes of each text with at least one shingle."""
    data, bounds = text_bytes(column)
    for a, b in pieces(bounds):
        words, text, _ = hash_words(LETTERS[data[bounds[a]:bounds[b]]], bounds[a:b + 1] - bounds[a])
        value, owner = shingles(words, text, WIDTH)
        at, ends = np.searchsorted(text, np.arange(b - a + 1)), np.searchsorted(owner, np.arange(b - a + 1))
        for i in np.flatnonzero(np.diff(at) >= WIDTH):
            yield a + int(i), value[ends[i]:ends[i + 1]]


def _listed(rows: list, batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    at, length, prints, values = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [batch[key].take(pa.array(at, pa.int64())), pa.array(length, pa.int32()), pa.array(prints, pa.list_(pa.int32())),
         pa.array(values, pa.binary())], ["id", "length", "print", "shingles"])


def benchmark_prints(benchmark: DataFrame) -> DataFrame:
    """id, length in words, fingerprint and shingles of each item."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, len(value) + WIDTH - 1, fingerprints(value[None])[0], value.tobytes())
                    for i, value in _texts(batch["text"])]
            yield _listed(rows, batch, "item_id")
    return (benchmark.filter("item_id is not null").select("item_id", F.lower("text").alias("text"))
            .mapInArrow(describe, SCHEMA))


def length_slots(items: DataFrame) -> np.ndarray:
    """The fixed-size table from shingle slot to item length."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, value in zip(batch["length"].to_pylist(), batch["shingles"], strict=True):
                slot = (np.frombuffer(value.as_buffer(), np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot), pa.array(np.full(len(slot), min(length, SEVERAL), np.int32))], ["slot", "length"])
    found = (items.select("length", "shingles").mapInArrow(slots, "slot int, length int")
             .groupBy("slot").agg(F.min("length").alias("low"), F.max("length").alias("high")).toPandas())
    table = np.zeros(1 << SLOT_BITS, np.uint16)
    table[found["slot"]] = np.where(found["low"] == found["high"], found["low"], SEVERAL)
    return table


def candidate_windows(docs: DataFrame, slots: np.ndarray, lengths: np.ndarray) -> DataFrame:
    """id, length, fingerprint and shingles of the windows that may match an item of their length."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, value in _texts(batch["text"]):
                held = slots[value >> np.uint64(64 - SLOT_BITS)]
                hits = held[held > 0]
                if len(hits) < SIMILARITY * (lengths[0] - WIDTH + 1):
                    continue
                sizes = lengths if (hits == SEVERAL).any() else np.unique(hits)
                for length in sizes[SIMILARITY * (sizes - WIDTH + 1.0) <= len(value)].astype(int):
                    full = length - WIDTH + 1
                    span = min(full, len(value))
                    total = np.concatenate([[0], np.cumsum((held == min(length, SEVERAL)) | (held == SEVERAL))])
                    starts = np.flatnonzero(total[span:] - total[:-span] >= SIMILARITY * full)
                    for part in np.array_split(starts, len(starts) * span // WINDOW_SHINGLES + 1) if len(starts) else ():
                        prints = fingerprints(np.lib.stride_tricks.sliding_window_view(value, span)[part])
                        rows += [(i, length, p, value[s:s + span].tobytes()) for s, p in zip(part, prints, strict=True)]
                if len(rows) > 20_000:
                    yield _listed(rows, batch, "doc_id")
                    rows = []
            yield _listed(rows, batch, "doc_id")
    return (docs.filter("doc_id is not null").select("doc_id", F.lower("text").alias("text"))
            .mapInArrow(scan, SCHEMA))


def close_prints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """length, print and item_print of all fingerprints of equal length that differ in at most RADIUS bits."""
    masks = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda m: F.bit_count(m) <= FLIPS)
    seen = windows.select("length", "print").distinct().select("length", "print", F.posexplode("print").alias("block", "value"))
    near = (items.select("length", F.col("print").alias("item_print")).distinct()
            .select("length", "item_print", F.posexplode("item_print").alias("block", "own"))
            .select("length", "item_print", "block", F.explode(F.transform(masks, lambda m: F.col("own").bitwiseXOR(m))).alias("value")))
    apart = F.aggregate(F.zip_with("print", "item_print", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    # Neighbours grow with the benchmark, which the planner cannot foresee: never broadcast them.
    return (seen.join(near.hint("merge"), ["length", "block", "value"]).filter(apart <= RADIUS)
            .select("length", "print", "item_print").distinct())


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger weights of two shingle lists."""
    one, two = Counter(a.tolist()), Counter(b.tolist())
    return (one & two).total() / max((one | two).total(), 1)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and similarity for every benchmark item found in a document."""
    items = stored(benchmark_prints(benchmark))
    lengths = np.sort([r["length"] for r in items.select("length").distinct().collect()])
    slots = length_slots(items)
    windows = stored(candidate_windows(docs, slots, lengths if len(lengths) else np.array([1 << 30])))
    pairs = (windows.join(close_prints(windows, items), ["length", "print"])
             .join(items.select(F.col("id").alias("item_id"), "length", F.col("print").alias("item_print"),
                                F.col("shingles").alias("item_shingles")), ["length", "item_print"])
             .select(F.col("id").alias("doc_id"), "item_id", "shingles", "item_shingles"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = [weighted_similarity(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                        for a, b in zip(batch["shingles"], batch["item_shingles"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(likeness, pa.float64())],
                                             ["doc_id", "item_id", "similarity"])

    return (pairs.mapInArrow(verify, "doc_id long, item_id long, similarity double")
            .filter(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def leaked_items(spark, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
