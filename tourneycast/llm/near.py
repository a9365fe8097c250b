"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is its set of distinct word shingles. Its sketch is the k smallest
hashes of that set, so the k smallest values of two sketches together are a
uniform sample of the union. Steps:

1. Documents with equal sets form one class and go on as one representative.
2. Inverted lists map runs of neighbouring retained values to documents. If at
   most a share `1 - t` of a union is missing from the overlap, the missing
   values cannot break up every run; see `run_lengths`. For sets within the
   sketch this is certain; for larger ones a pair at the very threshold is
   missed with a chance under 4 in a million.
3. In every list, each document is paired with the one that shares most lists,
   which for a family of copies is close to the original. This keeps pairs in
   proportion to list entries.
4. The union-sketch estimate drops dissimilar pairs, and the exact overlap of
   the full sets confirms links. Pairs down to half the threshold are measured
   too, since step 5 needs to know how a document differs from its centre.
5. Step 3 tests documents against a centre, not against each other. Links that
   it leaves out, between documents of different components, are found through
   the centre: two similar documents either share a shingle that the centre
   lacks, or differ from it in almost the same way; see `_around_centres`.
   Documents with different centres are compared within their common lists.

Null and empty texts have an empty set and link with nothing. Rows that repeat
a doc_id count as copies under one id. A row without doc_id stays by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.components import components
from tourneycast.llm.tables import documents, stored
from tourneycast.llm.words import mix, shingle_sets

SKETCH = 64
ESTIMATE_MARGIN = 0.25
PAIRS_PER_BATCH = 500


@lru_cache(maxsize=4096)
def run_lengths(size: int, percent: int) -> tuple[int, ...]:
    """Lengths of the runs to index for a set of `size` shingles.

    A union of u values with at most d = u * (100 - percent) // 100 values
    outside the overlap has a run of ceil((u - d) / (d + 1)) shared values in a
    row. A similar set's union lies between size and size / t, so both sets
    index the length that belongs to their own union.
    """
    longest = max(1, percent // max(100 - percent, 1))
    if size > SKETCH:
        return (longest,)
    lengths = set()
    for union in range(max(size, 1), size * 100 // percent + 1):
        missing = union * (100 - percent) // 100
        lengths.add(min(longest, -(-(union - missing) // (missing + 1))))
    return tuple(sorted(lengths))


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two set digests and the sketch (upper 32 bits of each value)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int((mix(s).sum(dtype=np.uint64) >> np.uint64(1))),
                     int(np.bitwise_xor.reduce(mix(s ^ np.uint64(0xA5A5A5A5))) >> np.uint64(1)),
                     (s[:SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                    for s in shingle_sets(batch["text"], width)]
            n, one, two, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(kept, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])
    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<int>")


def _sketch(column: pa.Scalar) -> np.ndarray:
    return column.values.to_numpy().view(np.uint32)


def _inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id): one entry per run of neighbouring sketch values."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for doc, size, sketch in zip(batch["id"].to_numpy(), batch["n_shingles"].to_numpy(), batch["sketch"], strict=True):
                values = _sketch(sketch).astype(np.uint64)
                for length in run_lengths(int(size), percent):
                    n = len(values) - length + 1
                    if n < 1:
                        continue
                    key = np.full(n, length, np.uint64)
                    for k in range(length):
                        key = key * np.uint64(0xD6E8FEB86659FD93) + values[k:k + n] + np.uint64(1)
                    keys.append(mix(key).view(np.int64))
                    ids.append(np.full(n, doc))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "id"])
    return sets.select("id", "n_shingles", "sketch").mapInArrow(runs, "key long, id long")


def union_estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the union's smallest values that both sketches hold."""
    union = np.union1d(a, b)[:SKETCH]
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / max(len(union), 1)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes allow the similarity and whose sketches come near it."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [union_estimate(_sketch(a), _sketch(b)) >= percent / 100 - ESTIMATE_MARGIN
                    for a, b in zip(batch["sketch_a"], batch["sketch_b"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                    F.col("sketch").alias(f"sketch_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
            .select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a long, b long"))


def _compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) with the exact comparison of their full shingle sets.

    `linked` says whether they overlap in at least `percent` of their union;
    `size` is b's number of shingles, `missing` how many of a's it lacks, and
    `n_added` how many it has beyond a's, which `added` lists.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [packer.compress((t.as_py() or "").encode()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["id", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        last, known = None, None
        for batch in batches:
            rows = []
            for a, b, text_a, text_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["packed_a"], batch["packed_b"], strict=True):
                read = lambda packed: next(shingle_sets(pa.array([reader.decompress(packed.as_py()).decode()]), width))
                if a != last:
                    last, known = a, read(text_a)
                other = read(text_b)
                added = np.setdiff1d(other, known, assume_unique=True)
                both = len(other) - len(added)
                rows.append((a, b, 100 * both >= percent * (len(known) + len(added)), len(other), len(known) - both,
                             len(added), added.view(np.int64)))
            columns = zip(*rows, strict=True) if rows else [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["a", "b", "linked", "size", "missing", "n_added", "added"])

    wanted = stored(pairs.select(F.col("a").alias("wanted")).unionByName(pairs.select(F.col("b").alias("wanted"))).distinct())
    texts = stored(docs.select("doc_id", "text").join(wanted.hint("merge"), F.col("doc_id") == F.col("wanted"), "left_semi")
                   .mapInArrow(pack, "id long, packed binary").groupBy("id").agg(F.first("packed").alias("packed")))
    side = lambda name: texts.select(F.col("id").alias(name), F.col("packed").alias(f"packed_{name}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "packed_a", "packed_b")
            .mapInArrow(compare, "a long, b long, linked boolean, size long, missing long, n_added long, added array<long>"))


def _sides(table: DataFrame, *shared: str) -> tuple[DataFrame, DataFrame]:
    """Two copies of a table for a self join, other columns ending in _x and _y."""
    return tuple(table.select(*shared, *(F.col(c).alias(f"{c}_{s}") for c in table.columns if c not in shared)) for s in "xy")


def _around_centres(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one centre's documents that may be similar, though in different components.

    If two documents share no shingle that the centre lacks, they differ in all
    they added and at least in the difference of what they miss. That must not
    exceed (100 - percent) / (100 + percent) of their sizes. If both were linked
    to the centre they would be in one component, so one of them is not.
    """
    figures = ["size", "missing", "n_added"]
    room = (F.col("size_x") + F.col("size_y")) * (100 - percent)  # of differing shingles, times 100 + percent
    added = F.col("n_added_x") + F.col("n_added_y")
    missed = F.abs(F.col("missing_x") - F.col("missing_y"))

    entries = members.select("centre", "id", "component", *figures, F.explode("added").alias("shingle"))
    open_ = (entries.groupBy("centre", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("centre", "shingle"))
    x, y = _sides(entries.join(open_, ["centre", "shingle"]), "centre", "shingle")
    least = F.abs(F.col("n_added_x") - F.col("n_added_y")) + missed
    sharing = (x.join(y, ["centre", "shingle"])
               .filter((F.col("component_x") < F.col("component_y")) & (least * (100 + percent) <= room))
               .groupBy("id_x", "id_y", *(f"{c}_{s}" for c in figures for s in "xy"))
               .agg(F.count("*").alias("common"))
               .filter((added + missed - 2 * F.col("common")) * (100 + percent) <= room))
    x, y = _sides(members.select("centre", "id", "component", *figures, "linked"), "centre")
    alike = x.filter("not linked_x").join(y, "centre").filter(
        (F.col("component_x") != F.col("component_y")) & ((added + missed) * (100 + percent) <= room))
    return sharing.select("id_x", "id_y").unionByName(alike.select("id_x", "id_y"))


def _across_centres(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list with different centres and components, if sizes and sketches allow a link.

    Values that both sketches hold are at least as many as the union estimate counts.
    """
    open_ = (lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min("centre").alias("one"), F.max("centre").alias("other"))
             .filter("low < high and one < other").select("key"))
    x, y = _sides(lists.join(open_, "key"), "key")
    both = F.size(F.array_intersect("sketch_x", "sketch_y"))
    length = F.greatest(F.size("sketch_x"), F.size("sketch_y"))
    return (x.join(y, "key").filter(
        (F.col("component_x") < F.col("component_y")) & (F.col("centre_x") != F.col("centre_y"))
        & (F.least("n_shingles_x", "n_shingles_y") * 100 >= F.greatest("n_shingles_x", "n_shingles_y") * percent)
        & (both >= (percent / 100 - ESTIMATE_MARGIN) * length)).select("id_x", "id_y"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Documents are linked when their sets of `width`-word shingles overlap in at
    least `percent` percent of the union; component_id is the smallest doc_id
    reachable over links, and the document that carries it is kept.
    """
    sketched = stored(sketch_documents(docs, width))
    same = ["n_shingles", "set_a", "set_b"]
    sets = stored(sketched.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                  .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")))

    entries = _inverted_lists(sets, percent)
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    lists = stored(entries.join(shared, "key"))
    weight = lists.groupBy("id").agg(F.sum("n").alias("weight"))
    centre = (lists.join(weight, "id").groupBy("key")
              .agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("a")))
    star = stored(lists.join(centre, "key").filter("id <> a").select("a", F.col("id").alias("b")).distinct())
    compared = stored(_compared(stored(_likely(star, sets, percent // 2)), docs, width, percent), PAIRS_PER_BATCH)
    links = compared.filter("linked").select("a", "b")
    found = components(links).withColumnRenamed("id", "placed")

    # Each document's own centre is the one on most lists among those it was compared with.
    component = F.coalesce("component", "id").alias("component")
    own = (compared.join(weight.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id"))
           .agg(F.max_by(F.struct(F.col("a").alias("centre"), "linked", "size", "missing", "n_added", "added"),
                         F.struct("weight", -F.col("a"))).alias("own")).select("id", "own.*"))
    own = stored(own.join(found, F.col("id") == F.col("placed"), "left").select(*own.columns, component))
    placed = stored(lists.select("key", "id").join(sets.select("id", "n_shingles", "sketch"), "id")
                    .join(found, F.col("id") == F.col("placed"), "left").join(own.select("id", "centre"), "id", "left")
                    .select("key", "id", "n_shingles", "sketch", component, F.coalesce("centre", "id").alias("centre")))
    crossing = (_around_centres(own, percent).unionByName(_across_centres(placed, percent))
                .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct())
    tested = star.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    crossing = stored(_likely(crossing.join(tested, ["a", "b"], "left_anti"), sets, percent))
    if not crossing.isEmpty():
        more = stored(_compared(crossing, docs, width, percent).filter("linked").select("a", "b"), PAIRS_PER_BATCH)
        found = components(links.unionByName(more)).withColumnRenamed("id", "placed")

    member = sets.join(found, F.col("id") == F.col("placed"), "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (sketched.join(member, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_copies(spark, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), width=3, percent=85)
