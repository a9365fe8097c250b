"""Documents as sparse rows over the terms of their block.

A block is a few megabytes of neighbouring documents. It lists each of its
distinct terms once, and each document as (term, count) entries that point into
that list. What belongs to a term, such as a global id or a price, is then looked
up once per block instead of once per document, which keeps shuffles far below
the size of the texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourneycast.llm.tables import stored
from tourneycast.llm.words import join_planes, pieces, planes, text_bytes

BLOCK_BYTES = 32 << 20


def _packed(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(planes(x.astype(np.uint32)))


def _unpacked(blob: pa.Scalar) -> np.ndarray:
    return join_planes([pa.scalar(zstandard.ZstdDecompressor().decompress(blob.as_py()))], np.uint32)


def term_blocks(docs: DataFrame, split: Callable[[str], Iterable[str | bytes]]) -> DataFrame:
    """One stored row per block: `block`, `terms`, and the packed entries of its documents.

    `split` gives the terms of a text; a null text is an empty one. The other
    columns of `docs` become arrays with one element per document.
    """
    kept = [c for c in docs.columns if c != "text"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(text_bytes(batch["text"])[1], BLOCK_BYTES):
                part = batch.slice(a, b - a)
                places: defaultdict[str | bytes, int] = defaultdict(count().__next__)
                entries, slots, counts = [], [], []
                for text in part["text"]:
                    found = Counter(split(text.as_py() or ""))
                    entries.append(len(found))
                    slots.append(np.fromiter(map(places.__getitem__, found), np.uint32, len(found)))
                    counts.append(np.fromiter(found.values(), np.uint32, len(found)))
                slot = np.concatenate(slots)
                # Frequent terms get small numbers and every document lists its terms in order, so the steps between them pack well.
                common = np.argsort(-np.bincount(slot, minlength=len(places)), kind="stable")
                rank = np.empty(len(common), np.int64)
                rank[common] = np.arange(len(common))
                order = np.argsort((np.repeat(np.arange(b - a), entries) << 32) + rank[slot])
                slot = rank[slot][order]
                steps = np.diff(slot, prepend=0)
                first = (np.cumsum(entries) - entries)[np.array(entries) > 0]
                steps[first] = slot[first]
                terms = pa.array(list(places), pa.binary()).take(pa.array(common)).cast(pa.string())
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [*(whole(part[c]) for c in kept), whole(terms),
                     *(pa.array([_packed(x)]) for x in (np.array(entries), steps, np.concatenate(counts)[order]))],
                    [*kept, "terms", "entries", "steps", "counts"])

    schema = T.StructType([*(T.StructField(c, T.ArrayType(docs.schema[c].dataType)) for c in kept),
                           T.StructField("terms", T.ArrayType(T.StringType())),
                           *(T.StructField(c, T.BinaryType()) for c in ("entries", "steps", "counts"))])
    return stored(docs.mapInArrow(build, schema).withColumn("block", F.monotonically_increasing_id()))


def with_codes(blocks: DataFrame, coder: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """`blocks` with `codes`: a number for each of their terms, in the order of `terms`.

    All occurrences of a term meet in one task, one per block at most. There the function
    that `coder` makes for the task gets every distinct term once and returns its number.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, last, known = coder(), None, np.zeros(0, np.int64)
        for batch in batches:
            terms = batch["term"].dictionary_encode()
            names = terms.dictionary.to_pylist()
            if not names:
                continue
            # Terms come in order, so only the first one can be known from the batch before.
            again = names[0] == last
            codes = np.concatenate([known[-1:] if again else known[:0], code(names[again:])])
            last, known = names[-1], codes
            yield pa.RecordBatch.from_arrays([batch["block"], batch["at"], pa.array(codes[terms.indices.to_numpy()])], ["block", "at", "code"])

    found = (blocks.select("block", F.posexplode("terms").alias("at", "term")).repartition("term").sortWithinPartitions("term")
             .mapInArrow(number, "block long, at int, code long")
             .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("found")))
    return blocks.drop("terms").join(found.select("block", F.col("found.code").alias("codes")), "block", "left")


def sparse_rows(block: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row pointers, codes and counts of a block's documents: a matrix of compressed sparse rows."""
    codes = block["codes"].values
    codes = codes.to_numpy() if codes is not None else np.zeros(0, np.int64)
    entries = _unpacked(block["entries"])
    pointers = np.concatenate([[0], np.cumsum(entries, dtype=np.int64)])
    slots = np.concatenate([[0], np.cumsum(_unpacked(block["steps"]), dtype=np.int64)])
    slots = slots[1:] - np.repeat(slots[pointers[:-1]], entries)
    return pointers, codes[slots], _unpacked(block["counts"]).astype(np.int64)


def row_sums(pointers: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[pointers[1:]] - total[pointers[:-1]]
