"""Removal of repeated passages with longest-previous-factor arrays.

A byte goes if it lies in a string of `LENGTH` bytes that also starts earlier
(smaller doc_id, or earlier in the same document). In suffix order, the longest
earlier match of a suffix is with the nearest suffix on either side that starts
earlier: the previous and the next smaller position. A suffix whose longest
previous factor reaches `LENGTH` opens a removed string.

A suffix array of the whole corpus would move every position. Most cannot
repeat, and are settled first:

* Every string of `LENGTH` bytes is filed under its anchor, the substring of
  `GRAM` bytes with the smallest hash. Equal strings have equal anchors.
  Neighbouring strings with one anchor form a block, about one per 35 bytes.
* A block equal to an earlier one is a copy as a whole. Each task first drops
  copies of what it has seen, so a passage that is everywhere moves once a task.
* The first of equal blocks still needs sorting if its anchor also occurs in a
  different block: at the edges of repeated passages. Only there are suffixes
  sorted, and longest previous factors computed.

Blocks are compared by 64-bit hashes, suffixes by their bytes. Null text is
empty. Rows without doc_id match nothing; rows that repeat a doc_id must repeat
its text, and are treated alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored
from tourneycast.llm.words import INVERSE, MULTIPLIER, join_planes, mix, pieces, planes, powers, text_bytes

LENGTH = 100
GRAM = 32
SEGMENT = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_BYTE_VALUE = np.random.default_rng(977).integers(1, 1 << 63, 256, dtype=np.uint64)
_PACKED = "bucket int, doc binary, start binary, n binary, gram binary, block binary"


def _segment_blocks(seg: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """First byte, string count, anchor hash and block hash of the blocks in up to 2**20 bytes of text."""
    n = len(seg) - LENGTH + 1
    total = np.zeros(len(seg) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[seg] * powers(MULTIPLIER, len(seg)), out=total[1:])
    back = powers(INVERSE, len(seg))
    gram = mix((total[GRAM:] - total[:-GRAM]) * back[:len(seg) - GRAM + 1])
    least, reach, width = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & _PLACE).astype(np.int64)
    torn = np.zeros(len(seg) + 1, np.int32)  # strings that would run over the end of a text
    inner = edges[(edges > 0) & (edges < len(seg))]
    np.add.at(torn, np.maximum(inner - LENGTH + 1, 0), 1)
    np.add.at(torn, inner, -1)
    whole = np.cumsum(torn)[:n] == 0
    change = np.ones(n + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | ~whole[:-1] | ~whole[1:]
    first, last = np.flatnonzero(change[:-1] & whole), np.flatnonzero(change[1:] & whole)
    shape = ((last - first) * 128 + anchor[first] - first).astype(np.uint64)
    block = mix((total[last + LENGTH] - total[first]) * back[first] + mix(shape + np.uint64(1)))
    return first, last - first + 1, gram[anchor[first]], block


def text_blocks(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Text index, first byte, string count, anchor hash and block hash of all blocks of a column."""
    data, bounds = text_bytes(column)
    found = []
    for a, b in pieces(bounds, SEGMENT):
        for at in range(bounds[a], bounds[b], SEGMENT) if bounds[b] - bounds[a] > 2 * SEGMENT else (bounds[a],):
            end = min(at + SEGMENT + LENGTH - 1, bounds[b]) if bounds[b] - bounds[a] > 2 * SEGMENT else bounds[b]
            if end - at >= LENGTH:
                first, *rest = _segment_blocks(data[at:end], bounds[a:b + 1] - at)
                text = np.searchsorted(bounds, first + at, "right") - 1
                found.append((text, first + at - bounds[text], *rest))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _later(doc: np.ndarray, start: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Sorted rows that come strictly after the first row of their group; `new` marks first rows."""
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[head]) | (start != start[head])


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join spans of equal length order that touch or overlap."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], np.maximum.reduceat(end, first) if len(first) else end


def _file_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Blocks packed by anchor bucket; spans that are copies within a batch get bucket -1 - x."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, n, gram, block = text_blocks(batch["text"])
            doc = batch["doc_id"].to_numpy()[text]
            order = np.lexsort((start, doc, block))
            doc, start, n, gram, block = (x[order] for x in (doc, start, n, gram, block))
            new = np.ones(len(doc), bool)
            new[1:] = block[1:] != block[:-1]
            copy = _later(doc, start, new)
            rows = []
            if copy.any():
                d, s, e = _merged(doc[copy], start[copy], (start + n + LENGTH - 1)[copy])
                rows.append((-1 - int(d[0] % buckets), *map(planes, (d, s, e)), b"", b""))
            bucket = (gram % np.uint64(buckets)).astype(np.int64)[new]
            doc, start, n, gram, block = (x[new] for x in (doc, start, n, gram, block))
            order = np.lexsort((start, doc, bucket))
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            short = (gram >> np.uint64(32)).astype(np.uint32)
            for b in np.flatnonzero(np.diff(ends)):
                at = order[ends[b]:ends[b + 1]]
                rows.append((int(b), *map(planes, (doc[at], start[at], n[at], short[at], block[at]))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows, strict=True))],
                    ["bucket", "doc", "start", "n", "gram", "block"])
    return docs.select("doc_id", "text").mapInArrow(file, _PACKED)


_SPANS = "doc_id long, start long, stop long, bucket int"


def _spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, bucket: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": doc, "start": start, "stop": stop, "bucket": bucket.astype(np.int32)})


def _settle_blocks(group: pa.Table) -> pa.Table:
    """Spans of one bucket: copies have bucket -1, blocks whose suffixes need sorting keep theirs."""
    bucket = group["bucket"][0].as_py()
    doc, start, n = (join_planes(group[c], np.int64) for c in ("doc", "start", "n"))
    if bucket < 0:
        return _spans(doc, start, n, np.full(len(doc), -1))
    gram, block = join_planes(group["gram"], np.uint32), join_planes(group["block"], np.uint64)
    order = np.lexsort((start, doc, block, gram))
    doc, start, n, gram, block = (x[order] for x in (doc, start, n, gram, block))
    new = np.ones(len(doc), bool)
    new[1:] = (block[1:] != block[:-1]) | (gram[1:] != gram[:-1])
    copy = _later(doc, start, new)
    kinds = np.bincount(np.unique(gram, return_inverse=True)[1][new])
    mixed = new & (np.repeat(kinds, np.diff(np.append(np.flatnonzero(np.append(True, gram[1:] != gram[:-1])), len(gram)))) > 1)
    pick = copy | mixed
    return _spans(doc[pick], start[pick], (start + n + LENGTH - 1)[pick], np.where(copy, -1, bucket)[pick])


def nearest_smaller(position: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each suffix in order, what it shares with the nearest one before it that starts earlier.

    `shared[i]` is the common prefix of suffixes i - 1 and i. Each suffix follows
    the links of the one it points to, all at once, so the steps double.
    """
    link, common = np.arange(len(position)) - 1, shared.copy()
    while True:
        move = np.flatnonzero((link >= 0) & (position[np.maximum(link, 0)] >= position) & (common > 0))
        if not len(move):
            return np.where(link >= 0, common, 0)
        to = link[move]
        common[move], link[move] = np.minimum(common[move], common[to]), link[to]
        common[move[link[move] < 0]] = 0


def previous_factors(suffixes: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Longest previous factor, up to LENGTH, of each suffix (rows of LENGTH bytes) by its position."""
    order = np.lexsort((position, np.ascontiguousarray(suffixes).view(f"S{LENGTH}").ravel()))
    rows, place = suffixes[order], position[order]
    shared = np.zeros(len(order), np.int64)
    differ = rows[1:] != rows[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), LENGTH)
    before = nearest_smaller(place, shared)
    after = nearest_smaller(place[::-1], np.append(0, shared[1:][::-1]))[::-1]
    factor = np.zeros(len(order), np.int64)
    factor[order] = np.maximum(before, after)
    return factor


def _sort_suffixes(group: pa.Table) -> pa.Table:
    """Copies among the suffixes of one bucket's edge blocks."""
    doc, start, size = (join_planes(group[c], np.int64) for c in ("doc", "start", "n"))
    data = np.concatenate([np.frombuffer(b.as_buffer(), np.uint8) for b in group["block"]])
    n = size - LENGTH + 1
    row = np.repeat(np.arange(len(doc)), n)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(size) - size)[row] + inside
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(MULTIPLIER, len(data)), out=total[1:])
    string = (total[at + LENGTH] - total[at]) * powers(INVERSE, len(data))[at]
    _, which, times = np.unique(string, return_inverse=True, return_counts=True)
    keep = np.flatnonzero(times[which] > 1)  # a string that is alone has no earlier copy
    doc, start = doc[row[keep]], start[row[keep]] + inside[keep]
    position = np.unique(np.rec.fromarrays([doc, start]), return_inverse=True)[1] if len(keep) else keep
    copies = np.zeros(0, np.int64)
    if len(keep):
        suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[keep]]
        copies = np.flatnonzero(previous_factors(suffixes, position) >= LENGTH)
    d, s, e = _merged(doc[copies], start[copies], start[copies] + LENGTH)
    return _spans(d, s, e, np.full(len(d), -1))


def _cut_blocks(docs: DataFrame, blocks: DataFrame, buckets: int) -> DataFrame:
    """The bytes of the given blocks, packed by bucket."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            wanted = batch["blocks"]
            counts = wanted.value_lengths().to_numpy(zero_copy_only=False)
            parts = wanted.flatten()
            start, stop, bucket = (parts.field(i).to_numpy() for i in range(3))
            row = np.repeat(np.arange(len(batch)), counts)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            doc, base = batch["doc_id"].to_numpy()[row], bounds[row]
            rows = []
            for b in np.flatnonzero(np.diff(ends)):
                at = order[ends[b]:ends[b + 1]]
                text = b"".join(data[x:y].tobytes() for x, y in zip(base[at] + start[at], base[at] + stop[at], strict=True))
                rows.append((int(b), *map(planes, (doc[at], start[at], (stop - start)[at])), b"", text))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows, strict=True))],
                    ["bucket", "doc", "start", "n", "gram", "block"])
    wanted = blocks.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "stop", "bucket")).alias("blocks"))
    return docs.join(wanted.hint("merge"), docs.doc_id == F.col("id")).select("doc_id", "text", "blocks").mapInArrow(cut, _PACKED)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): byte spans to remove; spans of a document may overlap."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = stored(_file_blocks(docs, buckets).groupBy("bucket").applyInArrow(_settle_blocks, _SPANS))
    edges = _cut_blocks(docs, spans.filter("bucket >= 0"), buckets)
    sorted_out = edges.groupBy("bucket").applyInArrow(_sort_suffixes, _SPANS)
    return spans.filter("bucket < 0").unionByName(sorted_out).select("doc_id", "start", "stop")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of `docs`, and the removed `spans`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            rows = []
            for i, spans in enumerate(batch["cuts"]):
                text = data[bounds[i]:bounds[i + 1]]
                if not spans.is_valid:
                    rows.append((len(text), 0, 0, hashlib.sha256(text).hexdigest(), ""))
                    continue
                start, stop = (spans.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(stop[order])
                new = np.append(True, start[1:] > reach[:-1])
                start, stop = start[new], reach[np.append(np.flatnonzero(new)[1:], len(reach)) - 1]
                kept = hashlib.sha256()
                for a, b in zip(np.append(0, stop), np.append(start, len(text)), strict=True):
                    kept.update(text[a:b])
                rows.append((len(text), int((stop - start).sum()), len(start), kept.hexdigest(),
                             ",".join(f"{a}:{b}" for a, b in zip(start, stop, strict=True))))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    spans = (repeated_passages(docs).groupBy(F.col("doc_id").alias("id"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("cuts")))
    return (docs.select("doc_id", "text").join(spans.hint("merge"), F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "text", "cuts").mapInArrow(
                cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans string"))


def unique_passages(spark, folder: str) -> DataFrame:
    """What is left of every document once passages that an earlier place has are removed."""
    return drop_repeated_passages(documents(spark, folder))
