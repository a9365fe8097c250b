"""Language-model scores from a probabilistic suffix tree.

A text is read as its words in lower case (A-Z only), one space between them
and an end mark. The tree predicts each byte from the longest retained suffix
of the bytes before it, at most `DEPTH` of them:

* Documents are dealt into chunks. The distinct byte strings of DEPTH + 1 of
  each chunk, packed into integers, are counted over its training documents and
  grouped by the last two context bytes. A group holds every longer context with
  that ending, so it can grow its branch of the tree alone.
* A context is retained if its next-byte counts differ from what its longest
  retained suffix predicts, by a likelihood-ratio test.
* Its distribution blends the counts with that suffix's (Witten-Bell). Next
  bytes seen fewer than `MIN_COUNT` times are left to the suffix, scaled so that
  probabilities add up to one.
* A branch scores the strings of its group and sends them back to their chunks,
  where the texts look them up. No task holds more than one branch, so the tree
  grows with the corpus.

Beside it stands a smoothed unigram score. Words above `FREQUENT` of all tokens
(at most 1 / FREQUENT) are looked up in place; all others are counted and scored
where the shuffle brings their occurrences together.

A null text is empty: just an end mark. Rows that repeat a doc_id add up to one
result, as do rows without one. Without training rows every byte is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.language import held_out
from tourneycast.llm.tables import documents
from tourneycast.llm.words import SPACE, hash_words, join_planes, pieces, planes, text_bytes, word_edges

DEPTH = 6
MIN_COUNT = 2
FREQUENT = 1e-6
END = 10
CHUNK_BYTES = 1 << 23
SEGMENT = 1 << 17
MERGE_AT = 1 << 22
STATE = np.uint64(1 << 63)
UNSEEN = np.uint64(1 << 56)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _mask(depth: int) -> np.uint64:
    """Bits of a context of `depth` bytes and the byte after it."""
    return np.uint64((1 << 8 * (depth + 1)) - 1)


def _tag(depth: int) -> np.uint64:
    return np.uint64(depth << 57)


def symbol_stream(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised bytes of some texts, each after DEPTH end marks, and where each text's part begins."""
    begin, end = word_edges(data, edges)
    solid = ~SPACE[data]
    before = np.concatenate([[0], np.cumsum(solid, dtype=np.int64)])
    letters, words = np.diff(before[edges]), np.diff(np.searchsorted(begin, edges))
    starts = np.concatenate([[0], np.cumsum(letters + np.maximum(words, 1) + DEPTH)])
    shift = starts[:-1] + DEPTH - before[edges[:-1]] - (np.cumsum(words) - words)
    place = np.arange(before[-1]) + np.repeat(np.arange(len(begin)), end - begin + 1) + np.repeat(shift, letters)
    out = np.full(starts[-1], END, np.uint8)
    out[place] = LOWER[data[solid]]
    out[place[before[end]] + 1] = 32
    out[starts[1:] - 1] = END
    return out, starts


def packed_contexts(stream: np.ndarray, first: int, last: int) -> np.ndarray:
    """Bytes first..last - 1 of a stream, each with the DEPTH bytes before it above it."""
    one = stream[max(first - 7, 0):last].astype(np.uint64)
    one = np.concatenate([np.full(max(7 - first, 0), END, np.uint64), one])
    two = one[1:] | one[:-1] << np.uint64(8)
    four = two[2:] | two[:-2] << np.uint64(16)
    return (four[4:] | four[:-4] << np.uint64(32)) & _mask(DEPTH)


def _streams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, bounds = text_bytes(column)
    for a, b in pieces(bounds):
        yield a, *symbol_stream(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])


def _segments(stream: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First position, packed contexts, and which positions are text rather than padding."""
    text = np.ones(len(stream), bool)
    for k in range(DEPTH):
        text[starts[:-1] + k] = False
    for at in range(0, len(stream), SEGMENT):
        end = min(at + SEGMENT, len(stream))
        yield at, packed_contexts(stream, at, end), text[at:end]


def pair_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each byte, a 256 x 256 table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, stream, starts in _streams(batch["text"]):
                both = stream[1:] | stream[:-1].astype(np.uint16) << np.uint16(8)
                total += np.bincount(both, minlength=1 << 16)
                total[END << 8 | END] -= (DEPTH - 1) * (len(starts) - 1) + len(starts) - 2
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["pair", "n"])

    found = docs.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(1 << 16, np.int64)
    table[found["pair"]] = found["n"]
    return table.reshape(256, 256)


def _first_levels(pairs: np.ndarray) -> np.ndarray:
    """Smoothed probability of a byte after one byte."""
    single = pairs.sum(0) + 0.5
    single = single / single.sum()
    kinds = (pairs > 0).sum(1, keepdims=True) + 1.0
    return (pairs + kinds * single) / (pairs.sum(1, keepdims=True) + kinds)


def grow_branches(keys: np.ndarray, counts: np.ndarray, after_one: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Entries of the tree for all contexts of two bytes or more that `keys` covers.

    An entry is a packed context and next byte with its log10 probability, or a
    context (marked STATE) with the log10 factor for bytes it leaves to its suffix.
    """
    parent_keys, parent = None, None
    out_keys, out_values = [np.zeros(0, np.uint64)], [np.zeros(0, np.float64)]
    for depth in range(2, DEPTH + 1):
        level, at = np.unique(keys & _mask(depth), return_inverse=True)
        n = np.bincount(at, weights=counts)
        if parent is None:
            below = after_one[(level >> np.uint64(8) & np.uint64(255)).astype(int), (level & np.uint64(255)).astype(int)]
        else:
            below = parent[np.searchsorted(parent_keys, level & _mask(depth - 1))]
        context, state = np.unique(level >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(state, weights=n), np.bincount(state)
        gain = 2 * np.bincount(state, weights=n * np.log(n / total[state] / below))
        retained = (gain > kinds + 3 * np.sqrt(2 * kinds)) & (total >= 2 * least)
        chance = np.where(retained[state], (n + kinds[state] * below) / (total + kinds)[state], below)
        listed = retained[state] & (n >= least)
        used, given = (np.bincount(state[listed], weights=w[listed], minlength=len(context)) for w in (chance, below))
        factor = np.maximum(1 - used, 1e-9) / np.maximum(1 - given, 1e-9)
        out_keys += [level[listed] | _tag(depth), context[retained] | _tag(depth) | STATE]
        out_values += [np.log10(chance[listed]), np.log10(factor[retained])]
        parent_keys, parent = level, np.where(retained[state] & ~listed, factor[state] * below, chance)
    return np.concatenate(out_keys), np.concatenate(out_values)


class HashTable:
    """Vectorised lookup of 64-bit keys, by open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.entries = keys, values
        bits = max(4, int(len(keys) * 3).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.float32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            put = self.keys[slot] == keys[left]
            self.values[slot[put]] = values[left[put]]
            left, slot = left[~put], (slot[~put] + 1) & self.last

    def __reduce__(self) -> tuple:
        return HashTable, self.entries  # tasks receive the entries and lay out the table themselves

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key (0 if absent), and whether it is there."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found = held == keys
        value = np.zeros(len(keys), np.float32)
        value[found] = self.values[slot[found]]
        left = np.flatnonzero(~found & (held != 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.last
            held = self.keys[slot]
            hit = held == keys[left]
            value[left[hit]], found[left[hit]] = self.values[slot[hit]], True
            go = ~hit & (held != 0)
            left, slot = left[go], slot[go]
        return value, found


@dataclass
class SuffixTree:
    """Retained contexts, all or those of some endings, and their next-byte probabilities."""

    keys: np.ndarray
    values: np.ndarray
    after_one: np.ndarray

    def __post_init__(self) -> None:
        self.table = HashTable(self.keys, self.values)

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """log10 probability of the lowest byte of each packed context, after the bytes above it."""
        score = np.zeros(len(packed), np.float32)
        left, open_keys = np.arange(len(packed)), packed
        for depth in range(DEPTH, 1, -1):
            value, found = self.table.find(open_keys & _mask(depth) | _tag(depth))
            score[left] += value
            left, open_keys = left[~found], open_keys[~found]
            score[left] += self.table.find((open_keys & _mask(depth)) >> np.uint64(8) | _tag(depth) | STATE)[0]
        score[left] += np.log10(self.after_one).astype(np.float32).ravel()[(open_keys & np.uint64(0xFFFF)).astype(np.int64)]
        return score


def score_texts(column: pa.Array, scores: HashTable) -> np.ndarray:
    """log10 probability of every text of a column, from the scores of its packed contexts (marked STATE)."""
    out = np.zeros(len(column))
    for first, stream, starts in _streams(column):
        for at, packed, text in _segments(stream, starts):
            total = np.concatenate([[0.0], np.cumsum(np.where(text, scores.find(packed | STATE)[0], 0), dtype=np.float64)])
            inside = np.clip(starts - at, 0, len(packed))
            out[first:first + len(starts) - 1] += total[inside[1:]] - total[inside[:-1]]
    return out


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if i else pa.int32())
                                       for i, x in enumerate(zip(*rows, strict=True))], names)


def _packed(x: np.ndarray) -> bytes:
    return zstandard.compress(planes(x), 1)


def _unpacked(blob: pa.Scalar, kind: type) -> np.ndarray:
    return join_planes([pa.scalar(zstandard.decompress(blob.as_buffer()), pa.binary())], kind)


def _distinct(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all parts and their counts, merged as they come."""
    value, n, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, times = np.unique(np.concatenate(waiting), return_counts=True)
        every, at = np.unique(np.concatenate([value, found]), return_inverse=True)
        return every, np.bincount(at, weights=np.concatenate([n, times])).astype(np.int64)

    for part in parts:
        waiting.append(part)
        size += len(part)
        if size >= MERGE_AT:
            (value, n), waiting, size = merged(), [], 0
    return merged() if waiting else (value, n)


def _counted(value: np.ndarray, n: np.ndarray, bucket, buckets: int) -> Iterator[pa.RecordBatch]:
    """Values with their counts, packed by bucket."""
    order = np.argsort(bucket(value), kind="stable")
    ends = np.searchsorted(bucket(value)[order], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(ends)):
        at = order[ends[b]:ends[b + 1]]
        steps = np.diff(value[at], prepend=np.uint64(0))
        rows.append((int(b), _packed(steps), _packed(n[at].astype(np.uint32))))
    if rows:
        yield _rows(rows, ["bucket", "value", "n"])


def _values(blob: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpacked(blob, np.uint64), dtype=np.uint64)


def _sum_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a bucket and their counts, merged as they come."""
    values, counts, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for k, (value, n) in enumerate(zip(group["value"], group["n"], strict=True), 1):
        values.append(_values(value))
        counts.append(_unpacked(n, np.uint32).astype(np.int64))
        size += len(values[-1])
        if size >= max(MERGE_AT, len(values[0])) or k == len(group):
            every, at = np.unique(np.concatenate(values), return_inverse=True)
            values, counts, size = [every], [np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)], 0
    return values[0], counts[0]


def tree_scores(docs: DataFrame, pairs: np.ndarray, chunks: int) -> DataFrame:
    """doc_id and log10 probability of every row of `docs`, by the tree over those not held out."""
    after_one = _first_levels(pairs)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", "text",
                        F.coalesce("held_out", F.lit(True)).alias("held_out"))

    def ending(value: np.ndarray) -> np.ndarray:
        return ((value >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(40_503) % np.uint64(65_521)).astype(np.int64) % buckets

    def strings(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Distinct packed contexts of a chunk, and how often its training documents have them."""
        value, n = _distinct(packed[text] | mark for held, mark in ((False, np.uint64(0)), (True, UNSEEN))
                             for column in chunk.filter(pc.equal(chunk["held_out"], held))["text"].chunks
                             for _, stream, starts in _streams(column)
                             for _, packed, text in _segments(stream, starts))
        every, at = np.unique(value & ~UNSEEN, return_inverse=True)
        return every, np.bincount(at, weights=np.where(value & UNSEEN, 0, n)).astype(np.int64)

    def contexts(chunk: pa.Table) -> pa.Table:
        found = pa.Table.from_batches(_counted(*strings(chunk), ending, buckets), pa.schema(
            [("bucket", pa.int32()), ("value", pa.binary()), ("n", pa.binary())]))
        return found.append_column("chunk", pa.array(np.full(len(found), chunk["chunk"][0].as_py())))

    def grow(group: pa.Table) -> pa.Table:
        value, n = _sum_counts(group)
        branch = SuffixTree(*grow_branches(value[n > 0], n[n > 0], after_one, MIN_COUNT), after_one)
        score = np.concatenate([branch.log10(value[k:k + MERGE_AT]) for k in range(0, len(value), MERGE_AT)])
        return pa.table({"chunk": group["chunk"], "bucket": group["bucket"], "score": pa.array(
            [_packed(score[np.searchsorted(value, _values(v))]) for v in group["value"]], pa.binary())})

    def look_up(chunk: pa.Table, scored: pa.Table) -> pa.Table:
        keys = strings(chunk)[0]
        keys = keys[np.argsort(ending(keys), kind="stable")]
        score = np.concatenate([_unpacked(x, np.float32) for x in scored.sort_by("bucket")["score"]])
        scores = HashTable(keys | STATE, score)
        return pa.table({"doc_id": chunk["doc_id"], "score": np.concatenate([score_texts(c, scores) for c in chunk["text"].chunks])})

    scored = (dealt.groupBy("chunk").applyInArrow(contexts, "bucket int, value binary, n binary, chunk long")
              .groupBy("bucket").applyInArrow(grow, "chunk long, bucket int, score binary"))
    return dealt.groupBy("chunk").cogroup(scored.groupBy("chunk")).applyInArrow(look_up, "doc_id long, score double")


def frequent_words(docs: DataFrame, tokens: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Words above FREQUENT of all tokens and their counts, and how many distinct words there are."""
    buckets, least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), max(2.0, FREQUENT * tokens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _counted(*_distinct([hash_words(*text_bytes(batch["text"]))[0]]), lambda v: (v % np.uint64(buckets)).astype(np.int64), buckets)

    def pick(group: pa.Table) -> pa.Table:
        word, n = _sum_counts(group)
        often = n >= least
        return pa.table({"word": np.append(word[often].view(np.int64), 0), "n": np.append(n[often], len(word)),
                         "kinds": np.append(np.zeros(often.sum(), bool), True)})

    found = (docs.select("text").mapInArrow(count, "bucket int, value binary, n binary")
             .groupBy("bucket").applyInArrow(pick, "word long, n long, kinds boolean").toPandas())
    kinds = found["kinds"].to_numpy(bool)
    word, n = found["word"].to_numpy(np.int64).view(np.uint64)[~kinds], found["n"].to_numpy(np.int64)
    order = np.argsort(word)
    return word[order], n[~kinds][order], int(n[kinds].sum())


def _by_document(doc: np.ndarray, base: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum scores and known words per document."""
    one, at = np.unique(doc, return_inverse=True)
    return one, np.bincount(at, weights=base), np.bincount(at, weights=known).astype(np.int64)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document of `docs` (doc_id, text, held_out), learned from those not held out."""
    training = docs.filter("not held_out")
    pairs = pair_counts(training)
    ends, size = docs.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    tokens = int(pairs[:, [32, END]].sum() - pairs[END, END]) + ends  # two end marks in a row: a text without words
    words, counts, kinds = frequent_words(training, tokens)
    floor = np.log10(tokens + 0.1 * (kinds + (ends > 0) + 1))
    known = HashTable(words, np.arange(len(words)))
    common = np.log10(counts + 0.1) - floor
    end_score = np.log10(ends + 0.1) - floor
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"

    def look_up(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, there = known.find(found)
        return at.astype(np.int64), there

    def common_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, text, _ = hash_words(*text_bytes(batch["text"]))
            at, there = look_up(found)
            size = len(batch)
            base = np.bincount(text[there], weights=common[at[there]], minlength=size) + end_score
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.bincount(text, minlength=size) + 1),
                 pa.array(np.bincount(text[there], minlength=size) + int(ends > 0)), pa.array(base),
                 pa.array(np.zeros(size))], names)

    def other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, text, _ = hash_words(*text_bytes(batch["text"]))
            rare = ~look_up(found)[1]
            found, text = found[rare], text[rare]
            learn = ~batch["held_out"].to_numpy(zero_copy_only=False)[text]
            doc = batch["doc_id"].to_numpy()[text].astype(np.int64)
            bucket = (found % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[b]:cuts[b + 1]]
                rows.append((int(b), planes(found[at]), planes(doc[at]), np.packbits(learn[at]).tobytes()))
            if rows:
                yield _rows(rows, ["bucket", "word", "doc", "learn"])

    def rare_part(group: pa.Table) -> pa.Table:
        word, doc = join_planes(group["word"], np.uint64), join_planes(group["doc"], np.int64)
        learn = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(w.as_buffer()) // 8)
                                for x, w in zip(group["learn"], group["word"], strict=True)])
        _, at = np.unique(word, return_inverse=True)
        n = np.bincount(at, weights=learn)[at]
        sums = _by_document(doc, np.log10(n + 0.1) - floor, n > 0)
        bucket = sums[0] % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(int(b), *(planes(x[order[cuts[b]:cuts[b + 1]]]) for x in sums)) for b in np.flatnonzero(np.diff(cuts))]
        return pa.Table.from_batches([_rows(rows, ["bucket", "doc", "base", "known"])])

    def per_document(group: pa.Table) -> pa.Table:
        doc, base, known = _by_document(join_planes(group["doc"], np.int64), join_planes(group["base"], np.float64),
                                        join_planes(group["known"], np.int64))
        none = np.zeros(len(doc), np.int64)
        return pa.table({"doc_id": doc, "n_tokens": none, "n_known": known, "base_score": base, "score": none * 0.0})

    # Sums travel packed by document bucket: words meet their counts, then documents their words.
    rare = (docs.filter("doc_id is not null").select("doc_id", "text", "held_out")
            .mapInArrow(other_words, "bucket int, word binary, doc binary, learn binary")
            .groupBy("bucket").applyInArrow(rare_part, "bucket int, doc binary, base binary, known binary")
            .groupBy("bucket").applyInArrow(per_document, schema))
    none = F.lit(0).cast("long")
    tree = tree_scores(docs, pairs, 1 + size // CHUNK_BYTES).select(
        "doc_id", none.alias("n_tokens"), none.alias("n_known"), F.lit(0.0).alias("base_score"), "score")
    parts = docs.select("doc_id", "text").mapInArrow(common_part, schema).unionByName(rare).unionByName(tree)
    return (parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in names[1:]))
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_likelihood(spark, folder: str) -> DataFrame:
    """Suffix-tree and unigram scores of every document, learned from nine tenths of them."""
    docs = documents(spark, folder).select("doc_id", "text", held_out(10, 0).alias("held_out"))
    return score_documents(docs).select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known",
                                        "train_tokens", "base_score", "score")
