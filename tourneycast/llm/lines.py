"""Removal of repeated line runs with a distributed suffix array.

Documents are sequences of line ids. Prefix doubling sorts all suffixes by
their first 1, 2, 4, ... lines: a suffix's next rank is the rank of the pair
(its rank, the rank of the suffix h lines on), taken over the distinct pairs
in sorted order. Suffixes that agree on their first lines form one interval of
common prefix. A line starts a repeated run if its suffix shares enough lines
to hold `min_words` words with an earlier one (smaller doc_id, then smaller
position); the lines of that run are deleted, so the first copy stays. Tested
are the shortest runs that start at a line and the shortest that end at one:
together they cover every longer run to both its ends. Suffixes whose prefix is unique
leave the doubling, and it ends once every run is decided, after
log2(min_words) + 1 steps at most.

Lines are equal if their words are, whatever their case and spacing. Blank
lines are ignored when runs are compared and are never deleted. Null text and
rows without doc_id stay as they are; rows that repeat a doc_id are edited alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored
from tourneycast.llm.words import hash_runs, hash_words, pieces, text_bytes

MIN_WORDS = 20


def line_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """doc_id, pos, line, id, need and most for each line with words.

    `pos` counts such lines, `line` counts all, and `need` is how many lines
    from here on hold `min_words` words, or 0 if the document ends before. Up to
    `most` lines from here on, they would not hold them without this line.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy()
            for a, b in pieces(bounds):
                part, edges = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
                words, text, start = hash_words(part, edges)
                if not len(words):
                    continue
                breaks = np.flatnonzero(part == 10)
                number = np.searchsorted(breaks, start)
                new = np.ones(len(words), bool)
                new[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(words)) - 1
                owner = text[first]
                ends = np.append(np.searchsorted(owner, owner, "right"), 0)[:len(first)]
                enough = np.searchsorted(last + 1, first + min_words) + 1
                at = np.arange(len(first))
                need = np.where(enough <= ends, enough - at, 0)
                most = np.where(need > 0, np.maximum(need, np.minimum(np.append(enough[1:], len(first) + 1) - 1, ends) - at), 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[a:b][owner]), pa.array((at - np.searchsorted(owner, owner)).astype(np.int64)),
                    pa.array((number[first] - np.searchsorted(breaks, edges[owner])).astype(np.int64)),
                    pa.array(hash_runs(words, first, last).view(np.int64)),
                    pa.array(need.astype(np.int64)), pa.array(most.astype(np.int64)),
                ], ["doc_id", "pos", "line", "id", "need", "most"])
    return (docs.filter("doc_id is not null").select("doc_id", "text")
            .mapInArrow(split, "doc_id long, pos long, line long, id long, need long, most long"))


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key occurs more than once, with its rank among the sorted distinct keys.

    Ranks ascend over range partitions, then inside each, so no task sees all keys.
    """
    ranks = stored(rows.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")
                   .repartitionByRange(*key).sortWithinPartitions(*key)
                   .select(*key, F.monotonically_increasing_id().alias("new_rank")))
    return (rows.join(ranks, list(key)).select("doc_id", "pos", "line", "need", "most", F.col("new_rank").alias("rank")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, removed): the numbers of the lines to delete from each document that has any."""
    suffixes = stored(_shared(line_suffixes(docs, min_words), "id"))
    lines = suffixes.select("doc_id", "pos", "line")
    depth, runs = 1, None
    while True:
        # Intervals of suffixes that agree on `need` lines, depth <= need < 2 * depth:
        # two prefixes of length `depth` cover them.
        tail = suffixes.select("doc_id", F.col("pos").alias("tail_pos"), F.col("rank").alias("tail"))
        low, high = F.greatest("need", F.lit(depth)), F.least("most", F.lit(2 * depth - 1))
        due = (suffixes.filter((F.col("need") > 0) & (low <= high)).withColumn("need", F.explode(F.sequence(low, high)))
               .withColumn("tail_pos", F.col("pos") + F.col("need") - depth).join(tail, ["doc_id", "tail_pos"]))
        interval = ["need", "rank", "tail"]
        first = (due.groupBy(*interval).agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("copies"))
                 .filter("copies > 1"))
        later = (due.join(first, interval).filter(F.struct("doc_id", "pos") > F.col("first"))
                 .select("doc_id", "pos", "need"))
        runs = later if runs is None else runs.unionByName(later)
        if suffixes.filter(F.col("most") >= 2 * depth).isEmpty():
            break
        ahead = Window.partitionBy("doc_id").orderBy("pos").rangeBetween(depth, depth)
        pairs = suffixes.withColumn("next", F.first("rank").over(ahead)).filter("next is not null")
        suffixes, depth = stored(_shared(pairs, "rank", "next")), 2 * depth
    covered = runs.select("doc_id", F.explode(F.sequence("pos", F.col("pos") + F.col("need") - 1)).alias("pos")).distinct()
    return covered.join(lines, ["doc_id", "pos"]).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with later copies of repeated line runs cut from `text`, and `n_removed`, the lines cut."""
    docs = docs.drop("n_removed", "removed")
    found = stored(repeated_lines(docs, min_words)).withColumnRenamed("doc_id", "edited_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, removed in zip(batch["text"], batch["removed"], strict=True):
                if removed.is_valid:
                    gone = set(removed.as_py())
                    texts.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone))
                else:
                    texts.append(text.as_py())
            at = batch.schema.get_field_index("text")
            n = pa.array([len(r) if r.is_valid else 0 for r in batch["removed"]], pa.int64())
            batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            yield batch.set_column(batch.schema.get_field_index("removed"), "n_removed", n)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.join(found.hint("merge"), docs.doc_id == found.edited_id, "left").drop(found.edited_id)
            .mapInArrow(cut, f"{schema}, n_removed long"))


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier document, or place, already has."""
    return drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
