"""What each document filter removes, in every order the filters may run in.

Five filters judge a text: A too few words, B too few distinct words, C too many
capitals, D special characters, E the text of an earlier document. Word figures come
from a sparse document-term matrix: words get global ids, each shard of documents
becomes compressed sparse rows over those ids, and a row's sum and its number of
entries are the document's words and distinct words.

A document's five verdicts form a mask. What a filter removes after others depends
only on how many documents have each mask, so all orders are worked out from those
counts, and the documents are read once.

A null text is an empty one, a null source the part ''. A row without doc_id is
nobody's copy and has no label. Repeated rows count each time; rows with the same id
are not copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored
from tourneycast.llm.terms import row_sums, sparse_rows, term_blocks, with_codes

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SPECIAL = r"[#$%&*|]"


def words(text: str) -> list[bytes]:
    """Runs without space or the characters 0x09-0x0D."""
    return text.encode("utf-8").split()


def word_ids() -> Callable[[list[str]], np.ndarray]:
    """A function that numbers words; the tasks of a stage use ranges of their own."""
    following = count(TaskContext.get().partitionId() << 40)
    return lambda terms: np.fromiter(following, np.int64, len(terms))


def term_matrix(docs: DataFrame) -> DataFrame:
    """Shards of the document-term matrix over global word ids, one row per block of documents."""
    return with_codes(term_blocks(docs, words), word_ids)


def word_figures(docs: DataFrame) -> DataFrame:
    """The columns of `docs` but for `text`, with n_words and n_distinct from the document-term matrix."""
    kept = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = {c: batch[c][i] for c in batch.schema.names}
                pointers, _, counts = sparse_rows(block)
                yield pa.RecordBatch.from_arrays(
                    [*(block[c].values for c in kept), pa.array(row_sums(pointers, counts)), pa.array(np.diff(pointers))],
                    [*kept, "n_words", "n_distinct"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return term_matrix(docs).mapInArrow(measure, f"{schema}, n_words long, n_distinct long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and mask (bit i: the document fails filter i) for every row of `docs` (doc_id, text, source)."""
    text = F.coalesce("text", F.lit(""))
    known = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), "text", F.md5(text.cast("binary")).alias("digest"),
        (F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MAX_CAPITAL_PERCENT).alias("c"),
        text.rlike(SPECIAL).alias("d"))
    figures = stored(word_figures(known))
    first = (figures.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1").select("digest", "first"))
    fails = [F.col("n_words") < MIN_WORDS, F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT,
             F.col("c"), F.col("d"), F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))]
    return (figures.join(first, "digest", "left")
            .select("doc_id", "part", sum(x.cast("int") * (1 << i) for i, x in enumerate(fails)).alias("mask")))


def filter_steps() -> list[tuple[str, int, int, int]]:
    """Order, step, bit (this step's filter) and before (mask of the earlier ones) of all orders."""
    return [("".join(FILTERS[i] for i in order), step + 1, 1 << bit, sum(1 << i for i in order[:step]))
            for order in permutations(range(len(FILTERS))) for step, bit in enumerate(order)]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter_order and step, with what the step keeps, removes and loses.

    `labels` (doc_id, quality, toxic) tells good and toxic documents; of repeated
    labels the highest value counts.
    """
    spark = docs.sparkSession
    known = (labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
             .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    failed = failed_filters(docs)
    is_one = lambda c: F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")
    tally = stored(failed.join(known, F.col("doc_id") == F.col("id"), "left")
                   .groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum(is_one("quality")).alias("good"),
                                                F.sum(is_one("toxic")).alias("toxic")))

    steps = filter_steps()
    cases = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in sorted({x[2:] for x in steps})))
    fails, earlier = (F.col("mask").bitwiseAND(F.col(c)) != 0 for c in ("bit", "before"))
    removed = fails & ~earlier
    orders = len(steps) // len(FILTERS)
    total = lambda keep, what: F.sum(F.when(keep, what).otherwise(0)).cast("long")
    # What a step removes depends on the set of earlier filters only, so 80 cases stand for all 600 steps.
    # The first failing filter of an order removes a document: each of its failing filters in equally many orders.
    sums = (tally.withColumn("case", F.explode(cases)).select(*tally.columns, "case.*").groupBy("part", "bit", "before").agg(
        total(~fails & ~earlier, F.col("n")).alias("kept"), total(removed, F.col("n")).alias("removed"),
        total(fails & earlier, F.col("n")).alias("redundant"),
        total(F.col("mask") == F.col("bit"), F.col("n")).alias("unique_fails"),
        total(removed, F.col("good")).alias("good_lost"), total(removed, F.col("toxic")).alias("toxic_lost"),
        total(fails, F.col("n") * F.lit(orders) / F.greatest(F.bit_count("mask"), F.lit(1))).alias("shapley")))
    named = spark.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    return (sums.join(F.broadcast(named), ["bit", "before"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def filter_audit(spark, folder: str) -> DataFrame:
    """How the five filters interact on every source of the documents."""
    return audit_filters(documents(spark, folder).select("doc_id", "text", "source"), spark.read.parquet(f"{folder}/labels.parquet"))
