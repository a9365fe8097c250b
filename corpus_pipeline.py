"""Corpus pipeline: from raw documents to a deduplicated, decontaminated training mix.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the
last return the columns of `docs`; the last one returns a row per copy that
the mix takes. `run` writes every stage's result and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourneycast.llm import leaks, lines, mixing, near, quality
from tourneycast.llm.tables import documents, stored


INPUTS = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """What operators read, and all other columns in one, so that none can clash with what an operator adds."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in INPUTS]
    return docs.select(*INPUTS, F.struct(F.lit(None).cast("int").alias("_"), *rest).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that `packed` has put away, in their old order."""
    return rows.select(*(F.col(c) if c in INPUTS else F.col("rest")[c].alias(c) for c in columns))


def keep_wanted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return unpacked(quality.score_documents(packed(docs), model).filter("wanted"), docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of line runs; documents of which nothing is left go."""
    cut = lines.drop_repeated_lines(packed(docs)).filter(F.col("n_removed").eqNullSafe(0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return unpacked(cut, docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    copies = stored(near.near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("copy_id"))).hint("merge")
    return docs.join(copies, docs.doc_id == copies.copy_id, "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = stored(found.select(F.col("doc_id").alias("leaked_id")).distinct()).hint("merge")
    return docs.join(leaked, docs.doc_id == leaked.leaked_id, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target shares."""
    return (mixing.mix_sources(docs).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))


STAGES = [
    ("quality classifier", keep_wanted),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
