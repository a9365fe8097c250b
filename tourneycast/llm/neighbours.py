"""Exact top-k inner products with multi-resolution segment bounds.

Vectors are cut into 1, 4 and 16 segments, each summarised by its mean and
deviation. Two vectors are at least as far apart as their segment statistics,

    |q - x|^2 >= sum over segments of length * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2),

and the inner product is (|q|^2 + |x|^2 - |q - x|^2) / 2, so each level bounds
it from above. Levels go from coarse to fine; vectors that no query of a block
can still want are dropped, and the rest get exact integer scores.

Vectors that are null or hold a null or non-finite component take no part.
Rows that repeat a vec_id count as one, with the smallest vector. Vectors of
different length are compared as if zeros filled the shorter one. Ties go to
the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourneycast.llm.tables import stored

SEGMENTS = (1, 4, 16)
BLOCK_ROWS = 1024


def segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """sqrt(length) * (mean, deviation) of each segment, so that plain distances give the bound."""
    parts = [p for p in np.array_split(x, min(segments, x.shape[1]), axis=1) if p.shape[1]]
    means = [p.mean(1) * np.sqrt(p.shape[1]) for p in parts]
    return np.stack(means + [p.std(1) * np.sqrt(p.shape[1]) for p in parts], 1)


def most_inner_product(q: np.ndarray, x: np.ndarray, segments: int) -> np.ndarray:
    """Upper bound of every inner product, from the lower bound of the distance."""
    fq, fx = segment_features(q, segments), segment_features(x, segments)
    nearest = (fq ** 2).sum(1)[:, None] + (fx ** 2).sum(1) - 2 * fq @ fx.T
    square = (q ** 2).sum(1)[:, None] + (x ** 2).sum(1)
    return (square - nearest) / 2 + 1e-9 * square + 1e-6


class Best:
    """The k best scores so far of one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.owner = np.zeros((len(ids), 0), np.int64)
        self.score = np.zeros((len(ids), 0), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = max(vectors.shape[1], self.vectors.shape[1])
        q, x = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (self.vectors, vectors))
        if self.score.shape[1] == self.k:
            for segments in SEGMENTS:
                wanted = (most_inner_product(q, x, segments) >= self.score[:, -1:]).any(0)
                ids, x = ids[wanted], x[wanted]
                if not len(ids):
                    return
        exact = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * width < 2 ** 53
        score = (q @ x.T).astype(np.int64) if exact else q.astype(np.int64) @ x.astype(np.int64).T
        score = np.hstack([self.score, np.where(self.ids[:, None] == ids, np.iinfo(np.int64).min, score)])
        owner = np.hstack([self.owner, np.broadcast_to(ids, (len(q), len(ids)))])
        order = np.lexsort((owner, -score.astype(np.float64) if exact else ~score), axis=1)[:, :self.k]
        self.score, self.owner = np.take_along_axis(score, order, 1), np.take_along_axis(owner, order, 1)

    def rows(self) -> pa.RecordBatch:
        real = self.score > np.iinfo(np.int64).min
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, real.sum(1))), pa.array(self.owner[real]), pa.array(self.score[real])],
            ["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, prefix: str) -> DataFrame:
    """Pack rows into blocks of at most BLOCK_ROWS vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(a, BLOCK_ROWS)
                width = max(len(v) for v in part["vector"])
                matrix = np.zeros((len(part), width))
                for i, v in enumerate(part["vector"]):
                    matrix[i, :len(v)] = v.values.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["vec_id"].to_numpy().tobytes()]), pa.array([matrix.tobytes()])],
                    [f"{prefix}_ids", f"{prefix}_matrix"])
    return vectors.mapInArrow(pack, f"{prefix}_ids binary, {prefix}_matrix binary")


def _unpack(ids: pa.Scalar, matrix: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(matrix.as_buffer(), np.float64).reshape(len(ids), -1)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors of every query.

    Both tables hold vec_id and an integral `vector`. Blocks of queries meet
    blocks of vectors; a task keeps only the k best per query of what it has seen.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: dict[bytes, Best] = {}
        for batch in batches:
            for row in range(len(batch)):
                key = batch["q_ids"][row].as_py()
                if key not in running:
                    running[key] = Best(*_unpack(batch["q_ids"][row], batch["q_matrix"][row]), k)
                running[key].add(*_unpack(batch["x_ids"][row], batch["x_matrix"][row]))
        yield from (best.rows() for best in running.values())

    pairs = stored(_blocks(queries, "q")).crossJoin(stored(_blocks(vectors, "x")))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * component) of every usable vector of `table` (vec_id, embedding)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0))
            .groupBy("vec_id").agg(F.min(whole).alias("vector")))


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = stored(scaled_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"))
