"""Fit, score and blend the goal and stage ensembles.

Training rows are the feature rows (32 features assembled into one vector,
persisted once and reused by every fit). Members are independent, so they
are submitted concurrently from driver threads; each fit is itself a
distributed MLlib job. Given a cache key for the state of the input, fitted
ensembles are kept for the life of the process, so a holdout report and the
member reports of the same split share one set of fits. Where a folder for
models is set (see `saved`), later processes load them too.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tourneycast.models import learners as L
from tourneycast.models.labels import class_weights, observed_labels
from tourneycast.models.saved import load_member, save_member
from tourneycast.plans.panel import FEATURE_COLUMNS

MAX_PARALLEL_FITS = 8

# Partitions of the training table, unless set. Boosting runs several Spark jobs
# per round, so few partitions suit small tables, while large ones need enough to
# keep all cores busy. The number follows the rows, never the cluster: MLlib
# samples rows by partition, and the same table should mean the same sampling.
PARTITIONS_CONF = "spark.tourneycast.train.partitions"
DEFAULT_PARTITIONS = 4
ROWS_PER_PARTITION = 100_000


def training_partitions(rows: int) -> int:
    """How many partitions a training table of `rows` rows gets."""
    return max(DEFAULT_PARTITIONS, -(-rows // ROWS_PER_PARTITION))


def assemble(full: DataFrame) -> DataFrame:
    """Feature vector, goal label and stage label index columns."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=L.FEATURES,
                           handleInvalid="error").transform(
        full.select(*[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
                    *[c for c in full.columns if c not in FEATURE_COLUMNS]))


def with_stage_index(df: DataFrame, labels: list[str]) -> DataFrame:
    lookup = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    return df.withColumn(L.STAGE_INDEX, F.element_at(lookup, F.col("stage_label")))


@dataclass
class Ensembles:
    labels: list[str]
    regressors: list[L.FittedRegressor]
    classifiers: list[L.FittedClassifier]
    train_rows: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add p_<member> for regressors and prob_<member> arrays for classifiers."""
        out = df
        for r in self.regressors:
            out = r.predict(out, f"p_{r.member.name}")
        for c in self.classifiers:
            out = c.predict_proba(out, f"prob_{c.member.name}")
        return out

    def blend(self) -> F.Column:
        return L.weighted_sum([F.col(f"p_{r.member.name}") for r in self.regressors],
                              [r.member.weight for r in self.regressors])

    def vote(self) -> F.Column:
        return L.soft_vote([F.col(f"prob_{c.member.name}") for c in self.classifiers],
                           [c.member.weight for c in self.classifiers])


_CACHE: dict[tuple, Ensembles] = {}
_LOCK = threading.Lock()


def cache_id(key: object, regressors: tuple[L.Member, ...], classifiers: tuple[L.Member, ...]) -> tuple:
    """Input state plus every setting of every member."""
    return (key, repr(regressors), repr(classifiers))


def _fit_members(train_full: DataFrame, labels: list[str], members: list[L.Member],
                 parts: int | None) -> tuple[list[L.FittedRegressor | L.FittedClassifier], int]:
    """Fit all `members` at once on one cached table; also its row count."""
    weights = class_weights(train_full).select("stage_label", F.col("weight").alias(L.WEIGHT))
    train = (with_stage_index(assemble(train_full), labels)
             .withColumn(L.GOALS, F.col("total_goals").cast("double"))
             # The weight table has one row per stage label (seven at most).
             .join(F.broadcast(weights), "stage_label", "left")
             .select(L.FEATURES, L.GOALS, L.STAGE_INDEX, L.WEIGHT))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    n = train.count()
    cached = train
    parts, now = parts or training_partitions(n), train.rdd.getNumPartitions()
    if parts != now:
        train = cached.coalesce(parts) if parts < now else cached.repartition(parts)
    present = sorted(int(r[0]) for r in train.select(L.STAGE_INDEX).distinct().collect())
    # The binary fits of a classifier have a pool of their own, since the member that waits for them holds a thread.
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool, ThreadPoolExecutor(MAX_PARALLEL_FITS) as inner:
        jobs = [pool.submit(L.fit_regressor, m, train) if m.target == "goals"
                else pool.submit(L.fit_classifier, m, train, labels, present, inner) for m in members]
        fitted = [job.result() for job in jobs]
    cached.unpersist()
    return fitted, n


def fit_ensembles(train_full: DataFrame, labels: list[str],
                  regressors: tuple[L.Member, ...] | None = None,
                  classifiers: tuple[L.Member, ...] | None = None,
                  cache_key: tuple | None = None) -> Ensembles:
    """Fit every member on `train_full` (feature rows with both targets)."""
    regressors = L.REGRESSORS if regressors is None else regressors
    classifiers = L.CLASSIFIERS if classifiers is None else classifiers
    key = None
    if cache_key is not None:
        key = cache_id(cache_key, regressors, classifiers)
        with _LOCK:
            if key in _CACHE:
                return _CACHE[key]
    spark = train_full.sparkSession
    parts = int(spark.conf.get(PARTITIONS_CONF, "0")) or None
    state = None if cache_key is None else (cache_key, tuple(labels), tuple(FEATURE_COLUMNS), parts)
    members = (*regressors, *classifiers)
    ready = {m.name: kept for m in members if (kept := load_member(spark, m, state))}
    missing = [m for m in members if m.name not in ready]
    if missing:
        new, n = _fit_members(train_full, labels, missing, parts)
        for one in new:
            save_member(spark, one, n, state)
            ready[one.member.name] = one, n
    fitted = Ensembles(labels, [ready[m.name][0] for m in regressors], [ready[m.name][0] for m in classifiers],
                       max((n for _, n in ready.values()), default=0))
    if key is not None:
        with _LOCK:
            _CACHE[key] = fitted
    return fitted


def vocabulary(full: DataFrame) -> list[str]:
    """Stage labels of all feature rows, ascending (the shared class order)."""
    return observed_labels(full)
