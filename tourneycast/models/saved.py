"""Fitted ensemble members kept in a shared folder, for later processes.

With `spark.tourneycast.models.dir` set, every member is saved once it is
fitted, under a name made from the state of its input and all of its
settings; a process that needs the same fit loads it. A member counts as saved
only when its last file, the note with its row count, is complete, so a
process that stops half way leaves nothing that others would load. Each save
has its own folder: processes that fit the same member at once do not meet.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession

from tourneycast.models import learners as L
from tourneycast.models.boosting import BoostedTrees

MODELS_CONF = "spark.tourneycast.models.dir"

Fitted = L.FittedRegressor | L.FittedClassifier


def _folder(spark: SparkSession, member: L.Member, state: object) -> str | None:
    base = spark.conf.get(MODELS_CONF, None)
    if not base or state is None:
        return None
    return f"{base.rstrip('/')}/{member.name}-{hashlib.sha256(repr((state, member)).encode()).hexdigest()[:32]}"


def save_member(spark: SparkSession, fitted: Fitted, train_rows: int, state: object) -> None:
    """Keep one fitted member; `state` tells apart the inputs and splits that it may be fitted on."""
    folder = _folder(spark, fitted.member, state)
    if folder is None:
        return
    folder = f"{folder}/{uuid.uuid4().hex}"
    if isinstance(fitted, L.FittedRegressor):
        models, labels = {"model": fitted.model}, []
    else:
        models = {f"class-{i}": m for i, m in fitted.models.items()} if fitted.forest is None else {"model": fitted.forest}
        labels = fitted.labels
    for name, model in models.items():
        model.save(f"{folder}/{name}")
    classes = [] if "model" in models else sorted(fitted.models)
    (spark.createDataFrame([(train_rows, labels, classes)], "train_rows long, labels array<string>, classes array<int>")
     .coalesce(1).write.parquet(f"{folder}/note"))


def load_member(spark: SparkSession, member: L.Member, state: object) -> tuple[Fitted, int] | None:
    """A saved member and the number of rows it was fitted on, or None."""
    folder = _folder(spark, member, state)
    if folder is None:
        return None
    notes = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/note/_SUCCESS")
    found = notes.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(notes)
    if not found:
        return None
    saved = min(str(f.getPath().getParent().getParent()) for f in found)
    note = spark.read.parquet(f"{saved}/note").first()
    if member.target == "goals":
        kind = LinearRegressionModel if member.kind == "ridge" else BoostedTrees
        return L.FittedRegressor(member, kind.load(f"{saved}/model")), note.train_rows
    if member.kind == "forest":
        forest = RandomForestClassificationModel.load(f"{saved}/model")
        return L.FittedClassifier(member, note.labels, {}, forest), note.train_rows
    models = {i: GBTClassificationModel.load(f"{saved}/class-{i}") for i in note.classes}
    return L.FittedClassifier(member, note.labels, models), note.train_rows
