"""Refit on every edition and forecast the roster; the whole run.

The forecast keeps one row per roster entry (newcomers included), in
row_pos order, with the hashed ID, the rounded goal blend and the most
probable stage. Output tables and the forecast CSV go to a new run folder
under the output base (`spark.tourneycast.output.dir`, else the shared
checkpoint folder), so a run never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourneycast.functions import count_round, row_id
from tourneycast.models import ensemble as E
from tourneycast.models import learners as L
from tourneycast.operators import careers
from tourneycast.plans import panel as P
from tourneycast.plans import validation as V
from tourneycast.session import ensure_checkpoint_dir
from tourneycast.sources.tables import Feeds

OUTPUT_CONF = "spark.tourneycast.output.dir"


def new_run_folder(spark: SparkSession, base: str | None = None) -> str:
    """A fresh folder name under the output base for this run's files."""
    root = base or spark.conf.get(OUTPUT_CONF, None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/tourneycast-run-{uuid.uuid4().hex[:12]}"


def refit_all(full: DataFrame, cache_key: object = None) -> E.Ensembles:
    """All eight members retrained on every feature row, holdout included."""
    return E.fit_ensembles(full, E.vocabulary(full), cache_key=None if cache_key is None else (cache_key, "all"))


def refit_goals(full: DataFrame, cache_key: object = None) -> E.Ensembles:
    """The four goal regressors retrained on every feature row."""
    return E.fit_ensembles(full, E.vocabulary(full), L.REGRESSORS, (),
                           None if cache_key is None else (cache_key, "all"))


def _tree_count(fitted: object) -> int:
    """Trees in a fitted member (0 for ridge)."""
    models = [getattr(fitted, "model", None), getattr(fitted, "forest", None)]
    models += list(getattr(fitted, "models", {}).values())
    return sum(int(m.getNumTrees) for m in models if m is not None and hasattr(m, "getNumTrees"))


def refit_summary(spark: SparkSession, ens: E.Ensembles, full: DataFrame) -> DataFrame:
    """One row per refitted member: size and in-sample accuracy.

    In-sample RMSE (goal members) and weighted F1 (stage members) on the
    rows the members were fitted to, with the tree count, identify a fit;
    eight rows, so they are gathered on the driver.
    """
    from tourneycast.models.metrics import rmse, weighted_f1
    scored = ens.score(E.assemble(full))
    for c in ens.classifiers:
        scored = scored.withColumn(f"pred_{c.member.name}",
                                   L.argmax_label(F.col(f"prob_{c.member.name}"), ens.labels))
    scored = scored.persist()
    errors = rmse(scored, "total_goals", [f"p_{r.member.name}" for r in ens.regressors])
    rows = [(r.member.name, r.member.target, r.member.weight, int(ens.train_rows),
             _tree_count(r), errors[f"p_{r.member.name}"], None) for r in ens.regressors]
    rows += [(c.member.name, c.member.target, c.member.weight, int(ens.train_rows),
              _tree_count(c), None, weighted_f1(scored, "stage_label", f"pred_{c.member.name}"))
             for c in ens.classifiers]
    scored.unpersist()
    return spark.createDataFrame(rows, "model string, target string, weight double, "
                                       "train_rows bigint, trees int, in_sample_rmse double, "
                                       "in_sample_f1 double")


def goal_forecast(full: DataFrame, roster: DataFrame, cache_key: object = None) -> DataFrame:
    """row_pos, team_name, ID and total_goals for every roster row."""
    ens = refit_goals(full, cache_key)
    rows = careers.forecast_rows(roster, careers.career_snapshot(full), careers.latest_values(full))
    return ens.score(E.assemble(rows)).select(
        "row_pos", "team_name", row_id("team_name").alias("ID"), count_round(ens.blend()).alias("total_goals"))


def goal_forecast_by_code(full: DataFrame, roster: DataFrame, teams: DataFrame,
                          cache_key: object = None) -> DataFrame:
    """row_pos, ID (the entry's own) and total_goals, in roster order.

    History is pooled by team code and matched by the code that ends the
    entry id, so a team keeps its record under a new name.
    """
    ens = refit_goals(full, cache_key)
    coded = careers.with_team_code(full, teams)
    entries = roster.withColumn("team_code", F.substring_index("entry_id", "_", -1))
    rows = careers.forecast_rows(entries, careers.career_snapshot(coded, "team_code"),
                                 careers.latest_values(coded, "team_code", ("year", "tournament_id", "team_id", "team_name")), "team_code")
    scored = ens.score(E.assemble(rows)).select("row_pos", count_round(ens.blend()).alias("total_goals"))
    return (roster.select("row_pos", F.col("entry_id").alias("ID")).join(scored, "row_pos")
            .select("row_pos", "ID", "total_goals").orderBy("row_pos"))


def forecast_scores(full: DataFrame, roster: DataFrame, cache_key: object = None) -> DataFrame:
    """row_pos, team_name, ID, total_goals, Target for every roster row."""
    ens = refit_all(full, cache_key)
    rows = careers.forecast_rows(roster, careers.career_snapshot(full),
                                 careers.latest_values(full))
    scored = ens.score(E.assemble(rows))
    return scored.select(
        "row_pos", "team_name", row_id("team_name").alias("ID"),
        count_round(ens.blend()).alias("total_goals"),
        L.argmax_label(ens.vote(), ens.labels).alias("Target"))


def forecast(full: DataFrame, roster: DataFrame, cache_key: object) -> DataFrame:
    """row_pos, ID, total_goals, Target for every roster row."""
    return forecast_scores(full, roster, cache_key).drop("team_name")


def forecast_ranking(scores: DataFrame) -> DataFrame:
    """Forecast rows, most predicted goals first.

    Ties on goals are ordered by team name, then roster position. The sort
    is a range-partitioned global sort, so no task holds the whole roster.
    """
    return (scores.select("row_pos", "team_name", "ID", "total_goals")
            .orderBy(F.desc("total_goals"), "team_name", "row_pos"))


def forecast_preview(result: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` forecast rows in roster order (not the top scorers)."""
    return result.orderBy("row_pos").limit(n)


def write_forecast_csv(result: DataFrame, path: str) -> str:
    """Headed CSV of ID, total_goals, Target in row_pos order.

    The sort is a range partition, so the part files hold consecutive runs
    of row_pos and no single task holds the whole roster.
    """
    (result.orderBy("row_pos").select("ID", "total_goals", "Target")
     .write.mode("errorifexists").option("header", True).csv(path))
    return path


def tournament_forecast(spark: SparkSession, feeds: Feeds, cache_key: object,
                        out_dir: str | None = None) -> DataFrame:
    full = P.history_features(feeds)
    result = forecast(full, feeds.roster, cache_key)
    folder = out_dir or new_run_folder(spark)
    write_forecast_csv(result, f"{folder}/forecast_csv")
    return result.orderBy("row_pos")


def forecast_run(spark: SparkSession, feeds: Feeds, cache_key: object,
                 out_dir: str | None = None) -> DataFrame:
    """Feeds -> panel table -> holdout report -> refit -> forecast CSV."""
    folder = out_dir or new_run_folder(spark)
    full = P.history_features(feeds)
    full.write.mode("errorifexists").parquet(f"{folder}/feature_panel")
    panel = spark.read.parquet(f"{folder}/feature_panel")
    V.holdout_report(spark, panel, cache_key).write.mode("errorifexists").parquet(
        f"{folder}/holdout_report")
    result = forecast(panel, feeds.roster, cache_key)
    write_forecast_csv(result, f"{folder}/forecast_csv")
    return result.orderBy("row_pos")
