"""History features: worked example, skew-safe scan vs plain windows, laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import make, men_editions
from tourneycast.operators.prefix import Prior, prior_aggregates
from tourneycast.plans import panel as P
from tourneycast.sources.tables import Feeds


def _one_team_panel(spark, totals):
    """Panel rows for one team: (year, total_goals), other measures 0."""
    rows = []
    for i, (year, goals) in enumerate(totals):
        rows.append((f"WCX-{year}", "T-1", "Team 1", year, goals, 0, 0, 0.0, 0, 0, 0, 0, 0,
                     0.0, 0.0, 0, 0))
    cols = ("tournament_id team_id team_name year total_goals wins goal_diff avg_goals_per_match "
            "goals_against open_play_goals late_goals early_goals knockout_matches "
            "opponent_avg_goals_scored schedule_difficulty pen_goals stage_num").split()
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("total_goals", F.col("total_goals").cast("bigint")).withColumn(
        "pk_rate", F.lit(0.5)).withColumn("pk_attempts", F.lit(0).cast("bigint")).withColumn(
        "stage_label", F.lit("group"))


def test_one_team_history(spark):
    full = P.feature_rows(_one_team_panel(spark, [(1970, 4), (1990, 1), (2006, 7), (2022, 2)]),
                          chunks=3)
    got = [(r.era, r.hist_appearances, r.hist_total_goals, r.last_total_goals,
            round(r.hist_goal_rate, 6), round(r.hist_consistency, 6), r.recent_weighted_goals)
           for r in full.orderBy("year").collect()]
    assert got == [(0, 0, 0.0, 0, 0.0, 0.0, 0.0),
                   (1, 1, 4.0, 4, 4.0, 0.0, 4.0),
                   (2, 2, 2.5, 1, 1.25, 2.12132, 1.5),
                   (3, 3, 4.0, 7, 1.333333, 3.0, 6.0)]


@pytest.mark.parametrize("chunks", [1, 7, 40])
def test_prefix_scan_matches_plain_window(spark, chunks):
    rng = random.Random(7)
    rows = []
    for key, n in (("hot", 300), ("b", 5), ("c", 1), ("d", 17)):
        for i in range(n):
            v = None if rng.random() < 0.1 else rng.randint(-5, 20)
            rows.append((key, rng.randint(1930, 2022), f"t{i:04d}", v, rng.random()))
    df = spark.createDataFrame(rows, "k string, y int, t string, v long, d double")
    specs = [Prior("n", "count"), Prior("s", "sum", "v"), Prior("m", "mean", "v"),
             Prior("mx", "max", "v"), Prior("pv", "prev", "v"), Prior("sd", "stddev", "v"),
             Prior("md", "mean", "d")]
    got = prior_aggregates(df, ["k"], ["y", "t"], specs, chunks=chunks)
    w = Window.partitionBy("k").orderBy("y", "t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", (F.row_number().over(w) - 1).alias("n"), F.sum("v").over(before).alias("s"),
                     F.avg("v").over(before).alias("m"), F.max("v").over(before).alias("mx"),
                     F.lag("v").over(w).alias("pv"), F.stddev_samp("v").over(before).alias("sd"),
                     F.avg("d").over(before).alias("md"))
    cols = ["k", "y", "t", "n", "s", "m", "mx", "pv", "sd", "md"]

    def norm(r):
        return tuple(round(x, 9) if isinstance(x, float) else x for x in r)
    assert sorted(map(norm, got.select(*cols).collect())) == sorted(map(norm, want.select(*cols).collect()))


def test_feature_rows_are_complete_and_dense(spark, sf0001):
    full = P.history_features(Feeds(spark, sf0001))
    view = P.history_features_view(full)
    assert len(view.columns) == 4 + 31 + 2
    nulls = view.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c)
                          for c in P.FEATURE_COLUMNS]).first()
    assert all(v == 0 for v in nulls)
    # Appearance counts run 0, 1, 2, ... within every team.
    runs = (full.groupBy("team_id")
            .agg(F.max("hist_appearances").alias("mx"), F.count(F.lit(1)).alias("n")).collect())
    assert all(r.mx == r.n - 1 for r in runs)


def test_point_in_time_ignores_current_and_later_kicks(spark, tmp_path):
    T1, T2 = "WCX-1990", "WCX-1994"
    base = dict(opponent_id="B", goals_against=0, goal_differential=1, extra_time=0,
                penalty_shootout=0, knockout_stage=0, team_id="A", team_name="Team A", goals_for=1)
    apps = make(spark, "team_appearances", [dict(base, appearance_id=1, tournament_id=T1, match_id="M1"),
                                            dict(base, appearance_id=2, tournament_id=T2, match_id="M2")])

    def kicks(scored_1994):
        return make(spark, "penalty_kicks", [
            dict(kick_id=1, tournament_id=T1, match_id="M1", team_id="A", team_name="A",
                 kick_order=1, converted=1),
            dict(kick_id=2, tournament_id=T2, match_id="M2", team_id="A", team_name="A",
                 kick_order=1, converted=scored_1994)])
    out = []
    for scored in (0, 1):
        folder = tmp_path / f"v{scored}"
        men_editions(spark, [T1, T2]).write.parquet(str(folder / "tournaments.parquet"))
        apps.write.parquet(str(folder / "team_appearances.parquet"))
        make(spark, "goals", []).write.parquet(str(folder / "goals.parquet"))
        kicks(scored).write.parquet(str(folder / "penalty_kicks.parquet"))
        rows = P.point_in_time(Feeds(spark, str(folder))).orderBy("year").collect()
        out.append([(r.year, r.pk_rate, r.pk_attempts) for r in rows])
    assert out[0] == out[1] == [(1990, 0.5, 0), (1994, 1.0, 1)]


def test_point_in_time_edition_under_two_names(spark, tmp_path):
    """Both rows of an edition played under two spellings of a name know earlier editions only."""
    T1, T2 = "WCX-1990", "WCX-1994"
    base = dict(opponent_id="B", goals_against=0, goal_differential=1, extra_time=0,
                penalty_shootout=0, knockout_stage=0, team_id="A", goals_for=1)
    apps = make(spark, "team_appearances", [
        dict(base, appearance_id=1, tournament_id=T1, match_id="M1", team_name="Team A"),
        dict(base, appearance_id=2, tournament_id=T2, match_id="M2", team_name="Team A"),
        dict(base, appearance_id=3, tournament_id=T2, match_id="M3", team_name="Team Ay")])

    def kicks(scored_1994):
        return make(spark, "penalty_kicks", [
            dict(kick_id=1, tournament_id=T1, match_id="M1", team_id="A", team_name="A",
                 kick_order=1, converted=1),
            dict(kick_id=2, tournament_id=T2, match_id="M2", team_id="A", team_name="A",
                 kick_order=1, converted=scored_1994),
            dict(kick_id=3, tournament_id=T2, match_id="M3", team_id="A", team_name="A",
                 kick_order=2, converted=scored_1994)])
    out = []
    for scored in (0, 1):
        folder = tmp_path / f"v{scored}"
        men_editions(spark, [T1, T2]).write.parquet(str(folder / "tournaments.parquet"))
        apps.write.parquet(str(folder / "team_appearances.parquet"))
        make(spark, "goals", []).write.parquet(str(folder / "goals.parquet"))
        kicks(scored).write.parquet(str(folder / "penalty_kicks.parquet"))
        rows = P.point_in_time(Feeds(spark, str(folder))).orderBy("year", "team_name").collect()
        out.append([(r.year, r.team_name, r.pk_rate, r.pk_attempts, r.hist_appearances)
                    for r in rows])
    assert out[0] == out[1] == [(1990, "Team A", 0.5, 0, 0), (1994, "Team A", 1.0, 1, 1),
                                (1994, "Team Ay", 1.0, 1, 1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_point_in_time_kicks_match_brute_force(spark, data_root, tables):
    """Pooled kicks recomputed in pandas: editions of strictly earlier rows, minus the own one."""
    import math
    import os

    from tourneycast.operators.scope import scope_rows
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables next to the scale-factor folders")
    feeds = Feeds(spark, folder)
    got = (P.point_in_time(feeds)
           .select("tournament_id", "team_id", "team_name", "year", "pk_attempts", "pk_rate")
           .toPandas())
    kicks = (scope_rows(feeds.kicks, feeds.tournaments, "kick_id")
             .groupBy("tournament_id", "team_id")
             .agg(F.count("converted").alias("n"), F.sum("converted").alias("s"))
             .toPandas())
    per_edition = {(r.tournament_id, r.team_id): (r.n, 0 if r.s is None or r.s != r.s else r.s)
                   for r in kicks.itertuples()}
    got = got.sort_values(["team_id", "year", "tournament_id", "team_name"],
                          na_position="first", key=lambda c: c.fillna(-1) if c.name == "year" else c)
    for _, rows in got.groupby("team_id", dropna=False, sort=False):
        seen: list[str] = []
        for r in rows.itertuples():
            editions = {t for t in seen if t != r.tournament_id}
            n = sum(per_edition.get((t, r.team_id), (0, 0))[0] for t in editions)
            s = sum(per_edition.get((t, r.team_id), (0, 0))[1] for t in editions)
            assert r.pk_attempts == n, (r, n)
            assert math.isclose(r.pk_rate, s / n if n else 0.5, rel_tol=1e-12)
            seen.append(r.tournament_id)


def test_hot_team_is_spread_over_chunks(spark):
    """A team with a third of all rows is split over many chunks; results stay exact."""
    rows = [("hot", 1000 + i, f"e{i:05d}", i % 9) for i in range(1200)]
    rows += [(f"t{j:03d}", 1000 + i, f"e{i:05d}", (i + j) % 7) for j in range(240) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, y int, t string, v long")
    chunks = 12
    sizes = [r["count"] for r in df.repartitionByRange(chunks, "k", "y", "t")
             .groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) <= 2 * len(rows) / chunks   # no chunk holds the hot team's 1,200 rows
    got = prior_aggregates(df, ["k"], ["y", "t"], [Prior("s", "sum", "v"), Prior("n", "count")],
                           chunks=chunks)
    hot = {r.y: (r.s, r.n) for r in got.filter(F.col("k") == "hot").collect()}
    running = 0
    for i in range(1200):
        assert hot[1000 + i] == (running if i else None, i)
        running += i % 9
