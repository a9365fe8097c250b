"""Who scored a team's goals in an edition, and how much they had scored before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourneycast.operators.scope import SCOPED_FEEDS_SQL


def squad_scoring_features(goals: DataFrame) -> DataFrame:
    """One row per team and edition with goals by known players, from in-scope goals without copies.

    A scorer's earlier goals are those of all editions with a smaller year, for any
    team. They are summed per player and year before the running sum, so a player's
    history is a few rows however many goals it holds.
    """
    scorers = (goals.filter((F.col("own_goal") == 0) & F.col("player_id").isNotNull())
               .groupBy("tournament_id", "team_id", "year", "player_id").agg(F.count("*").alias("scored")))
    earlier = Window.partitionBy("player_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    history = (scorers.groupBy("player_id", "year").agg(F.sum("scored").alias("in_year"))
               .select("player_id", "year", F.coalesce(F.sum("in_year").over(earlier), F.lit(0)).alias("before")))
    return (scorers.join(history, ["player_id", "year"]).groupBy("tournament_id", "team_id", "year")
            .agg(F.sum("scored").alias("goals"), F.count("*").alias("scorers"), F.max("scored").alias("top_scorer_goals"),
                 (F.max("scored") / F.sum("scored")).alias("top_scorer_share"),
                 F.count_if(F.col("before") > 0).alias("returning_scorers"), F.sum("before").alias("prior_goals")))


# Reference SQL (DuckDB dialect).
SQUAD_SCORING_FEATURES_SQL = f"""
WITH {SCOPED_FEEDS_SQL},
known AS (SELECT * FROM goals_s WHERE own_goal = 0 AND player_id IS NOT NULL),
scorers AS (SELECT tournament_id, team_id, year, player_id, count(*) AS scored FROM known GROUP BY ALL),
history AS (
  SELECT s.tournament_id, s.team_id, s.player_id, count(k.goal_id) AS before
  FROM scorers s LEFT JOIN known k ON k.player_id = s.player_id AND k.year < s.year GROUP BY ALL)
SELECT tournament_id, team_id, year, CAST(sum(scored) AS BIGINT) AS goals, count(*) AS scorers, max(scored) AS top_scorer_goals,
  max(scored) / sum(scored) AS top_scorer_share, CAST(count_if(before > 0) AS BIGINT) AS returning_scorers,
  CAST(sum(before) AS BIGINT) AS prior_goals
FROM scorers JOIN history USING (tournament_id, team_id, player_id) GROUP BY ALL"""
