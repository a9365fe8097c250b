"""Per-edition rollups of the appearance, goal and shootout feeds.

Every function takes in-scope, de-duplicated rows (see `scope.scope_rows`)
and returns one row per group. All aggregates are built-in expressions with
map-side partial aggregation, so a team that plays in every edition is
combined before the shuffle. Edition-keyed groups are small (an edition
has at most a few dozen teams), which keeps the per-key work bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.functions import (
    CHAMPION_ORDINAL, RUNNER_UP_ORDINAL, is_extra_time, safe_divide, stage_label,
    stage_ordinal,
)
from tourneycast.functions.columns import FINAL_STAGE_NAME

# Column sums of team_edition_totals: output name -> appearance column.
TOTAL_SUMS: dict[str, str] = {
    "total_goals": "goals_for",
    "goals_against": "goals_against",
    "wins": "win",
    "losses": "lose",
    "draws": "draw",
    "pen_shootouts": "penalty_shootout",
    "extra_time_matches": "extra_time",
    "goal_diff": "goal_differential",
    "home_matches": "home_team",
    "knockout_matches": "knockout_stage",
}

TOTALS_COLUMNS = [
    "tournament_id", "team_id", "team_name", "year", "total_goals", "goals_against",
    "matches_played", "wins", "losses", "draws", "pen_shootouts",
    "extra_time_matches", "goal_diff", "home_matches", "knockout_matches",
    "avg_goals_per_match", "avg_conceded",
]

GOAL_COUNT_COLUMNS = ["open_play_goals", "pen_goals", "late_goals", "early_goals", "et_goals"]


def _zero_sum(col: str):
    return F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0).cast("bigint"))


def team_edition_totals(apps: DataFrame) -> DataFrame:
    """Sums, counts and means per (tournament_id, team_id, team_name).

    Rows with a null team_name are left out; names compare exactly. Sums of
    only nulls are 0.
    """
    aggs = {name: _zero_sum(src) for name, src in TOTAL_SUMS.items()}
    aggs["matches_played"] = F.count("match_id")
    aggs["avg_goals_per_match"] = F.avg("goals_for")
    aggs["avg_conceded"] = F.avg("goals_against")
    return (apps.filter(F.col("team_name").isNotNull())
            .groupBy("tournament_id", "team_id", "team_name", "year")
            .agg(*[expr.alias(name) for name, expr in aggs.items()])
            .select(*TOTALS_COLUMNS))


def opponent_scoring(apps: DataFrame) -> DataFrame:
    """Mean goals_for of the rows facing each team, keyed as that team.

    Despite the name this is the team's own goals conceded per match.
    """
    return (apps.groupBy("tournament_id", "opponent_id")
            .agg(F.avg("goals_for").alias("opponent_avg_goals_scored"))
            .withColumnRenamed("opponent_id", "team_id"))


def conceded_per_team(apps: DataFrame) -> DataFrame:
    """Mean goals_against per (tournament_id, team_id), keyed as an opponent."""
    return (apps.groupBy("tournament_id", "team_id")
            .agg(F.avg("goals_against").alias("opp_avg_conceded"))
            .withColumnRenamed("team_id", "opponent_id"))


def opponent_conceded_lookup(apps: DataFrame) -> DataFrame:
    """Each appearance with its opponent's mean goals conceded in the edition."""
    return (apps.select("appearance_id", "tournament_id", "team_id", "opponent_id")
            .join(conceded_per_team(apps), ["tournament_id", "opponent_id"], "left")
            .select("appearance_id", "tournament_id", "team_id", "opponent_id",
                    "opp_avg_conceded"))


def schedule_difficulty(apps: DataFrame) -> DataFrame:
    """Mean over a team's matches of its opponents' goals conceded per match.

    An opponent met twice counts twice; opponents with no value are
    skipped. The lookup join is keyed by (edition, opponent) and the other
    side has one row per key; appearance rows are nearly unique per
    (edition, team, opponent), so combining them first would add a shuffle
    without shrinking the join. A hot opponent key is split by AQE's
    skew-join handling instead.
    """
    return (opponent_conceded_lookup(apps)
            .groupBy("tournament_id", "team_id")
            .agg(F.avg("opp_avg_conceded").alias("schedule_difficulty")))


def goal_profile(goals: DataFrame) -> DataFrame:
    """Open-play, penalty, late, early and extra-time goals and mean minute.

    Own goals (and goals with an unknown own-goal flag) are left out.
    """
    minute = F.col("minute_regulation")
    return (goals.filter(F.col("own_goal") == 0)
            .groupBy("tournament_id", "team_id", "year")
            .agg(F.count_if(F.col("penalty") == 0).alias("open_play_goals"),
                 _zero_sum("penalty").alias("pen_goals"),
                 F.count_if(minute >= 75).alias("late_goals"),
                 F.count_if(minute <= 20).alias("early_goals"),
                 F.count_if(is_extra_time("match_period")).alias("et_goals"),
                 F.avg(minute).alias("avg_goal_minute")))


def shootout_stats(kicks: DataFrame) -> DataFrame:
    """Recorded kicks, conversions and rate per (team_id, calendar year)."""
    return (kicks.groupBy("team_id", "year")
            .agg(F.count("converted").alias("pk_attempts"),
                 _zero_sum("converted").alias("pk_scored"))
            .withColumn("pk_rate", safe_divide("pk_scored", "pk_attempts")))


def stage_reached(apps: DataFrame) -> DataFrame:
    """Furthest stage per (tournament_id, team_id), finals resolved.

    The highest ordinal of the team's rows, then 6 for a team with a won
    final row and 5 for one with a lost final row (a loss wins over a win).
    """
    final = F.col("stage_name") == FINAL_STAGE_NAME
    return (apps.groupBy("tournament_id", "team_id")
            .agg(F.max(stage_ordinal("stage_name")).alias("_best"),
                 F.max(final & (F.col("win") == 1)).alias("_won_final"),
                 F.max(final & (F.col("lose") == 1)).alias("_lost_final"))
            .select("tournament_id", "team_id",
                    F.when(F.col("_lost_final"), F.lit(RUNNER_UP_ORDINAL))
                    .when(F.col("_won_final"), F.lit(CHAMPION_ORDINAL))
                    .otherwise(F.col("_best")).cast("int").alias("stage_num"))
            .withColumn("stage_label", stage_label("stage_num")))


# Reference SQL (DuckDB dialect) ----------------------------------------------

def _stage_case_sql(col: str) -> str:
    from tourneycast.functions import STAGE_ORDINALS
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in STAGE_ORDINALS.items())
    return f"CASE {col} {arms} ELSE 0 END"


def _label_case_sql(col: str) -> str:
    from tourneycast.functions import STAGE_LABELS
    arms = " ".join(f"WHEN {i} THEN '{lab}'" for i, lab in enumerate(STAGE_LABELS))
    return f"CASE {col} {arms} END"


STAGE_NUM_SQL = _stage_case_sql("stage_name")

ROLLUPS_SQL = """
totals AS (
  SELECT tournament_id, team_id, team_name, year,
    CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS total_goals,
    CAST(coalesce(sum(goals_against), 0) AS BIGINT) AS goals_against,
    CAST(count(match_id) AS BIGINT) AS matches_played,
    CAST(coalesce(sum(win), 0) AS BIGINT) AS wins,
    CAST(coalesce(sum(lose), 0) AS BIGINT) AS losses,
    CAST(coalesce(sum(draw), 0) AS BIGINT) AS draws,
    CAST(coalesce(sum(penalty_shootout), 0) AS BIGINT) AS pen_shootouts,
    CAST(coalesce(sum(extra_time), 0) AS BIGINT) AS extra_time_matches,
    CAST(coalesce(sum(goal_differential), 0) AS BIGINT) AS goal_diff,
    CAST(coalesce(sum(home_team), 0) AS BIGINT) AS home_matches,
    CAST(coalesce(sum(knockout_stage), 0) AS BIGINT) AS knockout_matches,
    avg(goals_for) AS avg_goals_per_match,
    avg(goals_against) AS avg_conceded
  FROM apps WHERE team_name IS NOT NULL
  GROUP BY tournament_id, team_id, team_name, year),
opp AS (
  SELECT tournament_id, opponent_id AS team_id, avg(goals_for) AS opponent_avg_goals_scored
  FROM apps GROUP BY tournament_id, opponent_id),
conc AS (
  SELECT tournament_id, team_id AS opponent_id, avg(goals_against) AS opp_avg_conceded
  FROM apps GROUP BY tournament_id, team_id),
lookup AS (
  SELECT a.appearance_id, a.tournament_id, a.team_id, a.opponent_id, c.opp_avg_conceded
  FROM apps a LEFT JOIN conc c
    ON a.tournament_id = c.tournament_id AND a.opponent_id = c.opponent_id),
sched AS (
  SELECT tournament_id, team_id, avg(opp_avg_conceded) AS schedule_difficulty
  FROM lookup GROUP BY tournament_id, team_id),
gp AS (
  SELECT tournament_id, team_id, year,
    CAST(coalesce(count_if(penalty = 0), 0) AS BIGINT) AS open_play_goals,
    CAST(coalesce(sum(penalty), 0) AS BIGINT) AS pen_goals,
    CAST(coalesce(count_if(minute_regulation >= 75), 0) AS BIGINT) AS late_goals,
    CAST(coalesce(count_if(minute_regulation <= 20), 0) AS BIGINT) AS early_goals,
    CAST(coalesce(count_if(contains(match_period, 'extra time')), 0) AS BIGINT) AS et_goals,
    avg(minute_regulation) AS avg_goal_minute
  FROM goals_s WHERE own_goal = 0 GROUP BY tournament_id, team_id, year),
pk AS (
  SELECT team_id, year, CAST(count(converted) AS BIGINT) AS pk_attempts,
    CAST(coalesce(sum(converted), 0) AS BIGINT) AS pk_scored,
    CASE WHEN count(converted) > 0
         THEN CAST(coalesce(sum(converted), 0) AS DOUBLE) / count(converted) END AS pk_rate
  FROM kicks_s GROUP BY team_id, year),
st AS (
  SELECT tournament_id, team_id,
    CAST(CASE WHEN bool_or(stage_name = 'final' AND lose = 1) THEN 5
              WHEN bool_or(stage_name = 'final' AND win = 1) THEN 6
              ELSE max(""" + STAGE_NUM_SQL + """) END AS INTEGER) AS stage_num
  FROM apps GROUP BY tournament_id, team_id)
"""

TEAM_EDITION_TOTALS_SQL = "SELECT * FROM totals"
OPPONENT_SCORING_SQL = "SELECT * FROM opp"
OPPONENT_CONCEDED_LOOKUP_SQL = "SELECT * FROM lookup"
SCHEDULE_DIFFICULTY_SQL = "SELECT * FROM sched"
GOAL_PROFILE_SQL = "SELECT * FROM gp"
SHOOTOUT_STATS_SQL = "SELECT * FROM pk"
STAGE_REACHED_SQL = ("SELECT tournament_id, team_id, stage_num, "
                     + _label_case_sql("stage_num") + " AS stage_label FROM st")


def with_rollups_sql(select: str) -> str:
    """A full statement: scoped feeds and rollup CTEs, then `select`."""
    from tourneycast.operators.scope import SCOPED_FEEDS_SQL
    return f"WITH {SCOPED_FEEDS_SQL},\n{ROLLUPS_SQL}\n{select}"
