"""Appearance rows corrected from the match records.

An appearance describes a match as seen by one of its teams. The match record
holds the same facts once, so it fills gaps in the appearance and settles
misspelt names and stages. Nulls in a match record replace nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourneycast.operators.scope import distinct_rows


def _pair(one: str, other: str) -> list[Column]:
    """The two team ids in a fixed order, whichever side played at home."""
    return [F.least(one, other).alias("low_id"), F.greatest(one, other).alias("high_id")]


def _seen_by_team() -> dict[str, Column]:
    """Appearance columns taken from the joined match record (its columns start with m_)."""
    home = F.col("team_id") == F.col("m_home_team_id")

    def own(column: str) -> Column:
        return F.when(home, F.col(f"m_home_{column}")).otherwise(F.col(f"m_away_{column}"))

    def other(column: str) -> Column:
        return F.when(home, F.col(f"m_away_{column}")).otherwise(F.col(f"m_home_{column}"))

    shootout = F.col("m_penalty_shootout") == 1
    margin = own("team_score") - other("team_score")
    decided = F.signum(F.when((margin == 0) & shootout, own("team_score_penalties") - other("team_score_penalties"))
                       .otherwise(margin))
    return {
        "match_id": F.col("m_match_id"), "stage_name": F.col("m_stage_name"), "group_name": F.col("m_group_name"),
        "team_name": own("team_name"), "opponent_name": other("team_name"),
        "home_team": home.cast("int"), "away_team": (~home).cast("int"),
        "goals_for": own("team_score"), "goals_against": other("team_score"), "goal_differential": margin,
        "extra_time": F.col("m_extra_time"), "penalty_shootout": F.col("m_penalty_shootout"),
        "penalties_for": F.when(shootout, own("team_score_penalties")),
        "win": (decided > 0).cast("int"), "lose": (decided < 0).cast("int"), "draw": (decided == 0).cast("int"),
        "result": F.when(decided > 0, "win").when(decided < 0, "lose").when(decided == 0, "draw"),
    }


def mended_appearances(apps: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Every appearance once, with `matched` and the sorted names of its `changed` columns.

    An appearance belongs to the match with its match_id and its two teams. One
    without a match_id belongs to the only match of these teams in its tournament
    on its day, if there is exactly one. Those few rows are looked up apart, so that
    the whole feed is shuffled once to drop copies and once to meet the matches.
    """
    feed = distinct_rows(apps, "appearance_id")
    only = (matches.groupBy("tournament_id", "match_date", *_pair("home_team_id", "away_team_id"))
            .agg(F.count("*").alias("n"), F.min("match_id").alias("found_id")).filter("n = 1"))
    found = (apps.filter("match_id is null")
             .select("appearance_id", "tournament_id", "match_date", *_pair("team_id", "opponent_id")).distinct()
             .join(only, ["tournament_id", "match_date", "low_id", "high_id"]).select("appearance_id", "found_id"))
    records = matches.select(*[F.col(c).alias(f"m_{c}") for c in matches.columns],
                             *[c.alias(f"m_{n}") for c, n in zip(_pair("home_team_id", "away_team_id"), ("low", "high"))])
    low, high = _pair("team_id", "opponent_id")
    joined = (feed.join(found, "appearance_id", "left")
              .join(records, (F.coalesce("match_id", "found_id") == F.col("m_match_id"))
                    & (low == F.col("m_low")) & (high == F.col("m_high")), "left")
              .join(teams.select("team_id", F.col("team_code").alias("known_code")), "team_id", "left"))
    matched = F.col("m_match_id").isNotNull()
    mended = {c: F.when(matched, F.coalesce(value, F.col(c))).otherwise(F.col(c)) for c, value in _seen_by_team().items()}
    mended["penalties_for"] = F.when(matched & (F.col("m_penalty_shootout") == 0), None).otherwise(mended["penalties_for"])
    mended["team_code"] = F.coalesce("team_code", "known_code")
    changed = F.array_compact(F.array(*[F.when(~mended[c].eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(mended)]))
    return joined.select(*[mended.get(c, F.col(c)).alias(c) for c in apps.columns],
                         matched.alias("matched"), changed.alias("changed"))


_SIDE = """
SELECT match_id, {own}_team_id AS team_id, {other}_team_id AS opponent_id, stage_name, group_name,
       {own}_team_name AS team_name, {other}_team_name AS opponent_name, {home} AS home_team, 1 - {home} AS away_team,
       {own}_team_score AS goals_for, {other}_team_score AS goals_against,
       {own}_team_score - {other}_team_score AS goal_differential, extra_time, penalty_shootout,
       {own}_team_score_penalties AS penalties_for,
       sign(CASE WHEN {own}_team_score = {other}_team_score AND penalty_shootout = 1
                 THEN {own}_team_score_penalties - {other}_team_score_penalties
                 ELSE {own}_team_score - {other}_team_score END) AS outcome
FROM matches"""
_TAKEN = ("match_id stage_name group_name team_name opponent_name home_team away_team goals_for goals_against "
          "goal_differential extra_time penalty_shootout win lose draw result").split()
_COMPARED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM f.{c} THEN '{c}' END"
                      for c in sorted([*_TAKEN, "penalties_for", "team_code"]))

MENDED_APPEARANCES_SQL = f"""
WITH feed AS (SELECT DISTINCT ON (appearance_id) * REPLACE (recorded_at AT TIME ZONE 'UTC' AS recorded_at) FROM team_appearances),
sides AS (SELECT *, CAST(outcome = 1 AS INT) AS win, CAST(outcome = -1 AS INT) AS lose, CAST(outcome = 0 AS INT) AS draw,
                 CASE outcome WHEN 1 THEN 'win' WHEN -1 THEN 'lose' ELSE 'draw' END AS result
          FROM ({_SIDE.format(own="home", other="away", home=1)} UNION ALL {_SIDE.format(own="away", other="home", home=0)})),
days AS (SELECT s.match_id, s.team_id, s.opponent_id, m.tournament_id, m.match_date,
                count(*) OVER (PARTITION BY m.tournament_id, m.match_date, s.team_id, s.opponent_id) AS n
         FROM sides s JOIN matches m USING (match_id)),
own AS (SELECT f.appearance_id, coalesce(f.match_id, d.match_id) AS match_id
        FROM feed f LEFT JOIN days d ON f.match_id IS NULL AND d.n = 1 AND f.tournament_id = d.tournament_id
             AND f.match_date = d.match_date AND f.team_id = d.team_id AND f.opponent_id = d.opponent_id),
n AS (SELECT f.* REPLACE ({", ".join(f"coalesce(s.{c}, f.{c}) AS {c}" for c in _TAKEN)},
                          CASE WHEN s.penalty_shootout = 0 THEN NULL ELSE coalesce(s.penalties_for, f.penalties_for) END AS penalties_for,
                          coalesce(f.team_code, t.team_code) AS team_code),
             s.match_id IS NOT NULL AS matched
      FROM feed f JOIN own o USING (appearance_id)
      LEFT JOIN sides s ON s.match_id = o.match_id AND s.team_id = f.team_id AND s.opponent_id = f.opponent_id
      LEFT JOIN teams t ON t.team_id = f.team_id)
SELECT n.*, list_filter([{_COMPARED}], lambda x: x IS NOT NULL) AS changed
FROM n JOIN feed f USING (appearance_id)
"""
