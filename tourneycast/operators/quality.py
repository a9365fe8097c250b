"""Data-quality checks and descriptive reports over the raw feeds.

These run before (or beside) the feature work and expose the feeds'
known faults: repeated rows, unlisted editions, malformed ids, missing
flags, unmirrored matches and goals that do not add up to the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.functions import STAGE_LABELS, STAGE_ORDINALS, edition_year, era_bin, safe_divide
from tourneycast.operators.scope import distinct_rows


def _report(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """One (table_name, rule, violations) row per rule from a one-row frame."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(rules)}, {pairs}) AS (rule, violations)",
    ).select("table_name", "rule", F.col("violations").cast("bigint"))


def _feed_checks(feed: DataFrame, tournaments: DataFrame, row_key: str,
                 extra: dict[str, F.Column]) -> tuple[DataFrame, list[str]]:
    listed = tournaments.select("tournament_id", F.lit(True).alias("_listed")).distinct()
    tagged = feed.join(listed, "tournament_id", "left")
    aggs = {
        "repeated_row": F.count(F.lit(1)) - F.count_distinct(row_key),
        "unlisted_tournament": F.count_if(F.col("_listed").isNull()),
        "no_year": F.count_if(edition_year("tournament_id").isNull()),
    }
    aggs.update({name: F.count_if(cond) for name, cond in extra.items()})
    counts = tagged.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return counts, list(aggs)


def input_validation_report(apps: DataFrame, goals: DataFrame, kicks: DataFrame,
                            tournaments: DataFrame) -> DataFrame:
    """Rule violations per feed; every rule is listed, 0 when none."""
    known = list(STAGE_ORDINALS)
    win, lose, draw = F.col("win"), F.col("lose"), F.col("draw")
    app_rules = {
        "null_team_name": F.col("team_name").isNull(),
        "null_match_id": F.col("match_id").isNull(),
        "unknown_stage": F.col("stage_name").isNull() | ~F.col("stage_name").isin(known),
        "null_result": win.isNull() | lose.isNull() | draw.isNull(),
        "bad_result": (win.isNotNull() & lose.isNotNull() & draw.isNotNull()
                       & ((win + lose + draw) != 1)),
        "bad_difference": (F.col("goal_differential")
                           != F.col("goals_for") - F.col("goals_against")),
    }
    goal_rules = {
        "null_minute": F.col("minute_regulation").isNull(),
        "null_own_goal": F.col("own_goal").isNull(),
    }
    kick_rules = {"null_converted": F.col("converted").isNull()}
    parts = []
    for name, feed, key, rules in (("team_appearances", apps, "appearance_id", app_rules),
                                   ("goals", goals, "goal_id", goal_rules),
                                   ("penalty_kicks", kicks, "kick_id", kick_rules)):
        counts, names = _feed_checks(feed, tournaments, key, rules)
        parts.append(_report(name, counts, names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mirror_consistency(matches: DataFrame, apps: DataFrame) -> DataFrame:
    """Matches whose appearance rows are missing, extra, unmirrored or wrong.

    Checks run in order (unknown_match, row_count, teams, score); the first
    failure is reported. Passing matches give no row.
    """
    rows = (distinct_rows(apps, "appearance_id")
            .filter(F.col("match_id").isNotNull())
            .select("match_id", "team_id", "opponent_id", "goals_for", "goals_against"))
    listed = matches.select("match_id", "home_team_id", "away_team_id", "home_team_score",
                            "away_team_score", F.lit(True).alias("_listed"))
    j = rows.join(listed, "match_id", "full")
    is_home = (F.col("team_id") == F.col("home_team_id")) & (F.col("opponent_id") == F.col("away_team_id"))
    is_away = (F.col("team_id") == F.col("away_team_id")) & (F.col("opponent_id") == F.col("home_team_id"))
    bad_home = is_home & ((F.col("goals_for") != F.col("home_team_score"))
                          | (F.col("goals_against") != F.col("away_team_score")))
    bad_away = is_away & ((F.col("goals_for") != F.col("away_team_score"))
                          | (F.col("goals_against") != F.col("home_team_score")))
    per_match = j.groupBy("match_id").agg(
        F.count("team_id").alias("appearance_rows"),
        F.max("_listed").alias("_listed"),
        F.count_if(is_home).alias("_home"),
        F.count_if(is_away).alias("_away"),
        F.count_if(bad_home | bad_away).alias("_bad_score"))
    issue = (F.when(F.col("_listed").isNull(), F.lit("unknown_match"))
             .when(F.col("appearance_rows") != 2, F.lit("row_count"))
             .when((F.col("_home") != 1) | (F.col("_away") != 1), F.lit("teams"))
             .when(F.col("_bad_score") > 0, F.lit("score")))
    return (per_match.select("match_id", issue.alias("issue"), "appearance_rows")
            .filter(F.col("issue").isNotNull()))


def goal_reconciliation(apps: DataFrame, goals: DataFrame) -> DataFrame:
    """Per (match, team): the score's goals against the goal records credited."""
    scored = (distinct_rows(apps, "appearance_id")
              .filter(F.col("match_id").isNotNull())
              .groupBy("match_id", "team_id")
              .agg(F.max("goals_for").alias("goals_for")))
    credited = (distinct_rows(goals, "goal_id")
                .filter(F.col("match_id").isNotNull())
                .groupBy("match_id", "team_id")
                .agg(F.count(F.lit(1)).alias("goal_rows")))
    return (scored.join(credited, ["match_id", "team_id"], "left")
            .select("match_id", "team_id", "goals_for",
                    F.coalesce("goal_rows", F.lit(0)).cast("bigint").alias("goal_rows"))
            .withColumn("agrees", F.col("goals_for") == F.col("goal_rows")))


def team_name_history(apps: DataFrame) -> DataFrame:
    """Every exact name each team id used, with years, editions and rows."""
    from pyspark.sql import Window
    named = (distinct_rows(apps, "appearance_id")
             .filter(F.col("team_name").isNotNull())
             .withColumn("year", edition_year("tournament_id")))
    per_name = named.groupBy("team_id", "team_name").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("tournament_id").alias("editions"),
        F.count(F.lit(1)).alias("appearances"))
    # One row per (team_id, name): a team's names are few, so this window is small.
    return per_name.withColumn(
        "names_for_id", F.count(F.lit(1)).over(Window.partitionBy("team_id")).cast("bigint"))


def team_code_conflicts(teams: DataFrame) -> DataFrame:
    """Codes held by two or more team ids, with the ids and names sorted."""
    return (teams.filter(F.col("team_code").isNotNull())
            .groupBy("team_code")
            .agg(F.count_distinct("team_id").alias("_ids"),
                 F.sort_array(F.collect_set("team_id")).alias("team_ids"),
                 F.sort_array(F.collect_set("team_name")).alias("names"))
            .filter(F.col("_ids") >= 2)
            .select("team_code", "team_ids", "names"))


def edition_stage_distribution(stages: DataFrame, editions: DataFrame) -> DataFrame:
    """Teams per final stage label in each edition; the counts sum to teams."""
    counts = stages.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("teams"),
        *[F.count_if(F.col("stage_label") == lab).alias(lab) for lab in STAGE_LABELS])
    return (editions.join(counts, "tournament_id", "left")
            .select("tournament_id", "year",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("teams", *STAGE_LABELS)]))


def era_scoring_summary(apps: DataFrame) -> DataFrame:
    """Editions, matches, goals, goals per match and extra-time share per era."""
    per_match = (apps.withColumn("era", era_bin("year"))
                 .groupBy("era", "tournament_id", "match_id")
                 .agg(F.sum("goals_for").alias("_goals"),
                      F.max(F.col("extra_time") == 1).alias("_et")))
    return (per_match.groupBy("era")
            .agg(F.count_distinct("tournament_id").alias("editions"),
                 F.count_distinct("match_id").alias("matches"),
                 F.coalesce(F.sum("_goals"), F.lit(0)).cast("bigint").alias("goals"),
                 F.count_distinct(F.when(F.col("_et"), F.col("match_id"))).alias("_et_matches"))
            .select("era", "editions", "matches", "goals",
                    safe_divide("goals", "matches").alias("goals_per_match"),
                    safe_divide("_et_matches", "matches").alias("extra_time_share")))


def _profile(rows: DataFrame, features: list[str], prefix: str) -> DataFrame:
    """position, feature, mean, sample deviation and share of zeros of each feature, from one aggregate."""
    facts = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.avg(c).alias(f"{prefix}_mean"),
                      F.stddev_samp(c).alias(f"{prefix}_std"), F.avg((F.col(c) == 0).cast("int")).alias(f"{prefix}_zero_share"))
             for i, c in enumerate(features, 1)]
    return rows.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))


def feature_shift_report(train: DataFrame, forecast: DataFrame, features: list[str]) -> DataFrame:
    """How far each feature's forecast mean lies from its training mean, in training deviations."""
    return (_profile(train, features, "train").join(_profile(forecast, features, "forecast"), ["position", "feature"])
            .withColumn("shift", F.when(F.col("train_std") > 0, (F.col("forecast_mean") - F.col("train_mean")) / F.col("train_std"))))


# Reference SQL (DuckDB dialect) ----------------------------------------------

_YEAR = "CAST(NULLIF(regexp_extract(tournament_id, '([0-9]{4})', 1), '') AS INTEGER)"
_KNOWN = ", ".join(f"'{s}'" for s in STAGE_ORDINALS)


def _feed_report_sql(table: str, key: str, rules: dict[str, str]) -> str:
    extra = "".join(f", CAST(coalesce(count_if({cond}), 0) AS BIGINT) AS {name}"
                    for name, cond in rules.items())
    names = ["repeated_row", "unlisted_tournament", "no_year", *rules]
    unpivot = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{n}' AS rule, CAST({n} AS BIGINT) AS violations FROM c_{table}"
        for n in names)
    return (f"c_{table} AS (SELECT CAST(count(*) - count(DISTINCT {key}) AS BIGINT) AS repeated_row, "
            f"CAST(count_if(tournament_id NOT IN (SELECT tournament_id FROM tournaments)) AS BIGINT) "
            f"AS unlisted_tournament, CAST(count_if({_YEAR} IS NULL) AS BIGINT) AS no_year{extra} "
            f"FROM {table})", unpivot)


def _input_validation_sql() -> str:
    parts = [
        _feed_report_sql("team_appearances", "appearance_id", {
            "null_team_name": "team_name IS NULL", "null_match_id": "match_id IS NULL",
            "unknown_stage": f"stage_name IS NULL OR stage_name NOT IN ({_KNOWN})",
            "null_result": "win IS NULL OR lose IS NULL OR draw IS NULL",
            "bad_result": "win IS NOT NULL AND lose IS NOT NULL AND draw IS NOT NULL "
                          "AND win + lose + draw <> 1",
            "bad_difference": "goal_differential <> goals_for - goals_against"}),
        _feed_report_sql("goals", "goal_id", {
            "null_minute": "minute_regulation IS NULL", "null_own_goal": "own_goal IS NULL"}),
        _feed_report_sql("penalty_kicks", "kick_id", {"null_converted": "converted IS NULL"}),
    ]
    return ("WITH " + ", ".join(p[0] for p in parts) + "\n"
            + " UNION ALL ".join(p[1] for p in parts))


INPUT_VALIDATION_REPORT_SQL = _input_validation_sql()

MIRROR_CONSISTENCY_SQL = """
WITH a AS (SELECT DISTINCT ON (appearance_id) * FROM team_appearances WHERE match_id IS NOT NULL),
j AS (SELECT coalesce(a.match_id, m.match_id) AS match_id, a.team_id, a.opponent_id, a.goals_for,
             a.goals_against, m.home_team_id, m.away_team_id, m.home_team_score, m.away_team_score,
             m.match_id IS NOT NULL AS listed
      FROM a FULL OUTER JOIN matches m ON a.match_id = m.match_id),
g AS (SELECT match_id, CAST(count(team_id) AS BIGINT) AS appearance_rows, bool_or(listed) AS listed,
        count_if(team_id = home_team_id AND opponent_id = away_team_id) AS home_rows,
        count_if(team_id = away_team_id AND opponent_id = home_team_id) AS away_rows,
        count_if((team_id = home_team_id AND opponent_id = away_team_id
                  AND (goals_for <> home_team_score OR goals_against <> away_team_score))
              OR (team_id = away_team_id AND opponent_id = home_team_id
                  AND (goals_for <> away_team_score OR goals_against <> home_team_score))) AS bad
      FROM j GROUP BY match_id),
i AS (SELECT match_id,
        CASE WHEN NOT listed THEN 'unknown_match' WHEN appearance_rows <> 2 THEN 'row_count'
             WHEN coalesce(home_rows, 0) <> 1 OR coalesce(away_rows, 0) <> 1 THEN 'teams'
             WHEN coalesce(bad, 0) > 0 THEN 'score' END AS issue, appearance_rows FROM g)
SELECT * FROM i WHERE issue IS NOT NULL"""

GOAL_RECONCILIATION_SQL = """
WITH s AS (SELECT match_id, team_id, max(goals_for) AS goals_for
           FROM (SELECT DISTINCT ON (appearance_id) * FROM team_appearances)
           WHERE match_id IS NOT NULL GROUP BY match_id, team_id),
c AS (SELECT match_id, team_id, count(*) AS goal_rows
      FROM (SELECT DISTINCT ON (goal_id) * FROM goals) WHERE match_id IS NOT NULL
      GROUP BY match_id, team_id)
SELECT s.match_id, s.team_id, s.goals_for, CAST(coalesce(c.goal_rows, 0) AS BIGINT) AS goal_rows,
       s.goals_for = coalesce(c.goal_rows, 0) AS agrees
FROM s LEFT JOIN c ON s.match_id = c.match_id AND s.team_id = c.team_id"""

TEAM_NAME_HISTORY_SQL = f"""
WITH a AS (SELECT DISTINCT ON (appearance_id) *, {_YEAR} AS year FROM team_appearances),
p AS (SELECT team_id, team_name, min(year) AS first_year, max(year) AS last_year,
             CAST(count(DISTINCT tournament_id) AS BIGINT) AS editions,
             CAST(count(*) AS BIGINT) AS appearances
      FROM a WHERE team_name IS NOT NULL GROUP BY team_id, team_name)
SELECT *, CAST(count(*) OVER (PARTITION BY team_id) AS BIGINT) AS names_for_id FROM p"""

TEAM_CODE_CONFLICTS_SQL = """
SELECT team_code, list_sort(list(DISTINCT team_id)) AS team_ids,
       list_sort(list(DISTINCT team_name)) AS names
FROM teams WHERE team_code IS NOT NULL
GROUP BY team_code HAVING count(DISTINCT team_id) >= 2"""

ERA_SCORING_SUMMARY_SQL = """
SELECT era, CAST(count(DISTINCT tournament_id) AS BIGINT) AS editions,
       CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
       CAST(coalesce(sum(g), 0) AS BIGINT) AS goals,
       coalesce(sum(g), 0) / count(DISTINCT match_id) AS goals_per_match,
       count(DISTINCT CASE WHEN et THEN match_id END) / count(DISTINCT match_id) AS extra_time_share
FROM (SELECT CASE WHEN year <= 1970 THEN 0 WHEN year <= 1990 THEN 1 WHEN year <= 2006 THEN 2
                  ELSE 3 END AS era, tournament_id, match_id,
             sum(goals_for) AS g, bool_or(extra_time = 1) AS et
      FROM apps GROUP BY 1, tournament_id, match_id)
GROUP BY era"""

EDITION_STAGE_DISTRIBUTION_SQL = """
SELECT e.tournament_id, e.year, CAST(coalesce(c.teams, 0) AS BIGINT) AS teams,
  """ + ", ".join(f"CAST(coalesce(c.{lab}, 0) AS BIGINT) AS {lab}" for lab in STAGE_LABELS) + """
FROM (SELECT tournament_id, """ + _YEAR + """ AS year FROM tournaments
      WHERE tournament_id IN (SELECT tournament_id FROM ed)) e
LEFT JOIN (SELECT tournament_id, count(*) AS teams, """ + ", ".join(
    f"count_if(stage_num = {i}) AS {lab}" for i, lab in enumerate(STAGE_LABELS)) + """
           FROM st GROUP BY tournament_id) c USING (tournament_id)"""
