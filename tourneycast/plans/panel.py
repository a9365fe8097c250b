"""Raw feeds -> team-by-edition panel -> the 32 history features.

The panel has one row per (tournament_id, team_id, team_name): edition
totals with opponent, schedule, goal-profile, stage and shootout blocks
attached. History features look only at a team's strictly earlier rows,
ordered by (year, tournament_id, team_name) within team_id, and are
computed by the skew-safe prefix scan in `operators.prefix`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourneycast.functions import era_bin, guarded_rate, recency_blend
from tourneycast.functions.columns import safe_divide
from tourneycast.operators import rollups
from tourneycast.operators.prefix import Prior, prior_aggregates
from tourneycast.operators.scope import scope_rows
from tourneycast.session import stored
from tourneycast.sources.tables import Feeds

KEY = ["tournament_id", "team_id", "team_name"]
HISTORY_KEY = ["team_id"]
HISTORY_ORDER = ["year", "tournament_id", "team_name"]

# The twelve per-edition measures whose history becomes features.
HISTORY_COLUMNS = [
    "total_goals", "wins", "goal_diff", "avg_goals_per_match", "goals_against",
    "open_play_goals", "late_goals", "early_goals", "knockout_matches",
    "opponent_avg_goals_scored", "schedule_difficulty", "pen_goals",
]

# The 32 model features, in vector order.
FEATURE_COLUMNS = [
    "hist_total_goals", "hist_wins", "hist_goal_diff", "hist_avg_goals_per_match",
    "hist_goals_against", "hist_appearances", "hist_stage_avg", "hist_stage_best",
    "hist_win_rate", "hist_goal_rate", "hist_consistency", "hist_open_play_goals",
    "hist_late_goals", "hist_early_goals", "hist_knockout_matches",
    "hist_opponent_avg_goals_scored", "hist_schedule_difficulty", "hist_pen_goals",
    "last_total_goals", "last_wins", "last_goal_diff", "last_avg_goals_per_match",
    "last_goals_against", "last_open_play_goals", "last_late_goals", "pk_rate",
    "pk_attempts", "year", "era", "debut", "recent_weighted_goals",
    "recent_weighted_stage",
]

# Values given to panel rows that have no goal or shootout records.
PANEL_DEFAULTS = {
    "open_play_goals": 0, "pen_goals": 0, "late_goals": 0, "early_goals": 0,
    "et_goals": 0, "avg_goal_minute": 45.0, "pk_rate": 0.5, "pk_attempts": 0,
}


# What the panel's blocks read of each feed.
APPEARANCE_COLUMNS = (
    "appearance_id", "tournament_id", "match_id", "team_id", "team_name", "opponent_id", "stage_name",
    *rollups.TOTAL_SUMS.values())
GOAL_COLUMNS = ("goal_id", "tournament_id", "team_id", "own_goal", "penalty", "minute_regulation", "match_period")
KICK_COLUMNS = ("kick_id", "tournament_id", "team_id", "converted")


def scoped_feeds(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    """In-scope, de-duplicated appearance, goal and kick rows."""
    t = feeds.tournaments
    return (scope_rows(feeds.appearances, t, "appearance_id", columns=APPEARANCE_COLUMNS),
            scope_rows(feeds.goals, t, "goal_id", columns=GOAL_COLUMNS),
            scope_rows(feeds.kicks, t, "kick_id", columns=KICK_COLUMNS))


def feature_panel(apps: DataFrame, goals: DataFrame, kicks: DataFrame) -> DataFrame:
    """One row per team_edition_totals row with every block attached."""
    edition_key = ["tournament_id", "team_id"]
    shootouts = rollups.shootout_stats(kicks).select("team_id", "year", "pk_rate", "pk_attempts")
    return (rollups.team_edition_totals(apps)
            .join(rollups.opponent_scoring(apps), edition_key, "left")
            .join(rollups.schedule_difficulty(apps), edition_key, "left")
            .join(rollups.goal_profile(goals).drop("year"), edition_key, "left")
            .join(rollups.stage_reached(apps), edition_key, "left")
            .join(shootouts, ["team_id", "year"], "left")
            .na.fill(PANEL_DEFAULTS))


def stored_panel(feeds: Feeds) -> DataFrame:
    """The panel as a stored table, for jobs that build several results on it.

    The distinct appearances are stored before, since four blocks of the panel read them.
    """
    apps, goals, kicks = scoped_feeds(feeds)
    return stored(feature_panel(stored(apps), goals, kicks))


def history_specs(kinds: set[str] | None = None) -> list[Prior]:
    """Prior-row aggregates behind the history features."""
    specs = [Prior("hist_appearances", "count")]
    specs += [Prior(f"hist_{c}", "mean", c) for c in HISTORY_COLUMNS]
    specs += [Prior("hist_stage_avg", "mean", "stage_num"),
              Prior("hist_stage_best", "max", "stage_num"),
              Prior("hist_consistency", "stddev", "total_goals")]
    specs += [Prior(f"last_{c}", "prev", c) for c in HISTORY_COLUMNS]
    specs += [Prior("last_stage_num", "prev", "stage_num")]
    if kinds is not None:
        specs = [s for s in specs if s.kind in kinds]
    return specs


def with_history(panel: DataFrame, specs: list[Prior] | None = None,
                 chunks: int | None = None) -> DataFrame:
    """Panel rows with prior-row aggregates (nulls where there is no history)."""
    return prior_aggregates(panel, HISTORY_KEY, HISTORY_ORDER,
                            specs if specs is not None else history_specs(), chunks)


def finish_features(hist: DataFrame) -> DataFrame:
    """Rates, era, debut and recency blends; then every null becomes 0."""
    feats = hist.select(
        "*",
        guarded_rate("hist_wins", "hist_appearances").alias("hist_win_rate"),
        guarded_rate("hist_total_goals", "hist_appearances").alias("hist_goal_rate"),
        era_bin("year").alias("era"),
        (F.col("hist_appearances") == 0).cast("int").alias("debut"),
        recency_blend("last_total_goals", "hist_total_goals").alias("recent_weighted_goals"),
        recency_blend("last_stage_num", "hist_stage_avg").alias("recent_weighted_stage"),
    ).withColumn("hist_consistency", F.coalesce("hist_consistency", F.lit(0.0)))
    numeric = [f.name for f in feats.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short")]
    return feats.na.fill(0, subset=numeric)


def panel_values(feeds: Feeds, panel: DataFrame | None = None) -> DataFrame:
    """The panel without history features, numeric nulls as 0: enough for careers, labels and splits.

    `panel` is the feeds' panel where a job has it already.
    """
    panel = feature_panel(*scoped_feeds(feeds)) if panel is None else panel
    numeric = [f.name for f in panel.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short")]
    return panel.na.fill(0, subset=numeric)


def feature_rows(panel: DataFrame, chunks: int | None = None) -> DataFrame:
    """Full panel plus the 32 features, nulls filled with 0."""
    return finish_features(with_history(panel, chunks=chunks))


def history_features_view(full: DataFrame) -> DataFrame:
    """Keys, the 32 features as double (year as int) and both targets."""
    cols = [F.col(c) for c in KEY] + [F.col("year")]
    cols += [F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS if c != "year"]
    cols += [F.col("total_goals").cast("bigint").alias("total_goals"), F.col("stage_label")]
    return full.select(*cols)


def history_features(feeds: Feeds, chunks: int | None = None, panel: DataFrame | None = None) -> DataFrame:
    """Raw feeds -> full feature frame (panel values, features, targets); `panel` as in `panel_values`."""
    return feature_rows(feature_panel(*scoped_feeds(feeds)) if panel is None else panel, chunks)


def point_in_time(feeds: Feeds, chunks: int | None = None) -> DataFrame:
    """Features that use only editions before the one described, shootouts included.

    A team can have several panel rows in one edition (its name spelled
    differently). The scan over earlier rows is exact for the first of them,
    so all rows of the edition take its values. The team's kicks of an
    edition are carried by that first row too and thus pooled once.
    """
    apps, goals, kicks = scoped_feeds(feeds)
    per_edition = (kicks.groupBy("tournament_id", "team_id")
                   .agg(F.count("converted").alias("attempts"), F.sum("converted").cast("bigint").alias("scored")))
    edition = Window.partitionBy("tournament_id", "team_id").orderBy("team_name")
    panel = feature_panel(apps, goals, kicks).join(per_edition, ["tournament_id", "team_id"], "left")
    is_first = F.row_number().over(edition) == 1
    # The scan drops columns that start with an underscore.
    panel = panel.select(*[c for c in panel.columns if c not in ("attempts", "scored")],
                         *[F.when(is_first, F.col(c)).alias(f"_{c}") for c in ("attempts", "scored")])
    specs = history_specs() + [Prior("prior_attempts", "sum", "_attempts"), Prior("prior_scored", "sum", "_scored")]
    names = [s.name for s in specs]
    hist = with_history(panel, specs, chunks)
    hist = (hist.select(*[c for c in hist.columns if c not in names], F.first(F.struct(*names)).over(edition).alias("prior"))
            .select("*", "prior.*")
            .withColumn("pk_attempts", F.coalesce("prior_attempts", F.lit(0)))
            .withColumn("pk_rate", F.coalesce(safe_divide("prior_scored", "pk_attempts"), F.lit(0.5))))
    return finish_features(hist.drop("prior", "prior_attempts", "prior_scored"))


# Reference SQL (DuckDB dialect) ----------------------------------------------
# Built on the rollup CTEs; `hist` is the panel with prior-row aggregates and
# `feat` the finished feature rows with every null set to 0.

_W = "PARTITION BY team_id ORDER BY year, tournament_id, team_name"
_PRIOR = f"({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _hist_select_sql() -> str:
    parts = [f"CAST(count(*) OVER {_PRIOR} AS BIGINT) AS hist_appearances"]
    parts += [f"avg({c}) OVER {_PRIOR} AS hist_{c}" for c in HISTORY_COLUMNS]
    parts += [f"avg(stage_num) OVER {_PRIOR} AS hist_stage_avg",
              f"max(stage_num) OVER {_PRIOR} AS hist_stage_best",
              f"stddev_samp(total_goals) OVER {_PRIOR} AS hist_consistency"]
    parts += [f"lag({c}) OVER ({_W}) AS last_{c}" for c in HISTORY_COLUMNS]
    parts += [f"lag(stage_num) OVER ({_W}) AS last_stage_num"]
    return ",\n    ".join(parts)


_ERA_SQL = ("CASE WHEN year BETWEEN 1 AND 1970 THEN 0 WHEN year BETWEEN 1971 AND 1990 THEN 1 "
            "WHEN year BETWEEN 1991 AND 2006 THEN 2 WHEN year BETWEEN 2007 AND 2030 THEN 3 "
            "ELSE error('year outside era bins') END")

_PANEL_ROWS_SQL = """
panel AS (
  SELECT t.*, o.opponent_avg_goals_scored, s.schedule_difficulty,
    coalesce(gp.open_play_goals, 0) AS open_play_goals, coalesce(gp.pen_goals, 0) AS pen_goals,
    coalesce(gp.late_goals, 0) AS late_goals, coalesce(gp.early_goals, 0) AS early_goals,
    coalesce(gp.et_goals, 0) AS et_goals, coalesce(gp.avg_goal_minute, 45.0) AS avg_goal_minute,
    st.stage_num, coalesce(pk.pk_rate, 0.5) AS pk_rate, coalesce(pk.pk_attempts, 0) AS pk_attempts
  FROM totals t
  LEFT JOIN opp o USING (tournament_id, team_id)
  LEFT JOIN sched s USING (tournament_id, team_id)
  LEFT JOIN (SELECT * EXCLUDE (year) FROM gp) gp USING (tournament_id, team_id)
  LEFT JOIN st USING (tournament_id, team_id)
  LEFT JOIN pk USING (team_id, year)),
"""

_HIST_SQL = f"""hist AS (
  SELECT *,
    {_hist_select_sql()}
  FROM panel),
"""

_FEATURES_SQL = f"""feat0 AS (
  SELECT * REPLACE (coalesce(hist_consistency, 0.0) AS hist_consistency),
    hist_wins / greatest(hist_appearances, 1) AS hist_win_rate,
    hist_total_goals / greatest(hist_appearances, 1) AS hist_goal_rate,
    {_ERA_SQL} AS era,
    CAST(hist_appearances = 0 AS INTEGER) AS debut,
    (2 * last_total_goals + hist_total_goals) / 3 AS recent_weighted_goals,
    (2 * last_stage_num + hist_stage_avg) / 3 AS recent_weighted_stage
  FROM hist),
feat AS (
  SELECT tournament_id, team_id, team_name, year, stage_num,
    {", ".join(f"coalesce({c}, 0) AS {c}" for c in HISTORY_COLUMNS + ["pk_attempts"]
               if c not in ("pk_attempts",))},
    coalesce(pk_attempts, 0) AS pk_attempts_raw,
    {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS if c != "year")}
  FROM feat0)
"""


PANEL_SQL = _PANEL_ROWS_SQL + _HIST_SQL + _FEATURES_SQL

# Each team and edition meets all rows of the team's earlier editions.
_EARLIER = [f"avg(p.{c}) AS hist_{c}" for c in [*HISTORY_COLUMNS, "stage_num"]]
_EARLIER += [f"arg_max({{'v': p.{c}}}, (p.year, p.tournament_id, p.team_name)).v AS last_{c}" for c in [*HISTORY_COLUMNS, "stage_num"]]
POINT_IN_TIME_PANEL_SQL = f"""{_PANEL_ROWS_SQL}
editions AS (SELECT DISTINCT tournament_id, team_id, year FROM panel),
before AS (
  SELECT e.tournament_id, e.team_id, count(p.team_id) AS hist_appearances, {", ".join(_EARLIER)},
    max(p.stage_num) AS hist_stage_best, stddev_samp(p.total_goals) AS hist_consistency
  FROM editions e LEFT JOIN panel p ON p.team_id = e.team_id AND (p.year, p.tournament_id) < (e.year, e.tournament_id)
  GROUP BY ALL),
kicked AS (
  SELECT e.tournament_id, e.team_id, count(k.converted) AS pk_attempts, avg(k.converted) AS pk_rate
  FROM editions e JOIN editions f ON f.team_id = e.team_id AND (f.year, f.tournament_id) < (e.year, e.tournament_id)
  JOIN kicks_s k ON k.team_id = f.team_id AND k.tournament_id = f.tournament_id GROUP BY ALL),
hist AS (
  SELECT p.* EXCLUDE (pk_attempts, pk_rate), coalesce(k.pk_attempts, 0) AS pk_attempts, coalesce(k.pk_rate, 0.5) AS pk_rate,
    b.* EXCLUDE (tournament_id, team_id, hist_stage_num), b.hist_stage_num AS hist_stage_avg
  FROM panel p JOIN before b USING (tournament_id, team_id) LEFT JOIN kicked k USING (tournament_id, team_id)),
{_FEATURES_SQL}"""


def with_panel_sql(select: str, panel: str = PANEL_SQL) -> str:
    from tourneycast.operators.rollups import with_rollups_sql
    return with_rollups_sql(f",\n{panel}\n{select}").replace("\n,\n", ",\n", 1)


_KEYS_SQL = "tournament_id, team_id, team_name, year"

PRIOR_MEANS_SQL = (f"SELECT {_KEYS_SQL}, "
                   + ", ".join(f"hist_{c}" for c in HISTORY_COLUMNS)
                   + ", hist_stage_avg FROM hist")
PREVIOUS_VALUES_SQL = (f"SELECT {_KEYS_SQL}, "
                       + ", ".join(f"CAST(last_{c} AS DOUBLE) AS last_{c}" for c in HISTORY_COLUMNS)
                       + ", CAST(last_stage_num AS INTEGER) AS last_stage_num FROM hist")
PRIOR_APPEARANCES_SQL = (f"SELECT {_KEYS_SQL}, CAST(hist_appearances AS INTEGER) AS hist_appearances, "
                         "CAST(hist_appearances = 0 AS INTEGER) AS debut FROM hist")
PRIOR_BEST_STAGE_SQL = (f"SELECT {_KEYS_SQL}, CAST(hist_stage_best AS INTEGER) AS hist_stage_best "
                        "FROM hist")
PRIOR_CONSISTENCY_SQL = (f"SELECT {_KEYS_SQL}, coalesce(hist_consistency, 0.0) AS hist_consistency "
                         "FROM hist")
HISTORY_FEATURES_SQL = (f"SELECT {_KEYS_SQL}, "
                        + ", ".join(c for c in FEATURE_COLUMNS if c != "year")
                        + ", CAST(total_goals AS BIGINT) AS total_goals, "
                        + "CASE stage_num WHEN 0 THEN 'group' WHEN 1 THEN 'roundof32' "
                        + "WHEN 2 THEN 'roundof16' WHEN 3 THEN 'qf' WHEN 4 THEN 'sf' "
                        + "WHEN 5 THEN 'runnerup' WHEN 6 THEN 'champion' END AS stage_label FROM feat")
FEATURE_VECTOR_SQL = (f"SELECT {_KEYS_SQL}, ["
                      + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS)
                      + "] AS features FROM feat")

TEMPORAL_SPLIT_SUMMARY_SQL = """
SELECT s.split, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(coalesce(c.teams, 0) AS BIGINT) AS teams,
       CAST(coalesce(c.editions, 0) AS BIGINT) AS editions, 32 AS features
FROM (VALUES ('train'), ('holdout')) s(split) LEFT JOIN
  (SELECT CASE WHEN year < 2022 THEN 'train' ELSE 'holdout' END AS split, count(*) AS rows,
          count(DISTINCT team_id) AS teams, count(DISTINCT tournament_id) AS editions
   FROM feat WHERE year <= 2022 GROUP BY 1) c USING (split)"""

_LABEL_SQL = ("CASE stage_num WHEN 0 THEN 'group' WHEN 1 THEN 'roundof32' WHEN 2 THEN 'roundof16' "
              "WHEN 3 THEN 'qf' WHEN 4 THEN 'sf' WHEN 5 THEN 'runnerup' WHEN 6 THEN 'champion' END")

LABEL_CODEC_SQL = f"""
SELECT stage_label, CAST(row_number() OVER (ORDER BY stage_label) - 1 AS INTEGER) AS index,
       CAST(rows AS BIGINT) AS rows
FROM (SELECT {_LABEL_SQL} AS stage_label, count(*) AS rows FROM feat GROUP BY 1)"""

BALANCED_WEIGHTS_SQL = f"""
SELECT stage_label, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER () AS DOUBLE) / (count(*) OVER () * rows) AS weight
FROM (SELECT {_LABEL_SQL} AS stage_label, count(*) AS rows FROM feat WHERE year < 2022 GROUP BY 1)"""
