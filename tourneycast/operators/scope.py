"""Edition scope: which feed rows belong to the history.

A row is in scope when its tournament is listed with gender 'men' and a
year among the 22 men's edition years. Feeds repeat some rows verbatim, so
each row key is kept once. Rows of unlisted tournaments, women's editions
and the scheduled 2026 editions are dropped before any parsing, so a
malformed id in a dropped row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.functions import IN_SCOPE_GENDER, IN_SCOPE_YEARS, edition_year


def in_scope_editions(tournaments: DataFrame,
                      years: tuple[int, ...] = IN_SCOPE_YEARS,
                      gender: str = IN_SCOPE_GENDER) -> DataFrame:
    """tournament_id of every listed edition in scope (filter reaches the scan)."""
    return (tournaments
            .filter((F.col("gender") == gender) & F.col("year").isin(list(years)))
            .select("tournament_id"))


def scope_rows(feed: DataFrame, tournaments: DataFrame, row_key: str,
               years: tuple[int, ...] = IN_SCOPE_YEARS,
               gender: str = IN_SCOPE_GENDER,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """In-scope rows of one feed, each row key once, with the parsed `year`.

    With `columns` (the row key among them), only those are read, and copies
    are removed by a hashed distinct over them. Every step built on the result
    then has the same subplan below it, which Spark runs once and shares.

    Copies share every column, so deduplicating on
    (tournament_id, team_id, row_key) equals deduplicating on the row key.
    The dedupe is an aggregate with a map-side partial step, so a row
    repeated many times is combined in each input task before the shuffle
    and its copies never meet in one task. The rollups that follow shuffle
    again, but only their partially aggregated rows.
    """
    kept = feed.join(in_scope_editions(tournaments, years, gender),
                     "tournament_id", "left_semi")
    if columns:
        return kept.select(*columns).distinct().withColumn("year", edition_year("tournament_id"))
    return (kept.dropDuplicates(["tournament_id", "team_id", row_key])
            .select(*feed.columns, edition_year("tournament_id").alias("year")))


def distinct_rows(feed: DataFrame, row_key: str) -> DataFrame:
    """Whole feed with each row key once (copies are identical rows)."""
    return feed.dropDuplicates([row_key])


# Reference SQL (DuckDB dialect) for the scoped, de-duplicated feeds. The
# archive tables are views under their own names; these CTEs are shared by
# the reference SQL of the jobs built on top of them.
_YEARS_SQL = ", ".join(str(y) for y in IN_SCOPE_YEARS)
_YEAR_SQL = "CAST(NULLIF(regexp_extract({c}, '([0-9]{{4}})', 1), '') AS INTEGER)"

ED_SQL = (f"SELECT tournament_id FROM tournaments "
          f"WHERE gender = '{IN_SCOPE_GENDER}' AND year IN ({_YEARS_SQL})")

SCOPED_FEEDS_SQL = f"""
ed AS ({ED_SQL}),
apps AS (SELECT DISTINCT ON (appearance_id) *, {_YEAR_SQL.format(c='tournament_id')} AS year
         FROM team_appearances WHERE tournament_id IN (SELECT tournament_id FROM ed)),
goals_s AS (SELECT DISTINCT ON (goal_id) *, {_YEAR_SQL.format(c='tournament_id')} AS year
            FROM goals WHERE tournament_id IN (SELECT tournament_id FROM ed)),
kicks_s AS (SELECT DISTINCT ON (kick_id) *, {_YEAR_SQL.format(c='tournament_id')} AS year
            FROM penalty_kicks WHERE tournament_id IN (SELECT tournament_id FROM ed))
"""

EDITION_SCOPE_SQL = f"""
WITH {SCOPED_FEEDS_SQL}
SELECT * REPLACE (recorded_at AT TIME ZONE 'UTC' AS recorded_at) FROM apps
"""
