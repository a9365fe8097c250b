"""Typed readers for the tournament archive.

Each feed is read from `<folder>/<name>.parquet`, its columns picked by name
and cast to the declared type, so a file with extra or reordered columns
loads the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared column types of every feed, in the order the jobs expose them.
SCHEMAS: dict[str, dict[str, str]] = {
    "tournaments": {
        "tournament_id": "string", "tournament_name": "string",
        "competition_code": "string", "gender": "string", "year": "int",
        "start_date": "date", "end_date": "date", "host_country": "string",
        "count_teams": "int",
    },
    "teams": {
        "team_id": "string", "team_name": "string", "team_code": "string",
        "region": "string", "former_names": "array<string>", "renamed_in": "int",
    },
    "matches": {
        "match_id": "string", "tournament_id": "string", "match_date": "date",
        "kickoff_at": "timestamp", "stage_name": "string", "group_name": "string",
        "home_team_id": "string", "away_team_id": "string",
        "home_team_name": "string", "away_team_name": "string",
        "home_team_score": "int", "away_team_score": "int", "extra_time": "int",
        "penalty_shootout": "int", "home_team_score_penalties": "int",
        "away_team_score_penalties": "int", "score": "string", "attendance": "int",
        "recorded_at": "timestamp",
    },
    "team_appearances": {
        "appearance_id": "bigint", "tournament_id": "string", "match_id": "string",
        "match_date": "date", "stage_name": "string", "group_name": "string",
        "team_id": "string", "team_name": "string", "team_code": "string",
        "opponent_id": "string", "opponent_name": "string", "home_team": "int",
        "away_team": "int", "goals_for": "int", "goals_against": "int",
        "goal_differential": "int", "extra_time": "int", "penalty_shootout": "int",
        "penalties_for": "int", "win": "int", "lose": "int", "draw": "int",
        "result": "string", "knockout_stage": "int", "recorded_at": "timestamp",
    },
    "goals": {
        "goal_id": "bigint", "tournament_id": "string", "match_id": "string",
        "team_id": "string", "team_name": "string", "player_id": "string",
        "given_name": "string", "family_name": "string", "shirt_number": "int",
        "minute_label": "string", "minute_regulation": "int",
        "minute_stoppage": "int", "match_period": "string", "own_goal": "int",
        "penalty": "int", "recorded_at": "timestamp",
    },
    "penalty_kicks": {
        "kick_id": "bigint", "tournament_id": "string", "match_id": "string",
        "team_id": "string", "team_name": "string", "player_id": "string",
        "kick_order": "int", "converted": "int", "recorded_at": "timestamp",
    },
    "forecast_roster": {
        "row_pos": "bigint", "entry_id": "string", "tournament_id": "string",
        "team_name": "string", "team_code": "string",
    },
}

# Column that identifies a row; rows equal in it are copies.
ROW_KEYS: dict[str, str] = {
    "team_appearances": "appearance_id",
    "goals": "goal_id",
    "penalty_kicks": "kick_id",
}


def typed(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` by name, cast to their types.

    One `selectExpr` call builds the whole projection, which keeps the
    driver-side cost of opening a table low.
    """
    return df.selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in SCHEMAS[table].items()])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one feed as typed columns from `<folder>/<table>.parquet`."""
    return typed(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


@dataclass(frozen=True)
class Feeds:
    """Lazy handles on the archive tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def tournaments(self) -> DataFrame:
        return self.table("tournaments")

    @property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @property
    def matches(self) -> DataFrame:
        return self.table("matches")

    @property
    def appearances(self) -> DataFrame:
        return self.table("team_appearances")

    @property
    def goals(self) -> DataFrame:
        return self.table("goals")

    @property
    def kicks(self) -> DataFrame:
        return self.table("penalty_kicks")

    @property
    def roster(self) -> DataFrame:
        return self.table("forecast_roster")


def open_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(spark, folder)


def roster_from_names(spark: SparkSession, names: list[str]) -> DataFrame:
    """A forecast roster from a list of team names, keeping the list order.

    `row_pos` is the position in the list (0, 1, ...); entry id, tournament
    and code are null. Any DataFrame with `row_pos` and `team_name` can be
    used as a roster in the same way.
    """
    from pyspark.sql import functions as F
    listed = F.array(*[F.lit(n).cast("string") for n in names])
    return (spark.range(1)
            .select(F.posexplode(listed).alias("row_pos", "team_name"))
            .selectExpr("CAST(row_pos AS BIGINT) AS row_pos", "CAST(NULL AS STRING) AS entry_id",
                        "CAST(NULL AS STRING) AS tournament_id", "team_name",
                        "CAST(NULL AS STRING) AS team_code"))
