"""Link roster entries to team ids by current or former name and by code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(name: str) -> Column:
    """A name without outer spaces or case; upper first, so that 'ß' equals 'SS'."""
    return F.lower(F.upper(F.trim(name)))


def roster_team_link(roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Per roster row: the team it means, how it matched, and how many teams fit.

    Teams that match by name and code go before those that match by either.
    team_id and matched_on are null unless exactly one team fits. Repeated team
    rows count once; a null name or code matches nothing.
    """
    entry = ["team_name", "team_code"]
    wanted = roster.select(*entry).distinct()
    known = teams.filter("team_id is not null")
    names = (known.select("team_id", F.explode(F.concat(F.array("team_name"), F.coalesce("former_names", F.array()))).alias("known_as"))
             .select("team_id", _folded("known_as").alias("folded")))
    codes = known.select("team_id", "team_code")
    by_name = (wanted.withColumn("folded", _folded("team_name")).join(names, "folded")
               .select(*entry, "team_id", F.lit(True).alias("name"), F.lit(False).alias("code")))
    by_code = wanted.join(codes, "team_code").select(*entry, "team_id", F.lit(False).alias("name"), F.lit(True).alias("code"))

    fits = by_name.unionByName(by_code).groupBy(*entry, "team_id").agg(F.max("name").alias("name"), F.max("code").alias("code"))
    both = F.col("name") & F.col("code")
    found = fits.groupBy(*entry).agg(
        F.count_if(both).alias("both"), F.count("*").alias("either"), F.max("name").alias("name"),
        F.coalesce(F.max(F.when(both, F.col("team_id"))), F.max("team_id")).alias("team_id"))
    found = found.select(
        F.col("team_name").alias("found_name"), F.col("team_code").alias("found_code"), "team_id",
        F.when(F.col("both") > 0, F.col("both")).otherwise(F.col("either")).alias("candidates"),
        F.when(F.col("both") > 0, "both").when(F.col("name"), "name").otherwise("code").alias("matched_on"))
    one = F.col("candidates") == 1
    return (roster.join(found, F.col("team_name").eqNullSafe(F.col("found_name"))
                        & F.col("team_code").eqNullSafe(F.col("found_code")), "left")
            .select("row_pos", "entry_id", F.when(one, F.col("team_id")).alias("team_id"),
                    F.when(one, F.col("matched_on")).alias("matched_on"),
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates")))
