"""Team ratings from all results, adjusted for the opponents met.

A team's expected goals in a match are its attack times the opponent's
concede rating. Each rating equals one goal more than the team scored (or let
in), over one more than the summed ratings of the opponents it met. The extra
goal keeps ratings positive and makes the solution unique.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.session import stored

TOLERANCE = 1e-10
SCALED_STEPS = 10


def team_strength_ratings(apps: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """team_id, matches, attack and concede of every team or opponent in `apps` (in scope, no copies).

    The equations are solved in turn, attack from concede and back. Every two such
    steps the logarithms are moved on along their trend, which takes a few dozen
    steps instead of thousands where groups of teams hardly meet. Matches are summed
    per pairing first, so a team that plays everywhere is no hot key. Every step is stored
    as a table: a checkpoint would keep the planner's estimate of its size, which each join
    multiplies until that number alone fills the memory.
    """
    pairs = (apps.groupBy("team_id", "opponent_id")
             .agg(F.count("*").alias("n"), F.sum(F.coalesce("goals_for", F.lit(0))).alias("goals")))
    scored = pairs.groupBy("team_id").agg((F.sum("goals") + 1).alias("scored"))
    allowed = pairs.groupBy("opponent_id").agg((F.sum("goals") + 1).alias("allowed"))
    pairs = stored(pairs.join(scored, "team_id").join(allowed, "opponent_id"))

    def attack_against(concede: DataFrame) -> DataFrame:
        return (pairs.join(concede, "opponent_id").groupBy("team_id", "scored")
                .agg(F.sum(F.col("n") * F.exp("log_concede")).alias("met"))
                .select("team_id", (F.col("scored") / (F.col("met") + 1)).alias("attack")))

    def step(concede: DataFrame) -> DataFrame:
        """`concede` with `following`, the logarithm after one turn, and the summed attack that it met."""
        turned = (pairs.join(attack_against(concede), "team_id").groupBy("opponent_id", "allowed")
                  .agg(F.sum(F.col("n") * F.col("attack")).alias("met"))
                  .select("opponent_id", "allowed", "met", F.log(F.col("allowed") / (F.col("met") + 1)).alias("following")))
        return stored(concede.join(turned, "opponent_id"))

    concede = pairs.select("opponent_id", F.lit(0.0).alias("log_concede")).distinct()
    for turn in range(1000):
        one = step(concede)
        two = step(one.select("opponent_id", F.col("log_concede").alias("start"), F.col("following").alias("log_concede")))
        first, second = F.col("log_concede") - F.col("start"), F.col("following") - F.col("log_concede")
        # By the equations, summed attack is what the teams let in less what their ratings explain.
        size = two.agg(F.max(F.abs(second)).alias("change"), F.sum(first * first).alias("first"),
                       F.sum((second - first) * (second - first)).alias("bend"), F.sum(F.exp("following")).alias("concede"),
                       F.sum(F.col("allowed") - F.exp("log_concede") * F.col("met")).alias("attack")).first()
        if size.change is None or size.change < tolerance:
            concede = two.select("opponent_id", F.col("following").alias("log_concede"))
            break
        reach = max(1.0, math.sqrt(size.first / size.bend)) if size.bend else 1.0
        # Summed attack equals summed concede in the solution; where all teams are linked, this saves most steps.
        shift = math.log(size.concede / size.attack) / 2 if turn < SCALED_STEPS and size.attack > 0 else 0.0
        concede = two.select("opponent_id", (F.col("start") + 2 * reach * first + reach * reach * (second - first) - shift).alias("log_concede"))
    else:
        raise RuntimeError("ratings did not settle")

    matches = pairs.groupBy("team_id").agg(F.sum("n").alias("matches"))
    return (attack_against(concede).join(matches, "team_id")
            .join(concede.withColumnRenamed("opponent_id", "team_id"), "team_id", "full")
            .select("team_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("attack", F.lit(1.0)).alias("attack"), F.coalesce(F.exp("log_concede"), F.lit(1.0)).alias("concede")))
