"""How sure a team's satisfaction rank is.

Teams with few ratings can top a ranking by luck. The bootstrap shows how far ranks move when the ratings are drawn
anew from themselves. A team's ratings are first counted per score, so that a resample is one draw of counts and costs
the same however many ratings there are.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.plans.trends import current_tickets

# The Python code travels with the job; executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resampled_averages(team: str | None, scores: np.ndarray, counts: np.ndarray, resamples: int) -> np.ndarray:
    """The average of as many ratings as the team has, drawn with replacement, once per resample; the team fixes the draws."""
    rng = np.random.default_rng(zlib.crc32(repr(team).encode()))
    total = counts.sum()
    return rng.multinomial(total, counts / total, resamples) @ scores / total


def team_rank_confidence(tickets: DataFrame, resamples: int = 4_000, level: float = 0.95) -> DataFrame:
    """Per team with ratings: their number and average, its rank, and the ranks between which ``level`` of the resamples lie.

    Rank 1 is the highest average; equal averages share a rank.
    """
    @F.pandas_udf("array<double>")
    def drawn(teams: pd.Series, ratings: pd.Series) -> pd.Series:
        return pd.Series([resampled_averages(team, np.array([r["score"] for r in rows], float), np.array([r["n"] for r in rows]), resamples)
                          for team, rows in zip(teams, ratings, strict=True)])

    per_score = tickets.where(F.col("satisfaction_score").isNotNull()).groupBy("assigned_team_id", F.col("satisfaction_score").alias("score")).agg(F.count(F.lit(1)).alias("n"))
    teams = per_score.groupBy("assigned_team_id").agg(
        F.sum("n").alias("rating_count"), (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("average_satisfaction"),
        F.sort_array(F.collect_list(F.struct("score", "n"))).alias("ratings"))
    ranks = teams.select("assigned_team_id", F.posexplode(drawn("assigned_team_id", "ratings")).alias("resample", "average"))
    ranks = ranks.withColumn("rank", F.rank().over(Window.partitionBy("resample").orderBy(F.desc("average"))))
    low = (1 - level) / 2
    bounds = ranks.groupBy(F.col("assigned_team_id").alias("_team")).agg(
        F.expr(f"percentile_disc({low}) WITHIN GROUP (ORDER BY rank)").cast("int").alias("rank_low"),
        F.expr(f"percentile_disc({1 - low}) WITHIN GROUP (ORDER BY rank)").cast("int").alias("rank_high"))
    # One row per team.
    ranked = teams.withColumn("team_rank", F.rank().over(Window.orderBy(F.desc("average_satisfaction"))))
    return (ranked.join(bounds, F.col("assigned_team_id").eqNullSafe(F.col("_team")))
            .select("assigned_team_id", "rating_count", "average_satisfaction", "team_rank", "rank_low", "rank_high"))


def team_rank_confidence_job(spark, folder):
    return team_rank_confidence(current_tickets(spark, folder))
