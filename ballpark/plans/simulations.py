"""What many simulated seasons say about each team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRAP_UP_ROUNDS = (1, 2, 3, 4)


def simulation_outlook(standings: DataFrame) -> DataFrame:
    """Mean wins and rank of each team over all simulations, and how often it stands first."""
    return standings.groupBy("conference", "team", "seasonpart", "timing").agg(
        F.count(F.lit(1)).alias("simulations"), F.avg("wins").alias("mean_wins"),
        F.avg("standingrank").alias("mean_rank"),
        (F.count_if(F.col("standingrank") == 1) / F.count(F.lit(1))).alias("first_share"))


def simulation_rank_moves(rank_changes: DataFrame) -> DataFrame:
    """Ranks lost (positive) or won (negative) by each team in each wrap-up round."""
    return rank_changes.select("simnumber", "conference", "division", "teamgroup", "team", *[
        (F.col(f"postwu{n}rank") - F.col(f"prewu{n}rank")).alias(f"wu{n}move") for n in WRAP_UP_ROUNDS])
