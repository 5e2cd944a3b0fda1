"""Approximate aggregates over the full rating history.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial results map-side, so each task ships one small
sketch per group regardless of how many ratings a hot movie or month holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.profiles import with_totals

# Relative standard deviation of the distinct-count sketches. Per-movie sketches
# use 0.02 (4,096 registers, about 3 KB per movie and task): 5% is 2.5 standard
# deviations, and the partial sketches stay small when there are many movies.
# The per-month sketch has few groups and uses 0.01.
MOVIE_DISTINCT_RSD = 0.02
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_raters(ratings: DataFrame, rsd: float = MOVIE_DISTINCT_RSD) -> DataFrame:
    """Per non-NULL movieId: exact rating count and estimated distinct users."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count("rating").alias("rating_count"),
            F.approx_count_distinct("userId", rsd).alias("approx_user_count"),
        )
    )


def approx_rating_quantiles(
    ratings: DataFrame, min_count: int = 100, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile rating per movie with at least `min_count` ratings."""
    q = F.percentile_approx("rating", [0.1, 0.5, 0.9], accuracy)
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count("rating").alias("rating_count"), q.alias("q"))
        .where(F.col("rating_count") >= F.lit(min_count))
        .select("movieId", "rating_count", F.col("q")[0].alias("p10"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p90"))
    )


def approx_monthly_distinct_users(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC (year, month): exact rows and estimated distinct users."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("row_count"), F.approx_count_distinct("userId", rsd).alias("approx_user_count"))
    )


def approx_most_rated(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least `min_share` of all rows with a movieId, with their counts.

    Counts per movie are combined map-side, so the single shuffle carries one
    row per movie and task. The total is summed from those same counts (see
    `with_totals`), so the ratings are scanned once. Counts are exact, well
    within the error a heavy-hitter sketch would allow.
    """
    counts = ratings.where(F.col("movieId").isNotNull()).groupBy("movieId").agg(F.count(F.lit(1)).alias("approx_count"))
    return (
        with_totals(counts, {"__total": F.sum("approx_count")})
        .where(F.col("approx_count") >= F.col("__total") * F.lit(min_share))
        .select("movieId", "approx_count")
    )
