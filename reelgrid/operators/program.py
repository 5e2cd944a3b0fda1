"""A program of movies that together reach the most viewers of a season.

The most popular movies share much of their audience, so each next movie is the one with
the most viewers that no movie chosen before it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.seasonal import DEFAULT_BUCKETS, DEFAULT_MONTH, DEFAULT_SINCE_YEAR, DEFAULT_TAG, in_season, with_tag
from reelgrid.operators.tags import catalog_titles


def season_program(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    k: int = 10,
    tag: str = DEFAULT_TAG,
    month: int = DEFAULT_MONTH,
    since_year: int = DEFAULT_SINCE_YEAR,
) -> DataFrame:
    """(rank, movieId, title, new_viewers, total_viewers) of up to `k` catalog movies strongly tied to `tag`.

    Inputs are curated. Viewers are users with a rating row in the season, whatever the
    rating. Of equal gains the smaller movieId comes first; the program ends early when no
    movie adds a viewer.
    """
    titles = catalog_titles(movies)
    theme = with_tag(tags, tag, DEFAULT_BUCKETS).select("movieId").distinct().join(titles, "movieId", "left_semi")
    seen = in_season(ratings, month, since_year).where(F.col("userId").isNotNull()).join(theme, "movieId", "left_semi")
    # Users who saw the same movies count together, so a round reads one row per distinct selection.
    selections = seen.groupBy("userId").agg(F.array_sort(F.collect_set("movieId")).alias("movies")).groupBy("movies").agg(F.count(F.lit(1)).alias("users")).checkpoint()
    program, total = [], 0
    while len(program) < k:
        open_to = selections.where(~F.arrays_overlap("movies", F.array(*[F.lit(row[1]) for row in program]))) if program else selections
        gains = open_to.select(F.explode("movies").alias("movieId"), "users").groupBy("movieId").agg(F.sum("users").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "movieId").first()
        if best is None:
            break
        total += best["gain"]
        program.append((len(program) + 1, best["movieId"], best["gain"], total))
    chosen = ratings.sparkSession.createDataFrame(program, "rank int, movieId long, new_viewers long, total_viewers long")
    return chosen.join(titles, "movieId").select("rank", "movieId", "title", "new_viewers", "total_viewers")
