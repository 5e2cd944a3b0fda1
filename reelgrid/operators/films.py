"""Films that the catalog lists under several ids, and their ratings over all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.components import components
from reelgrid.operators.seasonal import movie_rating_totals
from reelgrid.operators.tags import normalize_tags_udf


def same_film_links(movies: DataFrame) -> DataFrame:
    """(a, b): ids of curated movies that share a title and release year, each linked to the smallest of them.

    Titles are compared without regard to case, spacing and Unicode form. Rows without a
    title or a year link nothing.
    """
    titled = movies.where(F.col("year").isNotNull()).select("movieId", "year", normalize_tags_udf()(F.col("title")).alias("title")).where("title <> ''")
    entries = titled.distinct()
    first = entries.groupBy("title", "year").agg(F.min("movieId").alias("first"))
    return entries.join(first, ["title", "year"]).where("movieId <> first").select(F.col("movieId").alias("a"), F.col("first").alias("b"))


def merged_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per film: (film_id, movie_ids, rating_count, average_rating).

    Ids that match one after another are one film, named by its smallest id. Ratings are
    summed per id before they meet the catalog, so each counts once however often the
    catalog lists its movie. Films without ratings have a count of 0 and no average.
    """
    linked = components(same_film_links(movies)).select(F.col("node").alias("movieId"), F.col("component").alias("film_id"))
    films = movies.select("movieId").distinct().join(linked, "movieId", "left").withColumn("film_id", F.coalesce("film_id", "movieId"))
    return (
        films.join(movie_rating_totals(ratings), "movieId", "left")
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_set("movieId")).alias("movie_ids"), F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"), F.sum("rating_sum").alias("total"))
        .select("film_id", "movie_ids", "rating_count", F.try_divide("total", "rating_count").alias("average_rating"))
    )
