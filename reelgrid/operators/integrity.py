"""Referential and catalog integrity: orphans, double entries, conflicting events
and tag coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per non-NULL movieId of ratings absent from the catalog: rows and distinct users.

    Ratings are first reduced to (movieId, userId) counts, so the anti join and
    the hot movies of the feed move one row per pair, not one per rating.
    """
    pairs = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId", "userId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orphans = pairs.join(movies.select("movieId"), "movieId", "left_anti")
    return orphans.groupBy("movieId").agg(
        F.sum("n").cast("bigint").alias("rating_count"), F.count("userId").alias("user_count")
    )


def orphan_genome_scores(scores: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Two rows: score rows naming an unknown tag, and score rows naming an unknown movie."""
    unknown_tag = scores.join(tags.select("tagId"), "tagId", "left_anti").agg(
        F.lit("unknown_tag").alias("reason"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("tagId").alias("distinct_keys"),
    )
    unknown_movie = scores.join(movies.select("movieId"), "movieId", "left_anti").agg(
        F.lit("unknown_movie").alias("reason"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("movieId").alias("distinct_keys"),
    )
    return unknown_tag.unionByName(unknown_movie)


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """(title, year) pairs of the curated catalog carried by two or more movieIds."""
    distinct_ids = (
        movies.where(F.col("title").isNotNull() & F.col("year").isNotNull())
        .select("title", "year", "movieId")
        .distinct()
    )
    return (
        distinct_ids.groupBy("title", "year")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.array_sort(F.collect_list("movieId")).alias("movie_ids"))
        .where(F.col("movie_count") >= 2)
    )


def conflicting_ratings(ratings: DataFrame) -> DataFrame:
    """Raw rating events sharing user, movie and second but holding two or more rating values."""
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("timestamp").isNotNull())
    return (
        keyed.groupBy("userId", "movieId", "timestamp")
        .agg(F.array_sort(F.collect_set("rating")).alias("ratings"), F.count(F.lit(1)).alias("row_count"))
        .where(F.size("ratings") >= 2)
    )


def movie_version_conflicts(movies: DataFrame) -> DataFrame:
    """movieIds of the raw catalog with more than one distinct (title, genres) pair."""
    return (
        movies.groupBy("movieId")
        .agg(
            F.countDistinct(F.struct("title", "genres")).alias("version_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("version_count") > 1)
    )


def genome_coverage(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Per scored movie: tags covered, tags missing, rows of unknown tags, NULL scores
    and repeated rows."""
    n_tags = tags.agg(F.count(F.lit(1))).scalar()
    known = tags.select("tagId").distinct().withColumn("known", F.lit(True))
    per_pair = (
        scores.groupBy("movieId", "tagId")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("relevance").isNull()).alias("nulls"))
        .join(known, "tagId", "left")
    )
    return per_pair.groupBy("movieId").agg(
        F.count_if(F.col("known").isNotNull()).alias("tag_count"),
        (n_tags - F.count_if(F.col("known").isNotNull())).alias("missing_tags"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_tag_rows"),
        F.sum("nulls").cast("bigint").alias("null_scores"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
