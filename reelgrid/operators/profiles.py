"""Rating profiles: per user, per movie, per month, per release year and per genre.

Aggregations pre-aggregate ratings per movieId (map-side partial aggregation)
before they meet the catalog, so a join sees one row per movie instead of one
per rating and hot movies never concentrate in one task. Top-k reports filter a
`row_number` window, which Spark plans with a partial group limit before the
shuffle, so each task sends at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.operators.seasonal import movie_rating_totals

NO_GENRES = "(no genres listed)"


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First k rows of each group in a total order, ranked 1..k with no gaps."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))


def with_totals(df: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Attach grand totals over `df` (aggregate expressions by name) to every row of it.

    `df` (an aggregate, e.g. one row per movie) is checkpointed once to the
    shared folder, so its input is scanned once; the totals are read back from
    the checkpoint as scalars and attached as literals. No join is needed and
    nothing but the totals reaches the driver.
    """
    from reelgrid.sources.catalog import shared_dir

    shared_dir(df.sparkSession)
    fixed = df.checkpoint()
    grand = fixed.agg(*[expr.alias(name) for name, expr in totals.items()])
    row = grand.first()
    return fixed.withColumns({name: F.lit(row[name]).cast(grand.schema[name].dataType) for name in totals})


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per non-NULL userId of curated ratings: rows, ratings, mean, distinct movies,
    first and last rating time and December rows."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("average_rating"),
            F.countDistinct("movieId").alias("movie_count"),
            F.min("timestamp").alias("first_rated"),
            F.max("timestamp").alias("last_rated"),
            F.count_if(F.col("month") == 12).alias("december_count"),
        )
    )


def movie_rating_summary(ratings: DataFrame, min_count: int = 100) -> DataFrame:
    """All-time profile per non-NULL movieId with at least `min_count` ratings."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("average_rating"),
            F.countDistinct("userId").alias("user_count"),
            F.min("timestamp").alias("first_rated"),
            F.max("timestamp").alias("last_rated"),
        )
        .where(F.col("rating_count") >= F.lit(min_count))
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (movieId, rating value) that occurs; NULL movie or rating left out."""
    return (
        ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movieId", "rating")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC (year, month) of event time: rows, ratings, mean, distinct users and movies."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("average_rating"),
            F.countDistinct("userId").alias("user_count"),
            F.countDistinct("movieId").alias("movie_count"),
        )
    )


def release_year_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year (NULL is a group): rated movies, ratings and mean rating.

    Each rating pairs with every catalog row of its movieId.
    """
    totals = movie_rating_totals(ratings)
    pairs = totals.join(movies.select("movieId", "year"), "movieId", "inner")
    return pairs.groupBy("year").agg(
        F.countDistinct("movieId").alias("movie_count"),
        F.sum("rating_count").cast("bigint").alias("rating_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("average_rating"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) of the catalog, splitting '|' lists with no trimming.

    '(no genres listed)', empty pieces and NULL genres give no genre.
    """
    exploded = movies.select("movieId", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
    return exploded.where((F.col("genre") != F.lit("")) & (F.col("genre") != F.lit(NO_GENRES))).distinct()


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rated movies, non-NULL ratings and their mean."""
    totals = movie_rating_totals(ratings).where(F.col("rating_count") > 0)
    pairs = totals.join(movie_genres(movies), "movieId", "inner")
    return pairs.groupBy("genre").agg(
        F.countDistinct("movieId").alias("movie_count"),
        F.sum("rating_count").cast("bigint").alias("rating_count"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("average_rating"),
    )


def top_movies_by_genre(ratings: DataFrame, movies: DataFrame, k: int = 10, min_count: int = 100) -> DataFrame:
    """The k best-rated movies of each genre among movies with at least `min_count` ratings."""
    totals = movie_rating_totals(ratings).where(F.col("rating_count") >= F.lit(min_count))
    rated = totals.select("movieId", (F.col("rating_sum") / F.col("rating_count")).alias("average_rating"), "rating_count")
    per_genre = rated.join(movie_genres(movies), "movieId", "inner")
    ranked = top_k(per_genre, ["genre"], [F.col("average_rating").desc(), F.col("movieId").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movieId", "average_rating", "rating_count")


def most_rated_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k most-rated movies with their share of all non-NULL ratings.

    Ratings are counted per movieId (NULL being one group, so the grand total
    covers every rating); the global top-k is a per-task top-k merged on one
    task (k rows per task).
    """
    counts = with_totals(
        ratings.groupBy("movieId").agg(F.count("rating").alias("rating_count")),
        {"__total": F.sum("rating_count")},
    ).where(F.col("movieId").isNotNull())
    top = counts.orderBy(F.col("rating_count").desc(), F.col("movieId").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rating_count").desc(), F.col("movieId").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"), "movieId", "rating_count", F.try_divide(F.col("rating_count"), F.col("__total")).alias("share")
    )


def seasonal_lift(ratings: DataFrame, month: int = 12, min_count: int = 100, by: str = "movieId") -> DataFrame:
    """How strongly the ratings of each movie (or user, with `by="userId"`) gather in one month.

    Per key with at least `min_count` dated ratings: month_share is the share
    of its dated ratings given in `month`, and lift divides it by the same share
    over all keys, so a lift well above 1 marks a seasonal title (or a seasonal
    rater) whatever the tags say. Best lift first.
    """
    dated = ratings.where(F.col("timestamp").isNotNull() & F.col("rating").isNotNull())
    per_key = (
        dated.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rating_count"), F.count_if(F.col("month") == F.lit(month)).alias("month_count"))
    )
    with_overall = with_totals(per_key, {"__overall": F.sum("month_count") / F.sum("rating_count")})
    share = F.col("month_count") / F.col("rating_count")
    return (
        with_overall.where(F.col("rating_count") >= F.lit(min_count))
        .select(by, "rating_count", "month_count", share.alias("month_share"), F.try_divide(share, F.col("__overall")).alias("lift"))
        .orderBy(F.col("lift").desc(), F.col(by))
    )
