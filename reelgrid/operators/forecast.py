"""Forecast of how many viewers each movie of a theme draws next season.

A movie's viewers are expected to stay at their level of recent seasons, raised by the
theme's own growth. How fast older seasons lose weight is not fixed: of several rates, the
one that would have forecast the seasons so far with the least error is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.operators.seasonal import DEFAULT_MONTH, DEFAULT_SINCE_YEAR, DEFAULT_TAG

RATES = (0.2, 0.35, 0.5, 0.65, 0.8, 0.95)
GROWTH_YEARS = 3
MAX_GROWTH = 1.25


def season_viewers(ratings: DataFrame, month: int = DEFAULT_MONTH, since_year: int = DEFAULT_SINCE_YEAR) -> DataFrame:
    """(movieId, year, viewers): distinct users with a curated rating row for the movie in that month, whatever the rating."""
    season = ratings.where((F.col("month") == month) & (F.col("year") >= since_year) & F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    # Users are counted after they are made distinct, so that a popular movie is counted by many tasks.
    return season.select("movieId", "year", "userId").distinct().groupBy("movieId", "year").agg(F.count(F.lit(1)).alias("viewers"))


def predict_viewers(viewers: DataFrame, year: int, rates: tuple[float, ...] = RATES) -> DataFrame:
    """(movieId, prediction) for the season of `year`, from the seasons before it alone; never negative.

    `viewers` has a row per movie and season in which it had viewers. Seasons without a
    row between a movie's first one and `year` count as 0.
    """
    past = viewers.where(F.col("year") < year)
    spans = past.groupBy("movieId").agg(F.min("year").alias("first")).withColumn("year", F.explode(F.sequence("first", F.lit(year - 1))))
    history = spans.join(past, ["movieId", "year"], "left").select("movieId", "year", F.coalesce("viewers", F.lit(0)).alias("viewers")).checkpoint()
    totals = history.groupBy("year").agg(F.sum("viewers").alias("total"))
    by_year = Window.orderBy("year")  # one row per season
    growth = F.pow(F.col("total") / F.lag("total", GROWTH_YEARS).over(by_year), F.lit(1 / GROWTH_YEARS))
    growths = totals.select((F.col("year") + 1).alias("target"), F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(1 / MAX_GROWTH)), F.lit(MAX_GROWTH)).alias("growth"))
    # Each season is forecast from those before it: the years of one movie, squared, make few rows.
    targets = history.select("movieId", (F.col("year") + 1).alias("target")).join(growths, "target")
    seen = targets.join(history, "movieId").where("year < target").withColumn("rate", F.explode(F.array(*map(F.lit, rates))))
    age = F.col("target") - F.col("year")
    weight = F.pow(1 - F.col("rate"), age - 1)
    forecasts = seen.groupBy("movieId", "target", "rate").agg((F.sum(weight * F.col("viewers") * F.pow("growth", age)) / F.sum(weight)).alias("prediction")).checkpoint()
    tried = forecasts.join(history, (forecasts["movieId"] == history["movieId"]) & (F.col("target") == F.col("year")))
    errors = tried.groupBy("rate").agg(F.sum((F.col("viewers") - F.col("prediction")) ** 2).alias("error"))
    best = errors.orderBy("error", "rate").first()
    rate = best["rate"] if best else rates[len(rates) // 2]
    return forecasts.where((F.col("target") == year) & (F.col("rate") == rate)).select("movieId", "prediction")


def viewer_forecast(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    tag: str = DEFAULT_TAG,
    min_relevance: float = 0.6,
    month: int = DEFAULT_MONTH,
    since_year: int = DEFAULT_SINCE_YEAR,
) -> DataFrame:
    """Per movie of a theme, its expected viewers next season and a forecast of the last season to judge the model by.

    Inputs are curated. Columns: rank, movieId, next_prediction, holdout_year,
    actual_viewers, holdout_prediction. The holdout forecast uses nothing from the last
    season on. Movies without viewers before the last season are left out.
    """
    in_season = ratings.where((F.col("month") == month) & (F.col("year") >= since_year))
    last = in_season.agg(F.max("year")).first()[0] or since_year
    theme = tags.where((F.col("tag_names") == tag) & (F.col("relevance") >= min_relevance)).select("movieId").distinct()
    theme = theme.join(movies.select("movieId"), "movieId", "left_semi")
    viewers = season_viewers(in_season.join(theme, "movieId", "left_semi"), month, since_year).checkpoint()
    known = viewers.where(F.col("year") < last).select("movieId").distinct()
    viewers = viewers.join(known, "movieId", "left_semi").checkpoint()
    holdout = predict_viewers(viewers, last).withColumnRenamed("prediction", "holdout_prediction")
    following = predict_viewers(viewers, last + 1).withColumnRenamed("prediction", "next_prediction")
    actual = viewers.where(F.col("year") == last).select("movieId", F.col("viewers").alias("actual_viewers"))
    # As many rows as the theme has movies.
    rank = F.row_number().over(Window.orderBy(F.col("next_prediction").desc(), "movieId"))
    return (
        holdout.join(following, "movieId").join(actual, "movieId", "left")
        .select(rank.alias("rank"), "movieId", "next_prediction", F.lit(last).cast("int").alias("holdout_year"), F.coalesce("actual_viewers", F.lit(0)).alias("actual_viewers"), "holdout_prediction")
    )
