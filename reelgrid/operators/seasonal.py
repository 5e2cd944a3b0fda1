"""Seasonal recommendations: which well-rated titles best fit a month and a theme.

The summary aggregates ratings per movieId before joining the catalog: partial
aggregation runs map-side, so only one row per movie and task is shuffled, the
hot movies of the feed never pile into one task, and the join sees one row per
movie instead of every rating. Each catalog row of a movieId then receives that
movie's sum and count, and a second aggregation over (movieId, title, year)
adds them up. This is exactly the join-then-aggregate result, including repeated
catalog rows, which add a movie's ratings once per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MONTH = 12
DEFAULT_SINCE_YEAR = 2010
DEFAULT_MIN_COUNT = 100
DEFAULT_TAG = "christmas"
# Relevance labels that count as a strong tie to a theme (relevance of 0.6 or more).
DEFAULT_BUCKETS = ("Very High", "Excellent")

SUMMARY_COLUMNS = ("movieId", "title", "year", "average_rating", "rating_count")
PICK_COLUMNS = SUMMARY_COLUMNS + ("tag_names", "relevance_bucket")


def raw_season_prefilter(
    raw_ratings: DataFrame,
    since_year: int,
    month: int | None = None,
    column: str = "timestamp",
    until_year: int | None = None,
) -> DataFrame:
    """Keep raw rating rows that can fall in the season, by ranges of raw epoch seconds.

    Without a month: events from the start of `since_year` (UTC). With a month:
    that month of every year from `since_year` to `until_year` (default: next
    year), plus everything after `until_year`, so the filter never drops a row
    the season filter keeps. The ranges reach the Parquet scan as pushed
    filters; on feeds stored roughly in time order they skip the row groups of
    other months and years.
    """
    start = epoch_seconds_at(since_year, 1)
    if month is None:
        return raw_ratings.where(F.col(column) >= F.lit(start))
    last = until_year if until_year is not None else _dt.datetime.now(_dt.timezone.utc).year + 1
    ts = F.col(column)
    cond = ts >= F.lit(epoch_seconds_at(last + 1, 1))
    for year in range(since_year, last + 1):
        lo = epoch_seconds_at(year, month)
        hi = epoch_seconds_at(year + month // 12, month % 12 + 1)
        cond = cond | ((ts >= F.lit(lo)) & (ts < F.lit(hi)))
    return raw_ratings.where(cond)


def epoch_seconds_at(year: int, month: int) -> int:
    """Epoch seconds of the first instant of a calendar month in UTC."""
    return int(_dt.datetime(year, month, 1, tzinfo=_dt.timezone.utc).timestamp())


def in_season(df: DataFrame, month: int | None = DEFAULT_MONTH, since_year: int = DEFAULT_SINCE_YEAR) -> DataFrame:
    """Curated ratings of one calendar month (or any month when None), from a year on."""
    cond = F.col("year") >= F.lit(since_year)
    if month is not None:
        cond = (F.col("month") == F.lit(month)) & cond
    return df.where(cond)


def with_tag(tags: DataFrame, tag: str = DEFAULT_TAG, buckets: Sequence[str] = DEFAULT_BUCKETS) -> DataFrame:
    """Curated tag rows of one exact, case-sensitive tag text whose label is in `buckets`."""
    return tags.where((F.col("tag_names") == F.lit(tag)) & F.col("relevance_bucket").isin(*buckets))


def movie_rating_totals(ratings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per movieId (and extra keys): sum and count of non-NULL ratings, NULL movieIds left out."""
    keys = ["movieId", *extra_keys]
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count"))
    )


def rating_summary(
    ratings: DataFrame,
    movies: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Mean and count of non-NULL ratings per (movieId, title, year, *extra_keys) of the catalog.

    Every catalog row of a movieId adds that movie's ratings once to its own
    group; ratings of unknown or NULL movieIds drop out. NULL title or year is an
    ordinary group value.
    """
    totals = movie_rating_totals(ratings, extra_keys)
    catalog = movies.select("movieId", "title", "year")
    return (
        totals.join(catalog, "movieId", "inner")
        .groupBy("movieId", "title", "year", *extra_keys)
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))
        .select(
            "movieId",
            "title",
            "year",
            *extra_keys,
            F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("average_rating"),
            F.col("rating_count").cast("bigint").alias("rating_count"),
        )
    )


def min_support(df: DataFrame, min_count: int = DEFAULT_MIN_COUNT, column: str = "rating_count") -> DataFrame:
    """Keep groups with at least `min_count` ratings (inclusive)."""
    return df.where(F.col(column) >= F.lit(min_count))


def best_first(df: DataFrame, by: str = "average_rating", tie_breakers: Sequence[str] = ("movieId",)) -> DataFrame:
    """Sort by `by` descending, then by the tie-breakers ascending with NULLs first."""
    order: list[Column] = [F.col(by).desc()]
    order += [F.col(c).asc_nulls_first() for c in tie_breakers]
    return df.orderBy(*order)


def seasonal_summary(
    ratings: DataFrame,
    movies: DataFrame,
    month: int | None = DEFAULT_MONTH,
    since_year: int = DEFAULT_SINCE_YEAR,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Mean rating and rating count per catalog movie over in-season ratings, best first.

    `ratings` and `movies` are curated. Columns: movieId, title, year,
    average_rating, rating_count.
    """
    season = in_season(ratings, month, since_year)
    summary = min_support(rating_summary(season, movies), min_count)
    return best_first(summary.select(*SUMMARY_COLUMNS), tie_breakers=("movieId", "title", "year"))


def seasonal_picks(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    tag: str = DEFAULT_TAG,
    buckets: Sequence[str] = DEFAULT_BUCKETS,
    month: int | None = DEFAULT_MONTH,
    since_year: int = DEFAULT_SINCE_YEAR,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """The seasonal summary restricted to movies strongly tied to a theme tag.

    One row per pair of summary row and qualifying tag row, so a repeated score
    row repeats the pick. All matches are returned, best rated first.
    """
    season = in_season(ratings, month, since_year)
    summary = min_support(rating_summary(season, movies), min_count).select(*SUMMARY_COLUMNS)
    tagged = with_tag(tags, tag, buckets).select("movieId", "tag_names", "relevance_bucket")
    picks = summary.join(tagged, "movieId", "inner").select(*PICK_COLUMNS)
    return best_first(picks, tie_breakers=("movieId", "title", "year", "relevance_bucket"))


def yearly_seasonal_summary(
    ratings: DataFrame,
    movies: DataFrame,
    month: int = DEFAULT_MONTH,
    since_year: int = DEFAULT_SINCE_YEAR,
) -> DataFrame:
    """In-season mean and count per catalog movie and event year, with no minimum count.

    Groups whose ratings are all NULL appear with rating_count 0 and a NULL mean.
    """
    season = in_season(ratings, month, since_year).withColumnRenamed("year", "event_year")
    out = rating_summary(season, movies, extra_keys=("event_year",))
    return out.select("movieId", "title", "year", "event_year", "average_rating", "rating_count")


def theme_month_picks(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    buckets: Sequence[str] = DEFAULT_BUCKETS,
    since_year: int = DEFAULT_SINCE_YEAR,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Seasonal picks for every month and every tag at once.

    One aggregation by (movieId, month) replaces twelve seasonal queries, and
    one join with every strongly tied tag row replaces one query per tag.
    """
    season = in_season(ratings, None, since_year)
    summary = min_support(rating_summary(season, movies, extra_keys=("month",)), min_count)
    strong = tags.where(F.col("relevance_bucket").isin(*buckets)).select("movieId", "tag_names", "relevance_bucket")
    picks = summary.join(strong, "movieId", "inner")
    return picks.select("month", *PICK_COLUMNS).orderBy(
        F.col("month"),
        F.col("tag_names"),
        F.col("average_rating").desc(),
        F.col("movieId"),
        F.col("title").asc_nulls_first(),
    )


def theme_catalog(
    movies: DataFrame,
    tags: DataFrame,
    tag: str = DEFAULT_TAG,
    buckets: Sequence[str] = DEFAULT_BUCKETS,
) -> DataFrame:
    """Catalog movies strongly tied to a tag, regardless of ratings, one row per pair."""
    tagged = with_tag(tags, tag, buckets).select("movieId", "relevance", "relevance_bucket")
    catalog = movies.select("movieId", "title", "year")
    return catalog.join(tagged, "movieId", "inner").select("movieId", "title", "year", "relevance", "relevance_bucket")
