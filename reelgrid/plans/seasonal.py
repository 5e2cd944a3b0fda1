"""Seasonal recommendation jobs over the raw sources.

Each job prunes raw ratings to events from the season's first year with a
filter on the raw epoch-seconds column, which reaches the Parquet scan, before
curating and aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators.curate import curate_movies, curate_ratings, curate_tags
from reelgrid.operators.seasonal import (
    DEFAULT_SINCE_YEAR,
    raw_season_prefilter,
    seasonal_picks,
    seasonal_summary,
    theme_catalog,
    theme_month_picks,
    yearly_seasonal_summary,
)
from reelgrid.plans.curation import CURATED_MOVIES_SQL, CURATED_RATINGS_SQL, CURATED_TAGS_SQL
from reelgrid.sources.tables import read_sources


def _season_ratings(spark: SparkSession, source_dir: str, month: int | None = None, since_year: int = DEFAULT_SINCE_YEAR):
    sources = read_sources(spark, source_dir)
    ratings = curate_ratings(raw_season_prefilter(sources.ratings, since_year, month))
    return sources, ratings


def seasonal_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """December mean rating and count per catalog movie since 2010, at least 100 ratings."""
    sources, ratings = _season_ratings(spark, source_dir, 12)
    return seasonal_summary(ratings, curate_movies(sources.movies))


def seasonal_picks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: December favourites since 2010 strongly tied to the 'christmas' tag."""
    sources, ratings = _season_ratings(spark, source_dir, 12)
    tags = curate_tags(sources.genome_scores, sources.genome_tags)
    return seasonal_picks(ratings, curate_movies(sources.movies), tags)


def halloween_picks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """October favourites since 2010 strongly tied to the 'halloween' tag."""
    sources, ratings = _season_ratings(spark, source_dir, 10)
    tags = curate_tags(sources.genome_scores, sources.genome_tags)
    return seasonal_picks(ratings, curate_movies(sources.movies), tags, tag="halloween", month=10)


def yearly_seasonal_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """December trend: mean and count per catalog movie and event year since 2010."""
    sources, ratings = _season_ratings(spark, source_dir, 12)
    return yearly_seasonal_summary(ratings, curate_movies(sources.movies))


def theme_month_picks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal picks for every month and every tag in one pass over the ratings."""
    sources, ratings = _season_ratings(spark, source_dir)
    tags = curate_tags(sources.genome_scores, sources.genome_tags)
    return theme_month_picks(ratings, curate_movies(sources.movies), tags)


def theme_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog movie strongly tied to the 'christmas' tag, regardless of ratings."""
    sources = read_sources(spark, source_dir)
    tags = curate_tags(sources.genome_scores, sources.genome_tags)
    return theme_catalog(curate_movies(sources.movies), tags)


def _summary_sql(month: int) -> str:
    return f"""
WITH cm AS ({CURATED_MOVIES_SQL}), cr AS ({CURATED_RATINGS_SQL})
SELECT cm.movieId, cm.title, cm.year, avg(cr.rating) AS average_rating, count(cr.rating) AS rating_count
FROM cr JOIN cm ON cr.movieId = cm.movieId
WHERE cr.month = {month} AND cr.year >= 2010
GROUP BY cm.movieId, cm.title, cm.year
HAVING count(cr.rating) >= 100
"""


# DuckDB SQL of the December summary (month 12, since 2010, at least 100 ratings).
SEASONAL_SUMMARY_SQL = _summary_sql(12)


def _picks_sql(month: int, tag: str) -> str:
    summary = _summary_sql(month)
    return f"""
WITH s AS ({summary}), ct AS ({CURATED_TAGS_SQL})
SELECT s.movieId, s.title, s.year, s.average_rating, s.rating_count, ct.tag_names, ct.relevance_bucket
FROM s JOIN ct ON s.movieId = ct.movieId
WHERE ct.tag_names = '{tag}' AND ct.relevance_bucket IN ('Very High', 'Excellent')
"""


# DuckDB SQL of the flagship: December favourites tied to 'christmas'.
SEASONAL_PICKS_SQL = _picks_sql(12, "christmas")
# DuckDB SQL of the October favourites tied to 'halloween'.
HALLOWEEN_PICKS_SQL = _picks_sql(10, "halloween")

# DuckDB SQL of the December trend per movie and event year.
YEARLY_SEASONAL_SUMMARY_SQL = f"""
WITH cm AS ({CURATED_MOVIES_SQL}), cr AS ({CURATED_RATINGS_SQL})
SELECT cm.movieId, cm.title, cm.year, cr.year AS event_year,
       avg(cr.rating) AS average_rating, count(cr.rating) AS rating_count
FROM cr JOIN cm ON cr.movieId = cm.movieId
WHERE cr.month = 12 AND cr.year >= 2010
GROUP BY cm.movieId, cm.title, cm.year, cr.year
"""

# DuckDB SQL of the picks of every month and every tag.
THEME_MONTH_PICKS_SQL = f"""
WITH cm AS ({CURATED_MOVIES_SQL}), cr AS ({CURATED_RATINGS_SQL}), ct AS ({CURATED_TAGS_SQL}),
s AS (
  SELECT cr.month, cm.movieId, cm.title, cm.year, avg(cr.rating) AS average_rating, count(cr.rating) AS rating_count
  FROM cr JOIN cm ON cr.movieId = cm.movieId
  WHERE cr.year >= 2010 AND cr.month IS NOT NULL
  GROUP BY cr.month, cm.movieId, cm.title, cm.year
  HAVING count(cr.rating) >= 100)
SELECT s.month, s.movieId, s.title, s.year, s.average_rating, s.rating_count, ct.tag_names, ct.relevance_bucket
FROM s JOIN ct ON s.movieId = ct.movieId
WHERE ct.relevance_bucket IN ('Very High', 'Excellent')
"""

# DuckDB SQL of the catalog movies strongly tied to 'christmas'.
THEME_CATALOG_SQL = f"""
WITH cm AS ({CURATED_MOVIES_SQL}), ct AS ({CURATED_TAGS_SQL})
SELECT cm.movieId, cm.title, cm.year, ct.relevance, ct.relevance_bucket
FROM cm JOIN ct ON cm.movieId = ct.movieId
WHERE ct.tag_names = 'christmas' AND ct.relevance_bucket IN ('Very High', 'Excellent')
"""
