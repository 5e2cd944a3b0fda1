"""Analytics jobs over the raw sources: rating profiles, tag views, catalog
integrity and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators import adjusted, approx, coviewing, films, history, integrity, profiles, program, tag_tastes, tags
from reelgrid.operators.curate import curate_movies, curate_ratings, curate_tags, titles_without_year
from reelgrid.operators.seasonal import raw_season_prefilter
from reelgrid.plans.curation import CURATED_MOVIES_SQL, CURATED_RATINGS_SQL, CURATED_TAGS_SQL
from reelgrid.sources.catalog import shared_dir
from reelgrid.sources.tables import read_sources


def user_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user rating profile."""
    return profiles.user_activity(curate_ratings(read_sources(spark, source_dir).ratings))


def movie_rating_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time rating profile per movie with at least 100 ratings."""
    return profiles.movie_rating_summary(curate_ratings(read_sources(spark, source_dir).ratings))


def movie_rating_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of rating values per movie."""
    return profiles.movie_rating_histogram(read_sources(spark, source_dir).ratings)


def monthly_rating_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating activity per calendar month of event time."""
    return profiles.monthly_rating_activity(curate_ratings(read_sources(spark, source_dir).ratings))


def release_year_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated movies, ratings and mean rating per release year."""
    s = read_sources(spark, source_dir)
    return profiles.release_year_summary(curate_ratings(s.ratings), curate_movies(s.movies))


def genre_rating_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated movies, ratings and mean rating per single genre."""
    s = read_sources(spark, source_dir)
    return profiles.genre_rating_summary(s.ratings, s.movies)


def top_movies_by_genre_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-rated movies of each genre among movies with at least 100 ratings."""
    s = read_sources(spark, source_dir)
    return profiles.top_movies_by_genre(s.ratings, s.movies)


def most_rated_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty most-rated movies with their share of all ratings."""
    return profiles.most_rated_movies(read_sources(spark, source_dir).ratings)


def movie_tag_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most relevant tags of each scored movie."""
    s = read_sources(spark, source_dir)
    return tags.movie_tag_profile(curate_tags(s.genome_scores, s.genome_tags))


def tag_top_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten catalog movies each tag describes best, with titles."""
    s = read_sources(spark, source_dir)
    return tags.tag_top_movies(curate_tags(s.genome_scores, s.genome_tags), curate_movies(s.movies))


def tag_relevance_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each tag marks its movies, decade by decade of release."""
    s = read_sources(spark, source_dir)
    return tags.tag_relevance_drift(curate_tags(s.genome_scores, s.genome_tags), curate_movies(s.movies))


def user_tag_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten tags that mark the movies each active user rates highest."""
    shared_dir(spark)
    s = read_sources(spark, source_dir)
    return tag_tastes.user_tag_profile(s.ratings, curate_tags(s.genome_scores, s.genome_tags))


def also_liked_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each frequently rated movie, the ten movies most liked by the same viewers."""
    shared_dir(spark)
    return coviewing.also_liked_movies(read_sources(spark, source_dir).ratings)


def merged_movie_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of each film over all ids that the catalog lists it under."""
    s = read_sources(spark, source_dir)
    return films.merged_movie_ratings(s.ratings, curate_movies(s.movies))


def tag_bucket_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per relevance label of every tag, one wide row per tag."""
    s = read_sources(spark, source_dir)
    return tags.tag_bucket_distribution(curate_tags(s.genome_scores, s.genome_tags))


def december_share_by_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of December ratings per 'christmas' relevance label."""
    s = read_sources(spark, source_dir)
    return tags.december_share_by_bucket(curate_tags(s.genome_scores, s.genome_tags), curate_ratings(s.ratings))


def tag_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags whose texts differ only in case, spacing or Unicode form."""
    return tags.tag_near_duplicates(read_sources(spark, source_dir).genome_tags)


def orphan_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalog, per movie."""
    s = read_sources(spark, source_dir)
    return integrity.orphan_ratings(s.ratings, s.movies)


def orphan_genome_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score rows naming an unknown tag or an unknown movie."""
    s = read_sources(spark, source_dir)
    return integrity.orphan_genome_scores(s.genome_scores, s.genome_tags, s.movies)


def titles_without_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows whose release year cannot be read from the title."""
    return titles_without_year(read_sources(spark, source_dir).movies)


def duplicate_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct movie ids sharing one curated title and release year."""
    return integrity.duplicate_titles(curate_movies(read_sources(spark, source_dir).movies))


def conflicting_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating events sharing user, movie and second that disagree on the value."""
    return integrity.conflicting_ratings(read_sources(spark, source_dir).ratings)


def movie_version_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie ids listed with more than one distinct title or genre string."""
    return integrity.movie_version_conflicts(read_sources(spark, source_dir).movies)


def genome_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag coverage of each scored movie."""
    s = read_sources(spark, source_dir)
    return integrity.genome_coverage(s.genome_scores, s.genome_tags)


def approx_distinct_raters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return approx.approx_distinct_raters(read_sources(spark, source_dir).ratings)


def approx_rating_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate rating percentiles per movie with at least 100 ratings."""
    return approx.approx_rating_quantiles(read_sources(spark, source_dir).ratings)


def approx_monthly_distinct_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct raters per calendar month."""
    return approx.approx_monthly_distinct_users(curate_ratings(read_sources(spark, source_dir).ratings))


def approx_most_rated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies holding at least 1% of all ratings."""
    return approx.approx_most_rated(read_sources(spark, source_dir).ratings)


def ratings_with_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rating with what was known of its user and movie just before it."""
    return history.ratings_with_history(read_sources(spark, source_dir).ratings)


def rater_adjusted_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each movie's rating net of how generous or harsh its raters are."""
    shared_dir(spark)
    return adjusted.rater_adjusted_ratings(read_sources(spark, source_dir).ratings)


def december_program_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten christmas movies that together reach the most December viewers."""
    shared_dir(spark)
    s = read_sources(spark, source_dir)
    ratings = curate_ratings(raw_season_prefilter(s.ratings, 2010, 12))
    return program.season_program(ratings, curate_movies(s.movies), curate_tags(s.genome_scores, s.genome_tags))


# DuckDB SQL of the per-user rating profile.
USER_ACTIVITY_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL})
SELECT userId, count(*) AS row_count, count(rating) AS rating_count, avg(rating) AS average_rating,
       count(DISTINCT movieId) AS movie_count, min("timestamp") AS first_rated, max("timestamp") AS last_rated,
       CAST(count(*) FILTER (WHERE month = 12) AS BIGINT) AS december_count
FROM cr WHERE userId IS NOT NULL GROUP BY userId
"""

# DuckDB SQL of the all-time profile of movies with at least 100 ratings.
MOVIE_RATING_SUMMARY_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL})
SELECT movieId, count(rating) AS rating_count, avg(rating) AS average_rating, count(DISTINCT userId) AS user_count,
       min("timestamp") AS first_rated, max("timestamp") AS last_rated
FROM cr WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(rating) >= 100
"""

# DuckDB SQL of the rating-value histogram per movie.
MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movieId, rating, count(*) AS row_count FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId, rating
"""

# DuckDB SQL of the rating activity per calendar month.
MONTHLY_RATING_ACTIVITY_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL})
SELECT year, month, count(*) AS row_count, count(rating) AS rating_count, avg(rating) AS average_rating,
       count(DISTINCT userId) AS user_count, count(DISTINCT movieId) AS movie_count
FROM cr WHERE "timestamp" IS NOT NULL GROUP BY year, month
"""

# DuckDB SQL of the rating summary per release year.
RELEASE_YEAR_SUMMARY_SQL = f"""
WITH cm AS ({CURATED_MOVIES_SQL}), cr AS ({CURATED_RATINGS_SQL})
SELECT cm.year, count(DISTINCT cm.movieId) AS movie_count, count(cr.rating) AS rating_count, avg(cr.rating) AS average_rating
FROM cr JOIN cm ON cr.movieId = cm.movieId GROUP BY cm.year
"""

_MOVIE_GENRES_SQL = """
SELECT DISTINCT movieId, genre FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> '' AND genre <> '(no genres listed)'
"""

# DuckDB SQL of the rating summary per single genre.
GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS ({_MOVIE_GENRES_SQL})
SELECT g.genre, count(DISTINCT g.movieId) AS movie_count, count(r.rating) AS rating_count, avg(r.rating) AS average_rating
FROM ratings r JOIN g ON r.movieId = g.movieId WHERE r.rating IS NOT NULL GROUP BY g.genre
"""

# DuckDB SQL of the ten best-rated movies of each genre.
TOP_MOVIES_BY_GENRE_SQL = f"""
WITH g AS ({_MOVIE_GENRES_SQL}),
m AS (SELECT movieId, avg(rating) AS average_rating, count(rating) AS rating_count FROM ratings
      WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(rating) >= 100),
r AS (SELECT g.genre, m.movieId, m.average_rating, m.rating_count,
             row_number() OVER (PARTITION BY g.genre ORDER BY m.average_rating DESC, m.movieId) AS rank
      FROM m JOIN g ON m.movieId = g.movieId)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, average_rating, rating_count FROM r WHERE rank <= 10
"""

# DuckDB SQL of the twenty most-rated movies.
MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movieId, count(rating) AS rating_count FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId),
r AS (SELECT *, row_number() OVER (ORDER BY rating_count DESC, movieId) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, movieId, rating_count,
       rating_count / (SELECT count(rating) FROM ratings) AS share
FROM r WHERE rank <= 20
"""

# DuckDB SQL of the ten most relevant tags of each scored movie.
MOVIE_TAG_PROFILE_SQL = f"""
WITH ct AS (SELECT DISTINCT * FROM ({CURATED_TAGS_SQL}) WHERE relevance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY relevance DESC, tagId) AS rank FROM ct)
SELECT movieId, CAST(rank AS INTEGER) AS rank, tagId, tag_names, relevance FROM r WHERE rank <= 10
"""

# DuckDB SQL of the ten catalog movies each tag describes best.
TAG_TOP_MOVIES_SQL = f"""
WITH cm AS (SELECT movieId, min(title) AS title FROM ({CURATED_MOVIES_SQL}) GROUP BY movieId),
ct AS (SELECT DISTINCT * FROM ({CURATED_TAGS_SQL}) WHERE relevance IS NOT NULL AND movieId IN (SELECT movieId FROM movies)),
r AS (SELECT *, row_number() OVER (PARTITION BY tagId ORDER BY relevance DESC, movieId) AS rank FROM ct)
SELECT r.tagId, r.tag_names, CAST(r.rank AS INTEGER) AS rank, r.movieId, cm.title, r.relevance
FROM r JOIN cm ON r.movieId = cm.movieId WHERE r.rank <= 10
"""

# DuckDB SQL of the relevance-label counts of every tag.
TAG_BUCKET_DISTRIBUTION_SQL = f"""
WITH ct AS ({CURATED_TAGS_SQL})
SELECT tagId, tag_names,
  CAST(count(*) FILTER (WHERE relevance_bucket = 'Low') AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE relevance_bucket = 'Moderate') AS BIGINT) AS moderate,
  CAST(count(*) FILTER (WHERE relevance_bucket = 'High') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE relevance_bucket = 'Very High') AS BIGINT) AS very_high,
  CAST(count(*) FILTER (WHERE relevance_bucket = 'Excellent') AS BIGINT) AS excellent,
  CAST(count(*) FILTER (WHERE relevance_bucket = 'Unknown') AS BIGINT) AS unknown
FROM ct GROUP BY tagId, tag_names
"""

# DuckDB SQL of the December share per 'christmas' relevance label.
DECEMBER_SHARE_BY_BUCKET_SQL = f"""
WITH ct AS ({CURATED_TAGS_SQL}), cr AS ({CURATED_RATINGS_SQL})
SELECT ct.relevance_bucket, count(DISTINCT ct.movieId) AS movie_count, count(*) AS rating_count,
       count(*) FILTER (WHERE cr.month = 12) / count(*) AS december_share
FROM ct JOIN cr ON ct.movieId = cr.movieId
WHERE ct.tag_names = 'christmas' AND cr."timestamp" IS NOT NULL
GROUP BY ct.relevance_bucket
"""

# DuckDB SQL of the orphan ratings per movie.
ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS rating_count, count(DISTINCT userId) AS user_count FROM ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId
"""

# DuckDB SQL of the orphan score rows.
ORPHAN_GENOME_SCORES_SQL = """
SELECT 'unknown_tag' AS reason, count(*) AS row_count, count(DISTINCT tagId) AS distinct_keys
FROM genome_scores WHERE tagId NOT IN (SELECT tagId FROM genome_tags)
UNION ALL
SELECT 'unknown_movie', count(*), count(DISTINCT movieId)
FROM genome_scores WHERE movieId NOT IN (SELECT movieId FROM movies)
"""

# DuckDB SQL of the catalog rows without a readable release year.
TITLES_WITHOUT_YEAR_SQL = f"""
WITH cm AS (SELECT movieId, regexp_replace(title, '\\([a-zA-Z]+\\)', '', 'g') AS stripped, title AS raw_title, genres FROM movies)
SELECT movieId, raw_title, regexp_replace(stripped, '\\(.*\\)', '', 'g') AS title, genres FROM cm
WHERE TRY_CAST(NULLIF(regexp_extract(stripped, '\\((\\d{{4}})\\)\\n?$', 1), '') AS INTEGER) IS NULL
"""

# DuckDB SQL of the double catalog entries.
DUPLICATE_TITLES_SQL = f"""
WITH d AS (SELECT DISTINCT title, year, movieId FROM ({CURATED_MOVIES_SQL}) WHERE title IS NOT NULL AND year IS NOT NULL)
SELECT title, year, count(*) AS movie_count, list_sort(list(movieId)) AS movie_ids
FROM d GROUP BY title, year HAVING count(*) >= 2
"""

# DuckDB SQL of the conflicting rating events.
CONFLICTING_RATINGS_SQL = """
SELECT userId, movieId, "timestamp", list_sort(list(DISTINCT rating) FILTER (WHERE rating IS NOT NULL)) AS ratings,
       count(*) AS row_count
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY userId, movieId, "timestamp" HAVING count(DISTINCT rating) >= 2
"""

# DuckDB SQL of the movie ids with conflicting catalog versions.
MOVIE_VERSION_CONFLICTS_SQL = """
SELECT movieId, count(DISTINCT (title, genres)) AS version_count, count(*) AS row_count
FROM movies GROUP BY movieId HAVING count(DISTINCT (title, genres)) > 1
"""

# DuckDB SQL of the tag coverage of each scored movie.
GENOME_COVERAGE_SQL = """
WITH p AS (SELECT s.movieId, s.tagId, count(*) AS n, count(*) FILTER (WHERE s.relevance IS NULL) AS nulls,
                  bool_or(t.tagId IS NOT NULL) AS known
           FROM genome_scores s LEFT JOIN (SELECT DISTINCT tagId FROM genome_tags) t ON s.tagId = t.tagId
           GROUP BY s.movieId, s.tagId)
SELECT movieId, CAST(count(*) FILTER (WHERE known) AS BIGINT) AS tag_count,
       CAST((SELECT count(*) FROM genome_tags) - count(*) FILTER (WHERE known) AS BIGINT) AS missing_tags,
       CAST(coalesce(sum(n) FILTER (WHERE NOT known), 0) AS BIGINT) AS unknown_tag_rows,
       CAST(sum(nulls) AS BIGINT) AS null_scores, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM p GROUP BY movieId
"""


def seasonal_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies whose ratings gather in December, by lift over the overall December share."""
    return profiles.seasonal_lift(curate_ratings(read_sources(spark, source_dir).ratings))


def user_seasonal_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raters whose ratings gather in December, by lift over the overall December share (20 or more dated ratings)."""
    return profiles.seasonal_lift(curate_ratings(read_sources(spark, source_dir).ratings), min_count=20, by="userId")


# DuckDB SQL of the December lift per movie with at least 100 dated ratings.
SEASONAL_LIFT_SQL = f"""
WITH cr AS (SELECT * FROM ({CURATED_RATINGS_SQL}) WHERE "timestamp" IS NOT NULL AND rating IS NOT NULL),
m AS (SELECT movieId, count(*) AS rating_count, count(*) FILTER (WHERE month = 12) AS month_count
      FROM cr WHERE movieId IS NOT NULL GROUP BY movieId),
o AS (SELECT sum(month_count) / sum(rating_count) AS share FROM m)
SELECT movieId, rating_count, CAST(month_count AS BIGINT) AS month_count, month_count / rating_count AS month_share,
       (month_count / rating_count) / (SELECT share FROM o) AS lift
FROM m WHERE rating_count >= 100
"""

# DuckDB SQL of the December lift per user with at least 20 dated ratings.
USER_SEASONAL_AFFINITY_SQL = f"""
WITH cr AS (SELECT * FROM ({CURATED_RATINGS_SQL}) WHERE "timestamp" IS NOT NULL AND rating IS NOT NULL),
u AS (SELECT userId, count(*) AS rating_count, count(*) FILTER (WHERE month = 12) AS month_count
      FROM cr WHERE userId IS NOT NULL GROUP BY userId),
o AS (SELECT sum(month_count) / sum(rating_count) AS share FROM u)
SELECT userId, rating_count, CAST(month_count AS BIGINT) AS month_count, month_count / rating_count AS month_share,
       (month_count / rating_count) / (SELECT share FROM o) AS lift
FROM u WHERE rating_count >= 20
"""

# DuckDB SQL of each tag's mean relevance by release decade, and its change since the decade before.
TAG_RELEVANCE_DRIFT_SQL = f"""
WITH strong AS (SELECT DISTINCT movieId, tagId, tag_names, relevance FROM ({CURATED_TAGS_SQL}) WHERE relevance_bucket IN ('Very High', 'Excellent')),
decades AS (SELECT DISTINCT movieId, CAST(floor(year / 10) * 10 AS INT) AS decade FROM ({CURATED_MOVIES_SQL}) WHERE year IS NOT NULL),
means AS (SELECT tagId, tag_names, decade, count(*) AS movie_count, avg(relevance) AS average_relevance
          FROM strong JOIN decades USING (movieId) GROUP BY ALL)
SELECT *, average_relevance / lag(average_relevance) OVER (PARTITION BY tagId ORDER BY decade) AS change_ratio FROM means
"""

# DuckDB SQL of the ten movies most liked by the same viewers, for each frequently rated movie.
ALSO_LIKED_MOVIES_SQL = """
WITH frequent AS (SELECT movieId FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId HAVING count(*) >= 100),
liked AS (SELECT DISTINCT userId, movieId FROM ratings JOIN frequent USING (movieId) WHERE userId IS NOT NULL AND rating >= 4.0),
fans AS (SELECT movieId, count(*) AS n FROM liked GROUP BY movieId),
pairs AS (SELECT a.movieId, b.movieId AS other_movieId, count(*) AS common_users
          FROM liked a JOIN liked b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
scored AS (SELECT pairs.*, common_users / (x.n + y.n - common_users) AS similarity
           FROM pairs JOIN fans x ON x.movieId = pairs.movieId JOIN fans y ON y.movieId = other_movieId)
SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, other_movieId) AS INT) AS rank,
       other_movieId, common_users, similarity
FROM scored QUALIFY rank <= 10
"""

# DuckDB SQL of every usable rating with the earlier ratings of its user and movie.
RATINGS_WITH_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT userId, movieId, rating, "timestamp" AS t FROM ratings
           WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT userId, movieId, make_timestamp(t * 1000000) AS "timestamp", rating,
  count(*) OVER by_user AS user_count, avg(rating) OVER by_user AS user_average,
  count(*) OVER by_movie AS movie_count, avg(rating) OVER by_movie AS movie_average
FROM u
WINDOW by_user AS (PARTITION BY userId ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  by_movie AS (PARTITION BY movieId ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
