"""Single-step jobs: each applies one operator to whole source tables.

They make every building block of the curation and seasonal jobs runnable on
its own — a scan by table name, a publish, a projection, a join, a filter, an
aggregate or a column function — so each can be checked and timed in
isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.functions.binning import bucket_index, bucket_label
from reelgrid.functions.events import event_time, with_calendar
from reelgrid.functions.titles import release_year, strip_parenthetical, strip_qualifiers, year_text
from reelgrid.operators.curate import curate_movies, curate_ratings, curate_tags, enrich_tags
from reelgrid.operators.quality import null_filter, union_all
from reelgrid.operators.seasonal import (
    PICK_COLUMNS,
    SUMMARY_COLUMNS,
    best_first,
    in_season,
    min_support,
    raw_season_prefilter,
    rating_summary,
    with_tag,
)
from reelgrid.plans.curation import CURATED_MOVIES_SQL, CURATED_RATINGS_SQL, CURATED_TAGS_SQL
from reelgrid.plans.seasonal import SEASONAL_PICKS_SQL, SEASONAL_SUMMARY_SQL
from reelgrid.sources.catalog import current_owner, publish_product, read_product, register_sources, workspace_database
from reelgrid.sources.tables import read_sources

FIRST_ROWS = 20


def table_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating source registered as a catalog table and scanned by name."""
    tables = register_sources(spark, source_dir, workspace_database(spark, scope=source_dir), ["ratings"])
    return spark.read.table(tables["ratings"])


def publish_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the curated catalog as the session owner's movies table, replacing any earlier one."""
    owner, database = current_owner(spark), workspace_database(spark, scope=source_dir)
    publish_product(curate_movies(read_sources(spark, source_dir).movies), "movies", owner, database)
    return read_product(spark, "movies", owner, database)


def derive_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings with event time replaced in place and month and year added."""
    return curate_ratings(read_sources(spark, source_dir).ratings)


def rename_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag dictionary with `tag` renamed to `tag_names`."""
    return read_sources(spark, source_dir).genome_tags.withColumnRenamed("tag", "tag_names")


def season_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated ratings of December from 2010 on."""
    ratings = read_sources(spark, source_dir).ratings
    return in_season(curate_ratings(raw_season_prefilter(ratings, 2010, 12)))


def drop_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-season curated ratings without their month and year."""
    return season_filter_job(spark, source_dir).drop("year", "month")


def select_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated tag rows reduced to movieId, tag_names and relevance_bucket."""
    s = read_sources(spark, source_dir)
    return curate_tags(s.genome_scores, s.genome_tags).select("movieId", "tag_names", "relevance_bucket")


def tag_relevance_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated tag rows of the exact tag 'christmas' labelled Very High or Excellent."""
    s = read_sources(spark, source_dir)
    return with_tag(curate_tags(s.genome_scores, s.genome_tags))


def null_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rating rows whose rating is NULL."""
    return null_filter(curate_ratings(read_sources(spark, source_dir).ratings), "rating")


def join_tag_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relevance scores with their tag names (inner join on tagId)."""
    s = read_sources(spark, source_dir)
    return enrich_tags(s.genome_scores, s.genome_tags)


def join_ratings_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every in-season rating joined to every curated catalog row of its movie."""
    s = read_sources(spark, source_dir)
    season = in_season(curate_ratings(raw_season_prefilter(s.ratings, 2010, 12))).drop("year", "month")
    return season.join(curate_movies(s.movies), "movieId", "inner")


def join_summary_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seasonal summary joined to strongly tied 'christmas' tag rows (unsorted)."""
    s = read_sources(spark, source_dir)
    season = in_season(curate_ratings(raw_season_prefilter(s.ratings, 2010, 12)))
    summary = min_support(rating_summary(season, curate_movies(s.movies))).select(*SUMMARY_COLUMNS)
    tagged = with_tag(curate_tags(s.genome_scores, s.genome_tags)).select("movieId", "tag_names", "relevance_bucket")
    return summary.join(tagged, "movieId", "inner").select(*PICK_COLUMNS)


def rating_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and count of in-season ratings per catalog (movieId, title, year), no minimum."""
    s = read_sources(spark, source_dir)
    season = in_season(curate_ratings(raw_season_prefilter(s.ratings, 2010, 12)))
    return rating_summary(season, curate_movies(s.movies)).select(*SUMMARY_COLUMNS)


def min_support_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The in-season summary restricted to groups with at least 100 ratings (unsorted)."""
    return min_support(rating_summary_job(spark, source_dir))


def sort_by_rating_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The minimum-support summary, best rated first, ties by movieId."""
    return best_first(min_support_job(spark, source_dir), tie_breakers=("movieId", "title", "year"))


def row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four raw tables, one row per table."""
    s = read_sources(spark, source_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (("movies", s.movies), ("ratings", s.ratings), ("genome_scores", s.genome_scores), ("genome_tags", s.genome_tags))
    ]
    return union_all(parts)


def first_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 curated tag rows in the order movieId, tagId, relevance."""
    s = read_sources(spark, source_dir)
    tags = curate_tags(s.genome_scores, s.genome_tags)
    return tags.orderBy("movieId", "tagId", F.col("relevance").asc_nulls_first()).limit(FIRST_ROWS)


def title_strip_qualifiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog titles without parenthesised runs of letters such as '(TV)'."""
    m = read_sources(spark, source_dir).movies
    return m.select("movieId", "title", strip_qualifiers("title").alias("stripped"))


def title_year_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four trailing year digits of each qualifier-free title, or ''."""
    m = read_sources(spark, source_dir).movies
    return m.select("movieId", "title", year_text(strip_qualifiers("title")).alias("year_text"))


def title_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The release year of each title as INT, NULL when it cannot be read."""
    m = read_sources(spark, source_dir).movies
    return m.select("movieId", "title", release_year(year_text(strip_qualifiers("title"))).alias("year"))


def title_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each qualifier-free title without its first-to-last parenthesised span."""
    m = read_sources(spark, source_dir).movies
    return m.select("movieId", "title", strip_parenthetical(strip_qualifiers("title")).alias("clean_title"))


def to_event_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating event times as TIMESTAMP."""
    r = read_sources(spark, source_dir).ratings
    return r.select("userId", "movieId", event_time("timestamp", r.schema["timestamp"].dataType).alias("timestamp"))


def calendar_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC month and year of every rating's event time."""
    r = read_sources(spark, source_dir).ratings
    ts = r.select("userId", "movieId", event_time("timestamp", r.schema["timestamp"].dataType).alias("timestamp"))
    return with_calendar(ts, "timestamp")


def relevance_bucket_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin index 0 to 4 of every relevance score (NULL stays NULL)."""
    g = read_sources(spark, source_dir).genome_scores
    return g.select("movieId", "tagId", "relevance", bucket_index("relevance").alias("bucket_index"))


def relevance_bucket_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relevance label of every score, 'Unknown' for NULL."""
    g = read_sources(spark, source_dir).genome_scores
    return g.select("movieId", "tagId", "relevance", bucket_label(bucket_index("relevance")).alias("relevance_bucket"))


_STRIPPED = r"regexp_replace(title, '\([a-zA-Z]+\)', '', 'g')"
_SEASON_SQL = f"""SELECT * FROM ({CURATED_RATINGS_SQL}) WHERE month = 12 AND year >= 2010"""
_BUCKET_INDEX = """CASE WHEN relevance IS NULL THEN NULL WHEN relevance < 0.2 THEN 0 WHEN relevance < 0.4 THEN 1
                   WHEN relevance < 0.6 THEN 2 WHEN relevance < 0.8 THEN 3 ELSE 4 END"""

# DuckDB SQL of each single-step job, named for what it computes.
TABLE_SCAN_SQL = "SELECT * FROM ratings"
PUBLISH_OVERWRITE_SQL = CURATED_MOVIES_SQL
DERIVE_COLUMNS_SQL = CURATED_RATINGS_SQL
RENAME_COLUMN_SQL = "SELECT tagId, tag AS tag_names FROM genome_tags"
SEASON_FILTER_SQL = _SEASON_SQL
DROP_COLUMNS_SQL = f"""SELECT userId, movieId, "timestamp", rating FROM ({_SEASON_SQL})"""
SELECT_COLUMNS_SQL = f"SELECT movieId, tag_names, relevance_bucket FROM ({CURATED_TAGS_SQL})"
TAG_RELEVANCE_FILTER_SQL = f"""SELECT * FROM ({CURATED_TAGS_SQL})
WHERE tag_names = 'christmas' AND relevance_bucket IN ('Very High', 'Excellent')"""
NULL_FILTER_SQL = f"SELECT * FROM ({CURATED_RATINGS_SQL}) WHERE rating IS NULL"
JOIN_TAG_NAMES_SQL = "SELECT s.tagId, s.movieId, s.relevance, t.tag AS tag_names FROM genome_scores s JOIN genome_tags t ON s.tagId = t.tagId"
JOIN_RATINGS_MOVIES_SQL = f"""
SELECT r.movieId, r.userId, r."timestamp", r.rating, m.title, m.genres, m.year
FROM ({_SEASON_SQL}) r JOIN ({CURATED_MOVIES_SQL}) m ON r.movieId = m.movieId
"""
JOIN_SUMMARY_TAGS_SQL = SEASONAL_PICKS_SQL
RATING_SUMMARY_SQL = f"""
SELECT m.movieId, m.title, m.year, avg(r.rating) AS average_rating, count(r.rating) AS rating_count
FROM ({_SEASON_SQL}) r JOIN ({CURATED_MOVIES_SQL}) m ON r.movieId = m.movieId
GROUP BY m.movieId, m.title, m.year
"""
MIN_SUPPORT_SQL = SEASONAL_SUMMARY_SQL
SORT_BY_RATING_SQL = SEASONAL_SUMMARY_SQL
ROW_COUNT_SQL = """
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'genome_scores', count(*) FROM genome_scores
UNION ALL SELECT 'genome_tags', count(*) FROM genome_tags
"""
FIRST_ROWS_SQL = f"SELECT * FROM ({CURATED_TAGS_SQL}) ORDER BY movieId, tagId, relevance NULLS FIRST LIMIT 20"
TITLE_STRIP_QUALIFIERS_SQL = f"SELECT movieId, title, {_STRIPPED} AS stripped FROM movies"
TITLE_YEAR_TEXT_SQL = f"""SELECT movieId, title, regexp_extract({_STRIPPED}, '\\((\\d{{4}})\\)\\n?$', 1) AS year_text FROM movies"""
TITLE_YEAR_SQL = f"""SELECT movieId, title,
  TRY_CAST(NULLIF(regexp_extract({_STRIPPED}, '\\((\\d{{4}})\\)\\n?$', 1), '') AS INTEGER) AS year FROM movies"""
TITLE_CLEAN_SQL = f"""SELECT movieId, title, regexp_replace({_STRIPPED}, '\\(.*\\)', '', 'g') AS clean_title FROM movies"""
TO_EVENT_TIME_SQL = """SELECT userId, movieId, make_timestamp("timestamp" * 1000000) AS "timestamp" FROM ratings"""
CALENDAR_PARTS_SQL = """
SELECT userId, movieId, make_timestamp("timestamp" * 1000000) AS "timestamp",
       CAST(month(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS month,
       CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year
FROM ratings
"""
RELEVANCE_BUCKET_INDEX_SQL = f"SELECT movieId, tagId, relevance, {_BUCKET_INDEX} AS bucket_index FROM genome_scores"
RELEVANCE_BUCKET_LABEL_SQL = f"""
SELECT movieId, tagId, relevance,
       CASE WHEN relevance IS NULL THEN 'Unknown' WHEN relevance < 0.2 THEN 'Low' WHEN relevance < 0.4 THEN 'Moderate'
            WHEN relevance < 0.6 THEN 'High' WHEN relevance < 0.8 THEN 'Very High' ELSE 'Excellent' END AS relevance_bucket
FROM genome_scores
"""
