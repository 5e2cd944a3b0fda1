"""Publishing jobs: owner products, month-partitioned ratings, previews,
quarantine and key-based merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.contracts import MOVIES_CONTRACT, RATINGS_CONTRACT
from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.operators.merge import classify_ratings, merge_into
from reelgrid.plans.curation import CURATED_MOVIES_SQL, CURATED_RATINGS_SQL, RATINGS_PARTITIONS
from reelgrid.sources.catalog import (
    current_owner,
    owner_prefix,
    product_table,
    promote,
    publish,
    publish_product,
    read_fresh,
    read_product,
    stage,
    stage_part,
    workspace_database,
)
from reelgrid.sources.tables import read_sources

PREVIEW_ROWS = 5


def preview(df: DataFrame, order_by: list, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows in a total order, as a table (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def movies_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five curated movie rows by movieId, then title and genres (NULL first)."""
    movies = curate_movies(read_sources(spark, source_dir).movies)
    order = [F.col("movieId").asc(), F.col("title").asc_nulls_first(), F.col("genres").asc_nulls_first()]
    return preview(movies, order)


def publish_owner_product(spark: SparkSession, df: DataFrame, name: str, user: str, database: str) -> DataFrame:
    """Publish `df` under the owner prefix of `user` and read it back by the derived name."""
    publish_product(df, name, owner_prefix(user), database)
    return read_product(spark, name, owner_prefix(user), database)


# User name of the owner whose product the round trip publishes.
ROUNDTRIP_USER = "ann.lee-data@example.org"


def owner_product_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish curated movies as 'ann_lee_data_processed_movies' and read them back."""
    movies = curate_movies(read_sources(spark, source_dir).movies)
    return publish_owner_product(spark, movies, "movies", ROUNDTRIP_USER, workspace_database(spark, scope=source_dir))


def publish_ratings_by_month(
    spark: SparkSession, ratings: DataFrame, owner: str, database: str
) -> DataFrame:
    """Publish curated ratings partitioned by (year, month) and read them back.

    A rebalance by the partition columns lets adaptive execution cut hot months
    into several tasks and merge small ones, so each month gets a few
    well-sized files instead of one file per task and month.
    """
    balanced = ratings.hint("rebalance", "year", "month")
    name = product_table("ratings", owner)
    publish(balanced, name, database, partition_by=("year", "month"))
    return read_fresh(spark, name, database).select(*RATINGS_CONTRACT.schema.fieldNames())


def publish_ratings_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish `<owner>_processed_ratings` partitioned by event year and month."""
    ratings = curate_ratings(read_sources(spark, source_dir).ratings)
    return publish_ratings_by_month(spark, ratings, current_owner(spark), workspace_database(spark, scope=source_dir))


def quarantine_table(owner: str) -> str:
    return f"{owner}_quarantine_ratings"


def ratings_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish usable ratings as `<owner>_processed_ratings` and the rest, with a reason,
    as `<owner>_quarantine_ratings`; return every row with its status and reason."""
    s = read_sources(spark, source_dir)
    owner, database = current_owner(spark), workspace_database(spark, scope=source_dir)
    columns = RATINGS_CONTRACT.schema.fieldNames()
    classified = classify_ratings(curate_ratings(s.ratings), s.movies)
    # Written once; the tables are its parts. Accepted rows, which have a time, lie apart by year and month; the few others lie together.
    months = {c: f"accepted_{c}" for c in RATINGS_PARTITIONS}
    rows = classified.withColumns({stored: F.when(F.col("status") == "accepted", F.col(c)) for c, stored in months.items()})
    parts, table = tuple(months.values()), f"{owner}_classified_ratings"
    stored = stage(rows.hint("rebalance", *parts), f"{table}_by_month", database, partition_by=parts)
    accepted = stage_part(stored, product_table("ratings", owner), columns, "accepted_month IS NOT NULL", months)
    rejected = stage_part(stored, quarantine_table(owner), [*columns, "reason"], "accepted_month IS NULL")
    for snapshot in (stored, stage_part(stored, table, classified.columns), accepted, rejected):
        promote(snapshot)
    return read_fresh(spark, table, database)


def ratings_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge curated ratings into `<owner>_processed_ratings` by (userId, movieId, timestamp)."""
    ratings = curate_ratings(read_sources(spark, source_dir).ratings)
    table = product_table("ratings", current_owner(spark))
    database = workspace_database(spark, scope=source_dir)
    return merge_into(spark, ratings, table, RATINGS_CONTRACT.keys, database, partition_by=RATINGS_PARTITIONS)


def movies_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the curated catalog into `<owner>_processed_movies` by movieId."""
    movies = curate_movies(read_sources(spark, source_dir).movies)
    table = product_table("movies", current_owner(spark))
    return merge_into(spark, movies, table, MOVIES_CONTRACT.keys, workspace_database(spark, scope=source_dir))


# DuckDB SQL of the first five curated movie rows.
MOVIES_PREVIEW_SQL = f"""
SELECT * FROM ({CURATED_MOVIES_SQL}) ORDER BY movieId, title NULLS FIRST, genres NULLS FIRST LIMIT 5
"""

# DuckDB SQL of the curated movies read back from the owner's product.
OWNER_PRODUCT_ROUNDTRIP_SQL = CURATED_MOVIES_SQL

# DuckDB SQL of the curated ratings read back from the month-partitioned table.
PUBLISH_RATINGS_BY_MONTH_SQL = CURATED_RATINGS_SQL

# DuckDB SQL of every curated rating row with its quarantine status and reason.
RATINGS_QUARANTINE_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL}),
t AS (SELECT cr.*, CASE WHEN userId IS NULL OR movieId IS NULL OR "timestamp" IS NULL THEN 'null_key'
                        WHEN rating IS NULL THEN 'null_rating'
                        WHEN movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL) THEN 'unknown_movie' END AS early
      FROM cr),
r AS (SELECT *, CASE WHEN early IS NULL THEN row_number() OVER (PARTITION BY userId, movieId, "timestamp", rating, month, year) END AS rn
      FROM t)
SELECT userId, movieId, "timestamp", rating, month, year,
       CASE WHEN early IS NULL AND rn = 1 THEN 'accepted' ELSE 'rejected' END AS status,
       coalesce(early, CASE WHEN rn > 1 THEN 'duplicate' END) AS reason
FROM r
"""
