"""Streaming jobs over the raw rating file(s) of a source folder.

Each job runs its stream over everything available, then returns the table
it maintains. Checkpoints live in the shared folder under the job's
workspace database, so rerunning a job in the same application resumes from
its checkpoint and adds nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators.curate import curate_movies
from reelgrid.plans.curation import CURATED_RATINGS_SQL
from reelgrid.plans.seasonal import SEASONAL_SUMMARY_SQL
from reelgrid.sources.catalog import current_owner, product_table, workspace_database
from reelgrid.sources.tables import read_source
from reelgrid.streaming.incremental import IncrementalSeasonalSummary
from reelgrid.streaming.pipelines import (
    stream_curated_ratings,
    stream_daily_rating_counts,
    stream_dq_monitor,
    stream_late_arrivals,
    stream_seasonal_summary,
)
from reelgrid.streaming.source import checkpoint_location, rating_stream, run_available

STREAM_WORKSPACE = "reelgrid_streams"


def _ratings_path(source_dir: str) -> str:
    return os.path.join(source_dir, "ratings.parquet")


def streaming_curated_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append curated rating events to `<owner>_processed_ratings` as they arrive."""
    database = workspace_database(spark, STREAM_WORKSPACE, scope=source_dir)
    events = rating_stream(spark, _ratings_path(source_dir))
    return stream_curated_ratings(spark, events, product_table("ratings", current_owner(spark)), database)


def streaming_seasonal_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the December summary current as ratings stream in."""
    database = workspace_database(spark, STREAM_WORKSPACE, scope=source_dir)
    movies = curate_movies(read_source(spark, source_dir, "movies"))
    events = rating_stream(spark, _ratings_path(source_dir))
    return stream_seasonal_summary(spark, events, movies, "seasonal_summary_live", database)


def streaming_dq_monitor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running null and key checks of the rating stream."""
    database = workspace_database(spark, STREAM_WORKSPACE, scope=source_dir)
    events = rating_stream(spark, _ratings_path(source_dir))
    return stream_dq_monitor(spark, events, "ratings_monitor", database)


def streaming_daily_rating_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-movie daily rating counts, each day closed after seven days of lateness."""
    database = workspace_database(spark, STREAM_WORKSPACE, scope=source_dir)
    events = rating_stream(spark, _ratings_path(source_dir))
    return stream_daily_rating_counts(spark, events, "daily_rating_counts", database)


def streaming_late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating events arriving more than a day behind the newest event time seen."""
    database = workspace_database(spark, STREAM_WORKSPACE, scope=source_dir)
    events = rating_stream(spark, _ratings_path(source_dir), with_arrival=True)
    return stream_late_arrivals(spark, events, "ratings_feed", database)


def incremental_seasonal_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold rating batches into per-movie state as they arrive and return the
    December summary; batches are the micro-batches of the rating file stream."""
    database = workspace_database(spark, STREAM_WORKSPACE, scope=source_dir)
    summary = IncrementalSeasonalSummary(spark, "seasonal_state", database)
    events = rating_stream(spark, _ratings_path(source_dir))
    run_available(events.writeStream.foreachBatch(summary.apply), checkpoint_location(spark, database, "seasonal_state"))
    return summary.summary(curate_movies(read_source(spark, source_dir, "movies")))


# DuckDB SQL of the streamed curated ratings: exactly the curated rating rows.
STREAMING_CURATED_RATINGS_SQL = CURATED_RATINGS_SQL
# DuckDB SQL of the streamed and the incremental summaries: the December summary.
STREAMING_SEASONAL_SUMMARY_SQL = SEASONAL_SUMMARY_SQL
INCREMENTAL_SEASONAL_SUMMARY_SQL = SEASONAL_SUMMARY_SQL

# DuckDB SQL of the final stream monitor: null counts and key violations of curated ratings.
STREAMING_DQ_MONITOR_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL}),
c AS (SELECT 'null_count' AS check_name, 'userId' AS subject, count(*) FILTER (WHERE userId IS NULL) AS v FROM cr
      UNION ALL SELECT 'null_count', 'movieId', count(*) FILTER (WHERE movieId IS NULL) FROM cr
      UNION ALL SELECT 'null_count', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM cr
      UNION ALL SELECT 'primary_key', 'userId,movieId,timestamp', coalesce(sum(n) FILTER (WHERE n > 1), 0)
      FROM (SELECT count(userId) AS n FROM cr GROUP BY userId, movieId, "timestamp"))
SELECT check_name, subject, CAST(v AS BIGINT) AS violations, CASE WHEN v = 0 THEN 'Pass' ELSE 'Fail' END AS result FROM c
"""
