"""Physical plans keep the properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from reelgrid.operators.curate import curate_ratings
from reelgrid.operators.merge import classify_ratings
from reelgrid.operators.quality import duplicate_rows, key_check, validate
from reelgrid.contracts import RATINGS_CONTRACT
from reelgrid.plans import analytics, quality, seasonal, steps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    seasonal.seasonal_summary_job, seasonal.seasonal_picks_job, seasonal.theme_month_picks_job, seasonal.yearly_seasonal_summary_job,
    quality.dq_contract_report_job, quality.dq_primary_key_job, quality.duplicate_key_rows_job,
    analytics.user_activity_job, analytics.genre_rating_summary_job, analytics.top_movies_by_genre_job, analytics.tag_top_movies_job,
    analytics.orphan_ratings_job, analytics.genome_coverage_job, analytics.december_share_by_bucket_job, analytics.seasonal_lift_job,
    analytics.approx_most_rated_job, analytics.most_rated_movies_job, analytics.release_year_summary_job,
    analytics.movie_tag_profile_job, analytics.conflicting_ratings_job, analytics.duplicate_titles_job,
    steps.join_ratings_movies_job, steps.join_summary_tags_job,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_nested_loop_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_rating_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(seasonal.seasonal_summary_job(spark, sf001))
    assert "partial_sum(rating" in plan and "partial_count(rating" in plan
    assert "Window" not in plan


def test_key_checks_use_no_window(spark, sf001):
    ratings = curate_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"))
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    for df in (key_check(ratings, RATINGS_CONTRACT.keys), duplicate_rows(ratings, RATINGS_CONTRACT.keys),
               validate(ratings, RATINGS_CONTRACT), classify_ratings(ratings, movies)):
        assert "Window" not in _plan(df)


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.top_movies_by_genre_job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_hot_movie_holding_a_third_of_rows(spark):
    # Made-up feed: movie 1 holds a third of the rows, with repeated keys.
    rows = [(u, 1, 4.0, 1291161600 + u % 50) for u in range(600)]
    rows += [(u, 2 + u % 40, 3.0, 1291161600 + u) for u in range(1200)]
    df = curate_ratings(spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint"))
    counts = {}
    for u, m, _, t in rows:
        counts[(u, m, t)] = counts.get((u, m, t), 0) + 1
    failed = sum(n for n in counts.values() if n > 1)
    assert key_check(df, RATINGS_CONTRACT.keys).first()["failed_rows"] == failed
    assert duplicate_rows(df, RATINGS_CONTRACT.keys).count() == failed
    movies = spark.createDataFrame([(m, f"M{m}", "x") for m in range(1, 42)], "movieId bigint, title string, genres string")
    classified = classify_ratings(df, movies)
    assert classified.count() == len(rows)
    assert classified.where(F.col("reason") == "duplicate").count() == failed - sum(1 for n in counts.values() if n > 1)
