"""After an erasure no file holds a rating of an erased user, also when it was stopped part-way."""

import glob

import pytest

from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.operators.seasonal import seasonal_summary
from reelgrid.plans import erasure
from reelgrid.sources.catalog import database_folder, product_table, qualified, read_product, workspace_database
from reelgrid.sources.tables import read_sources
from tests.helpers import multiset


@pytest.fixture
def published(spark, sf001, request):
    s = read_sources(spark, sf001)
    ratings, movies = curate_ratings(s.ratings), curate_movies(s.movies)
    db = workspace_database(spark, f"tests_{request.node.name}")
    erasure.publish_with_summary(ratings, movies, "ann", db)
    # Every other user, so that movies leave the summary; and users without ratings.
    listed = ratings.where("userId % 2 = 0").select("userId").union(spark.range(-9, 0).toDF("userId"))
    return db, listed, ratings.where("userId IS NULL OR userId % 2 <> 0"), movies


def check(spark, db, left, movies):
    assert multiset(read_product(spark, "ratings", "ann", db).collect()) == multiset(left.collect())
    summary = spark.read.table(qualified(erasure.summary_table("ann"), db)).collect()
    assert multiset(summary) == multiset(seasonal_summary(left, movies).collect())
    folder = database_folder(spark, db).removeprefix("file:")
    stored = glob.glob(f"{folder}/{product_table('ratings', 'ann')}/**/*.parquet", recursive=True)
    assert stored and spark.read.parquet(*stored).where("userId % 2 = 0").isEmpty()


def test_erased_rows_are_in_no_file(spark, published):
    db, listed, left, movies = published
    for _ in range(2):
        assert erasure.erase_users(listed, movies, "ann", db) == []
        check(spark, db, left, movies)


def test_erasure_completes_after_a_stop(spark, published, monkeypatch):
    db, listed, left, movies = published

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "seasonal_summary", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_users(listed, movies, "ann", db)
    erasure.erase_users(listed, movies, "ann", db)
    check(spark, db, left, movies)


def test_snapshots_of_other_applications_are_reported(spark, published):
    db, listed, left, movies = published
    folder = f"{database_folder(spark, db)}/{product_table('ratings', 'ann')}/v000000000-other"
    spark.createDataFrame([(2, 5)], "userId long, movieId long").write.parquet(folder)
    assert erasure.erase_users(listed, movies, "ann", db) == [folder]
    assert spark.read.parquet(folder).count() == 1


def test_ratings_stay_in_their_months(spark, published, monkeypatch):
    db, listed, _, movies = published
    plans, publish = [], erasure.publish
    monkeypatch.setattr(erasure, "publish", lambda df, *a, **b: (plans.append(df._jdf.queryExecution().analyzed().toString()), publish(df, *a, **b))[1])
    erasure.erase_users(listed, movies, "ann", db)
    assert "LeftAnti" in plans[0] and "Rebalance" not in plans[0]
