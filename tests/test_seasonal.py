import datetime as dt

from pyspark.sql import functions as F

from reelgrid.operators.curate import curate_ratings
from reelgrid.operators.seasonal import rating_summary, seasonal_picks, seasonal_summary


def _epoch(y, m, d=15):
    return int(dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc).timestamp())


def _fixture(spark):
    ratings = []
    ratings += [(u, 1, 4.0, _epoch(2010, 12)) for u in range(100)]
    ratings += [(u, 2, 4.0, _epoch(2015, 12)) for u in range(50)] + [(u, 2, 5.0, _epoch(2015, 12)) for u in range(50, 100)]
    ratings += [(u, 3, 5.0, _epoch(2010, 12)) for u in range(99)] + [(99, 3, None, _epoch(2010, 12))]
    ratings += [(u, 4, 3.0, _epoch(2009, 12)) for u in range(100)]
    ratings += [(u, 5, 3.0, _epoch(2010, 11)) for u in range(100)]
    ratings += [(u, 6, 3.0, _epoch(2010, 12)) for u in range(100)]
    ratings += [(u, 7, 3.0, _epoch(2010, 12)) for u in range(100)]
    ratings += [(u, 8, 3.0, _epoch(2010, 12)) for u in range(100)]
    ratings.append((1, None, 5.0, _epoch(2010, 12)))
    movies = [(i, f"Movie {i}", 1990 if i == 1 else None) for i in range(1, 8)]
    tags = [(1, 57, "christmas", 0.8, "Excellent"), (2, 57, "christmas", 0.6, "Very High"),
            (3, 57, "christmas", 0.9, "Excellent"), (4, 57, "christmas", 0.9, "Excellent"),
            (5, 57, "christmas", 0.9, "Excellent"), (6, 57, "christmas", 0.59, "High"),
            (7, 58, "Christmas", 0.9, "Excellent"), (8, 57, "christmas", 0.9, "Excellent")]
    r = curate_ratings(spark.createDataFrame(ratings, "userId bigint, movieId bigint, rating double, timestamp bigint"))
    m = spark.createDataFrame(movies, "movieId bigint, title string, year int")
    t = spark.createDataFrame(tags, "movieId bigint, tagId bigint, tag_names string, relevance double, relevance_bucket string")
    return r, m, t


def test_seasonal_summary_rows(spark):
    r, m, _ = _fixture(spark)
    got = {row["movieId"]: (row["average_rating"], row["rating_count"]) for row in seasonal_summary(r, m).collect()}
    assert got == {1: (4.0, 100), 2: (4.5, 100), 6: (3.0, 100), 7: (3.0, 100)}


def test_seasonal_picks_order_and_labels(spark):
    r, m, t = _fixture(spark)
    rows = [tuple(x) for x in seasonal_picks(r, m, t).collect()]
    assert rows == [
        (2, "Movie 2", None, 4.5, 100, "christmas", "Very High"),
        (1, "Movie 1", 1990, 4.0, 100, "christmas", "Excellent"),
    ]


def test_repeated_catalog_rows_match_join_then_aggregate(spark):
    ratings = [(u, mid, float(1 + (u * mid) % 5), _epoch(2012, 12)) for u in range(30) for mid in (1, 2, 3)]
    ratings += [(99, 2, None, _epoch(2012, 12)), (98, None, 4.0, _epoch(2012, 12))]
    movies = [(1, "A", 2000), (1, "A", 2000), (1, "A ", 2000), (2, None, None), (4, "D", 1999)]
    r = curate_ratings(spark.createDataFrame(ratings, "userId bigint, movieId bigint, rating double, timestamp bigint"))
    m = spark.createDataFrame(movies, "movieId bigint, title string, year int")
    ours = rating_summary(r, m).select("movieId", "title", "year", "average_rating", "rating_count")
    brute = (
        r.drop("year", "month").join(m, "movieId").groupBy("movieId", "title", "year")
        .agg(F.avg("rating").alias("average_rating"), F.count("rating").alias("rating_count"))
    )
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from reelgrid.operators.curate import curate_movies, curate_tags
    from reelgrid.sources.tables import read_sources

    s = read_sources(spark, sf001)
    movies, tags = curate_movies(s.movies), curate_tags(s.genome_scores, s.genome_tags)
    baseline = seasonal_picks(curate_ratings(s.ratings), movies, tags).collect()
    for parts in (1, 7):
        shuffled = curate_ratings(s.ratings.repartition(parts))
        assert seasonal_picks(shuffled, movies.repartition(parts), tags.repartition(parts)).collect() == baseline
