"""Movies liked together, tags of users' favourites, merged films and forecasts, against plain computations."""

import math
import random
import unicodedata
from collections import Counter

import pytest
from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.operators.films import merged_movie_ratings
from reelgrid.operators.forecast import predict_viewers, viewer_forecast
from reelgrid.operators.tag_tastes import group_count, user_tag_profile
from reelgrid.operators.tags import tag_relevance_drift

RATINGS = "userId long, movieId long, rating double, timestamp long"
TAGS = "movieId long, tagId long, tag_names string, relevance double, relevance_bucket string"


def skewed_ratings(seed, users=300, movies=60):
    """One movie holds a third of all rows, one user rates everything; with nulls and repeated rows."""
    rng = random.Random(seed)
    rows = [(rng.randrange(users), 7 if rng.random() < 0.35 else rng.randrange(movies), rng.randrange(1, 11) / 2, rng.randrange(10**6)) for _ in range(6_000)]
    rows += [(1, movie, 4.5, 5) for movie in range(movies)] * 2
    return rows + [(None, 7, 5.0, 1), (2, None, 5.0, 1), (3, 7, None, 1), (4, 8, 5.0, None)]


@pytest.mark.parametrize("blocks", [{}, {"group_cells": 400, "block_movies": 7}])
def test_tag_profile_equals_a_row_per_rating_and_tag(spark, blocks):
    rng = random.Random(3)
    rows = skewed_ratings(2)
    scores = {(movie, tag): rng.choice([0.0, 0.25, 0.5, round(rng.random(), 5)]) for movie in range(50) for tag in range(1, 16) if rng.random() < 0.9}
    for movie in range(50):
        # Tag 21 is tag 20 again, so their likings are equal; tag 22 is never relevant.
        scores |= {(movie, 20): 0.1 * (movie % 7), (movie, 21): 0.1 * (movie % 7), (movie, 22): 0.0}
    tags = [(movie, tag, f"t{tag}", value, "") for (movie, tag), value in scores.items()]
    usable = {row for row in rows if None not in row}
    active = {user for user, n in Counter(row[0] for row in usable).items() if n >= 20}
    expected = {}
    for user in active:
        likings = []
        for tag in {tag for _, tag in scores}:
            own = [(rating, scores[movie, tag]) for u, movie, rating, _ in usable if u == user and (movie, tag) in scores]
            if weight := math.fsum(w for _, w in own):
                likings.append((-round(math.fsum(r * w for r, w in own) / weight, 10), tag))
        expected |= {(user, rank): (tag, f"t{tag}", -liking) for rank, (liking, tag) in enumerate(sorted(likings)[:4], 1)}
    found = user_tag_profile(spark.createDataFrame(rows, RATINGS), spark.createDataFrame(tags + tags[:9] + [(1, 30, "t30", None, "")], TAGS), k=4, **blocks).collect()
    assert {(row.userId, row.rank): (row.tagId, row.tag_names, round(row.affinity, 10)) for row in found} == expected and expected
    assert len(found) == len(expected)


def test_many_users_do_not_multiply_the_copies_of_movies():
    """With six times the users and movies, the tags of all movies are copied twice as often at most."""
    assert group_count(4_000_000, 320) <= 2 * group_count(650_000, 320) <= 60


def test_films_are_merged_over_chains_of_matches(spark):
    """Made-up catalog: 5 matches 3 by one title, 3 matches 9 by another one."""
    catalog = [
        (5, "Snow  Night (2001)"), (3, "SNOW NIGHT (2001)"), (3, "Winter (2001)"), (9, "ｗinter (2001)"), (9, "ｗinter (2001)"), (4, "Snow Night (2002)"),
        (6, "Café (1999)"), (2, unicodedata.normalize("NFD", "Café (1999)")), (7, None), (8, None), (10, "(2001)"), (11, "(2001)"), (12, "Winter"), (13, "Winter"),
    ]
    movies = curate_movies(spark.createDataFrame([(i, title, "x") for i, title in catalog], "movieId long, title string, genres string"))
    ratings = spark.createDataFrame([(1, 5, 4.0, 1), (1, 9, 1.0, 1), (1, 9, 1.0, 1), (2, 3, None, 1), (2, 2, 5.0, 1), (2, 77, 5.0, 1), (2, None, 5.0, 1)], RATINGS)
    found = {row.film_id: (row.movie_ids, row.rating_count, row.average_rating) for row in merged_movie_ratings(ratings, movies).collect()}
    assert found == {3: ([3, 5, 9], 3, 2.0), 2: ([2, 6], 1, 5.0)} | {i: ([i], 0, None) for i in (4, 7, 8, 10, 11, 12, 13)}


def test_drift_compares_with_the_nearest_earlier_decade(spark):
    tags = spark.createDataFrame(
        [(1, 1, "a", 0.6, "Very High"), (1, 1, "a", 0.6, "Very High"), (2, 1, "a", 0.9, "Excellent"), (3, 1, "a", 0.1, "Low"), (2, 2, "a", 0.8, "Excellent"), (9, 1, "a", 1.0, "Excellent")], TAGS
    )
    movies = spark.createDataFrame([(1, 1969), (1, 1969), (2, 1990), (2, 1999), (2, 2000), (3, 1985), (4, 1990), (9, None)], "movieId long, year int")
    found = {(row.tagId, row.decade): (row.movie_count, row.average_relevance, row.change_ratio) for row in tag_relevance_drift(tags, movies).collect()}
    assert found == {(1, 1960): (1, 0.6, None), (1, 1990): (1, 0.9, pytest.approx(1.5)), (1, 2000): (1, 0.9, 1.0), (2, 1990): (1, 0.8, None), (2, 2000): (1, 0.8, 1.0)}


def test_forecast_follows_growth_and_gaps(spark):
    viewers = [(1, year, round(100 * 1.1 ** (year - 2010))) for year in range(2010, 2020)] + [(2, 2012, 8)]
    found = {row.movieId: row.prediction for row in predict_viewers(spark.createDataFrame(viewers, "movieId long, year int, viewers long"), 2020).collect()}
    assert found[1] == pytest.approx(100 * 1.1**10, rel=0.03) and 0 <= found[2] < 1


def test_holdout_forecast_is_good_and_blind_to_the_last_december(spark, sf001):
    from reelgrid.operators.curate import curate_tags
    from reelgrid.sources.tables import read_sources

    s = read_sources(spark, sf001)
    movies, tags = curate_movies(s.movies), curate_tags(s.genome_scores, s.genome_tags)
    rows = viewer_forecast(curate_ratings(s.ratings), movies, tags).orderBy("rank").collect()
    last = rows[0].holdout_year
    before = curate_ratings(s.ratings).where(f"month = 12 AND year = {last - 1} AND userId IS NOT NULL").join(spark.createDataFrame([(row.movieId,) for row in rows], "movieId long"), "movieId")
    mean = before.select("movieId", "userId").distinct().count() / len(rows)
    error = lambda guess: math.sqrt(sum((row.actual_viewers - guess(row)) ** 2 for row in rows) / len(rows))
    assert error(lambda row: row.holdout_prediction) <= 0.75 * error(lambda row: mean)
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1)) and all(row.next_prediction >= 0 for row in rows)
    # Most ratings of the last December go, and one movie gains many.
    changed = s.ratings.where(f"timestamp < unix_timestamp(timestamp'{last}-12-01 00:00:00') OR userId % 9 = 0").unionByName(
        spark.range(10**6, 10**6 + 500).selectExpr("id AS userId", f"{rows[-1].movieId}L AS movieId", "4.0D AS rating", f"unix_timestamp(timestamp'{last}-12-05 00:00:00') AS timestamp")
    )
    again = viewer_forecast(curate_ratings(changed), movies, tags).collect()
    assert {row.movieId: row.holdout_prediction for row in again} == pytest.approx({row.movieId: row.holdout_prediction for row in rows})
