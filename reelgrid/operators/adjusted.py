"""Movie ratings net of how generous or harsh their raters are.

Every user and every movie has an offset from the mean rating, found together by
regularized least squares. The users' offsets follow from the movies', so only the
movies' are unknown; conjugate gradients find them with two sums over the ratings in
each step, and few steps, however many ratings a movie or a user has. The ratings stay in
a grid meanwhile (see `reelgrid.operators.grid`).
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.grid import RatingGrid
from reelgrid.operators.recommend import usable_ratings


def _through_users(pairs: RatingGrid, weight: float, mean: float, movies: DataFrame | None = None) -> DataFrame:
    """(movieId, shared): a value of each pair, summed and damped per user, then summed over each movie's ratings.

    The value is n times that of the pair's movie (`movies`: movieId, x), or else what its ratings are off the mean.
    """

    def of_users(values, known):
        n, total = values
        yield n * known["movie"][:, 0] if known else total - mean * n
        yield n

    def of_movies(values, known):
        yield values[0] * known["user"][:, 0]

    known = {} if movies is None else {"movie": ("movieId", movies)}
    users = pairs.sums("userId", known, of_users, lambda sums: sums[:, :1] / (sums[:, 1:] + weight))
    shared = pairs.sums("movieId", {"user": ("userId", users)}, of_movies, lambda sums: sums)
    return shared.select("movieId", F.col("x")[0].alias("shared"))


def rater_adjusted_ratings(ratings: DataFrame, weight: float = 10.0, tolerance: float = 1e-5, max_steps: int = 500) -> DataFrame:
    """(movieId, rating_count, average_rating, adjusted_rating) of every movie with a usable rating.

    With m the mean rating, the users' offsets u and the movies' offsets v make the sum of
    (rating - m - u - v)^2 plus `weight` times the sum of all u^2 and v^2 smallest.
    `adjusted_rating` is m + v, within `tolerance` of the exact solution. `ratings` are raw.
    """
    usable = usable_ratings(ratings)
    pairs = usable.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).checkpoint()
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    off_mean = F.col("total") - F.lit(mean) * F.col("n")
    movies = pairs.groupBy("movieId").agg(F.sum("n").alias("count"), F.sum("total").alias("total"), F.sum(off_mean).alias("off"))
    grid = RatingGrid(pairs, ["n", "total"])
    left = F.col("off") - F.col("shared")
    size = F.col("count") + F.lit(weight)
    state = (
        movies.join(_through_users(grid, weight, mean), "movieId")
        .select("movieId", "count", "total", F.lit(0.0).alias("v"), left.alias("r"), (left / size).alias("p")).checkpoint()
    )
    # The equations' smallest eigenvalue is at least `weight`, so the length of the remainder bounds the error of every offset.
    error = sqrt(state.agg(F.sum(F.col("r") ** 2)).first()[0] or 0.0) / weight
    for _ in range(max_steps):
        if error <= tolerance:
            break
        shared = _through_users(grid, weight, mean, state.select("movieId", F.array("p").alias("x")))
        state = state.join(shared, "movieId").withColumn("q", size * F.col("p") - F.col("shared")).drop("shared").checkpoint()
        r, p, q = F.col("r"), F.col("p"), F.col("q")
        sums = state.agg(*[F.sum(x).alias(name) for name, x in {
            "rr": r * r, "rq": r * q, "qq": q * q, "pq": p * q, "rr_size": r * r / size, "rq_size": r * q / size, "qq_size": q * q / size,
        }.items()]).first()
        step = sums["rr_size"] / sums["pq"]
        turn = max(sums["rr_size"] - 2 * step * sums["rq_size"] + step**2 * sums["qq_size"], 0.0) / sums["rr_size"]
        error = sqrt(max(sums["rr"] - 2 * step * sums["rq"] + step**2 * sums["qq"], 0.0)) / weight
        rest = r - F.lit(step) * q
        state = state.select("movieId", "count", "total", (F.col("v") + F.lit(step) * p).alias("v"), rest.alias("r"), (rest / size + F.lit(turn) * p).alias("p"))
    else:
        raise RuntimeError(f"offsets are still {error:g} off after {max_steps} steps")
    grid.close()
    return state.select(
        "movieId", F.col("count").alias("rating_count"), (F.col("total") / F.col("count")).alias("average_rating"), (F.lit(mean) + F.col("v")).alias("adjusted_rating")
    )
