"""Tags that mark the movies a user rates highest.

A user's liking of a tag is the mean of their ratings, weighted by how relevant the tag is
to each rated movie. For all users and tags that is a product of the user-movie matrix
with the movie-tag matrix. Users are dealt into groups whose sums fit in a task; each task
goes through the movies block by block and adds up its users' sums with numpy, so no row
is ever written for a rating and a tag. Every group needs the tags of all movies, so groups
are as large as a task can hold, and a block of movies travels as one packed row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.recommend import usable_ratings
from reelgrid.operators.tags import scored_tags

# Sums (8 bytes each) of a group of users; few users get smaller groups, up to SMALL_GROUPS.
GROUP_CELLS = 64_000_000
SMALL_GROUPS, SMALL_GROUP_CELLS = 24, 4_000_000
# Movies in a block.
BLOCK_MOVIES = 256
# Ratings and users that a task works on at once.
CHUNK = 256
# Relevances with up to five decimals are sent as whole numbers of this size.
DECIMALS = 100_000
# Likings closer than this are equal.
TIE = 1e-9

_ROWS = "group int, block int, userId long, movieId long, rating double, ids binary, relevances binary"


def group_count(users: int, n_tags: int, group_cells: int = GROUP_CELLS) -> int:
    """Groups that users are dealt into; the tags of all movies are copied once for each."""
    cells = (users + 1) * 2 * n_tags
    return max(math.ceil(cells / group_cells), min(SMALL_GROUPS, math.ceil(cells / SMALL_GROUP_CELLS)))


def _pack_block(n_tags: int):
    """One row of a block: its movies in order, and the relevance of every tag (0 where there is none)."""

    def pack(movies):
        import numpy as np
        import pandas as pd

        movies = movies.sort_values("movieId")
        vectors = np.zeros((len(movies), n_tags))
        for vector, scores in zip(vectors, movies["scores"], strict=True):
            vector[[s["at"] for s in scores]] = [s["relevance"] for s in scores]
        whole = np.rint(vectors * DECIMALS).astype(np.int32)
        packed = whole if np.array_equal(whole / DECIMALS, vectors) else vectors
        return pd.DataFrame({"block": [movies["block"].iloc[0]], "ids": [movies["movieId"].to_numpy(dtype=np.int64).tobytes()], "relevances": [packed.tobytes()]})

    return pack


def _best_tags(tag_ids: list[int], k: int):
    """The per-task function over rows sorted by user group and movie block: a group's users, then each block's tags before its ratings."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        ids = np.array(tag_ids)
        users, sums, movies, vectors = None, None, None, None

        def best() -> Iterator[pa.RecordBatch]:
            """The k tags of every user of the group, equal likings by tag id."""
            for start in range(0, len(users), CHUNK):
                weighted, weights = sums[:, start : start + CHUNK]
                liking = np.divide(weighted, weights, out=np.full(weights.shape, -np.inf), where=weights > 0)
                order = np.argsort(-liking, axis=1, kind="stable")
                falling = np.take_along_axis(np.where(np.isfinite(liking), liking, -1e300), order, axis=1)
                level = np.cumsum(np.diff(falling, axis=1, prepend=falling[:, :1]) < -TIE, axis=1)
                order = np.take_along_axis(order, np.lexsort((ids[order], level), axis=1)[:, :k], axis=1)
                own = np.take_along_axis(liking, order, axis=1)
                user, place = np.nonzero(np.isfinite(own))
                columns = [users[start + user], (place + 1).astype(np.int32), ids[order[user, place]], own[user, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["userId", "rank", "tagId", "affinity"])

        def add(user, movie, rating) -> None:
            """Add some ratings of the current block to their users' sums."""
            if movies is None or not len(user):
                return
            at = np.minimum(np.searchsorted(movies, movie), len(movies) - 1)
            place = np.minimum(np.searchsorted(users, user), len(users) - 1)
            # Movies without tags and users with few ratings don't count.
            known = (movies[at] == movie) & (users[place] == user)
            user, at, rating = place[known], at[known], rating[known]
            order = np.argsort(user, kind="stable")
            user, at, rating = user[order], at[order], rating[order]
            for start in range(0, len(user), CHUNK):
                part = slice(start, start + CHUNK)
                first = np.flatnonzero(np.diff(user[part], prepend=-1))
                relevance = vectors[at[part]]
                sums[1, user[part][first]] += np.add.reduceat(relevance, first)
                relevance *= rating[part, None]
                sums[0, user[part][first]] += np.add.reduceat(relevance, first)

        for batch in batches:
            user, movie, rating = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("userId", "movieId", "rating"))
            packed = np.flatnonzero(batch.column("ids").is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([-1, *packed], [*packed, len(batch)], strict=True):
                if start >= 0:
                    found = np.frombuffer(batch.column("ids")[start].as_py(), dtype=np.int64)
                    if batch.column("block")[start].as_py() < 0:
                        if users is not None:
                            yield from best()
                        users, movies = found, None
                        sums = np.zeros((2, len(users), len(ids)))
                    else:
                        movies, content = found, batch.column("relevances")[start].as_py()
                        narrow = len(content) == 4 * len(movies) * len(ids)
                        vectors = np.frombuffer(content, dtype=np.int32 if narrow else np.float64).reshape(len(movies), -1)
                        vectors = vectors / DECIMALS if narrow else vectors
                own = slice(start + 1, end)
                add(user[own].astype(np.int64), movie[own].astype(np.int64), rating[own])
        if users is not None:
            yield from best()

    return rank


def _pack_users(own):
    """The users of a group in one row, which comes before all blocks."""
    import numpy as np
    import pandas as pd

    return pd.DataFrame({"group": [own["group"].iloc[0]], "ids": [np.sort(own["userId"].to_numpy(dtype=np.int64)).tobytes()]})


def user_tag_profile(ratings: DataFrame, tags: DataFrame, k: int = 10, min_user_rows: int = 20, group_cells: int = GROUP_CELLS, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """The `k` tags of highest liking per active user: (userId, rank, tagId, tag_names, affinity).

    `ratings` are raw, `tags` curated. Active users have `min_user_rows` usable ratings or
    more. Movies without a score for a tag don't count for it, and a tag whose weights sum
    to 0 is left out, so a user may have fewer tags or none.
    """
    names = tags.select("tagId", "tag_names").distinct().checkpoint()
    # The tag dictionary, which does not grow with ratings or movies.
    tag_ids = sorted(row["tagId"] for row in names.select("tagId").distinct().collect())
    if not tag_ids:
        return ratings.sparkSession.createDataFrame([], "userId long, rank int, tagId long, tag_names string, affinity double")
    # A user's ratings lie together, so that counting them moves one row per user.
    usable = usable_ratings(ratings.repartition("userId")).select("userId", "movieId", "rating").checkpoint()
    users = usable.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_user_rows).select("userId").checkpoint()
    places = ratings.sparkSession.createDataFrame(list(zip(tag_ids, range(len(tag_ids)), strict=True)), "tagId long, at int")
    scored = scored_tags(tags).join(places, "tagId").groupBy("movieId").agg(F.collect_list(F.struct("at", "relevance")).alias("scores"))
    # Movies that nobody has rated need not travel.
    scored = scored.join(usable.select("movieId").distinct(), "movieId", "left_semi").checkpoint()
    blocks = math.ceil((scored.count() + 1) / block_movies)
    block = F.pmod(F.xxhash64("movieId"), F.lit(blocks)).cast("int").alias("block")
    groups = group_count(users.count(), len(tag_ids), group_cells)
    group = F.pmod(F.xxhash64("userId"), F.lit(groups)).cast("int").alias("group")
    none = {name: F.lit(None).cast(kind).alias(name) for name, kind in (field.split() for field in _ROWS.split(", "))}
    user_rows = users.select(group, "userId").groupBy("group").applyInPandas(_pack_users, "group int, ids binary").select(
        "group", F.lit(-1).alias("block"), none["userId"], none["movieId"], none["rating"], "ids", none["relevances"]
    )
    packed = scored.select(block, "movieId", "scores").groupBy("block").applyInPandas(_pack_block(len(tag_ids)), "block int, ids binary, relevances binary")
    block_rows = packed.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "block", none["userId"], none["movieId"], none["rating"], "ids", "relevances"
    )
    rating_rows = usable.select(group, block, "userId", "movieId", "rating", none["ids"], none["relevances"])
    rows = user_rows.unionByName(block_rows).unionByName(rating_rows).repartitionById(groups, F.col("group"))
    rows = rows.sortWithinPartitions("group", "block", F.col("ids").isNull())
    best = rows.mapInArrow(_best_tags(tag_ids, k), "userId long, rank int, tagId long, affinity double")
    return best.join(F.broadcast(names), "tagId").select("userId", "rank", "tagId", "tag_names", "affinity")
