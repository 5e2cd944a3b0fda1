"""Deletion requests: remove users' ratings from the published table and from the summary made of it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.seasonal import seasonal_summary
from reelgrid.plans.curation import RATINGS_PARTITIONS
from reelgrid.sources.catalog import product_table, publish, read_fresh, read_product, shared_dir, snapshots

log = logging.getLogger(__name__)

# Users to erase that every executor can hold at once (a few dozen MB).
BROADCAST_USERS = 1_000_000


def summary_table(owner: str) -> str:
    return f"{owner}_seasonal_summary"


def publish_with_summary(ratings: DataFrame, movies: DataFrame, owner: str, database: str, in_place: bool = False) -> None:
    """Publish curated ratings, then the December summary of the published rows.

    Earlier snapshots of this application are deleted at once, so that rows missing from
    `ratings` are in no file any more. The summary follows from the published ratings
    alone, so running this again after a stop completes both tables. With `in_place` the
    rows already lie by month, as in the published table, and are not shuffled again.
    """
    spark, table = ratings.sparkSession, product_table("ratings", owner)
    publish(ratings if in_place else ratings.hint("rebalance", *RATINGS_PARTITIONS), table, database, RATINGS_PARTITIONS, keep=1)
    publish(seasonal_summary(read_fresh(spark, table, database), movies), summary_table(owner), database, keep=1)


def erase_users(users: DataFrame, movies: DataFrame, owner: str, database: str) -> list[str]:
    """Remove every published rating of the listed users and bring the summary up to date.

    `users` has a column userId; unknown users change nothing, and ratings without a user
    stay. Snapshots that other applications wrote are not this one's to delete: those that
    still hold ratings of listed users are returned, for their owner to remove.
    """
    spark = users.sparkSession
    shared_dir(spark)
    listed = users.select("userId").distinct().checkpoint()
    # A list that fits in memory goes to the ratings, which then stay in their months.
    short = listed.count() <= BROADCAST_USERS
    if short:
        listed = F.broadcast(listed)
    ratings = read_product(spark, "ratings", owner, database)
    publish_with_summary(ratings.join(listed, "userId", "left_anti").select(*ratings.columns), movies, owner, database, in_place=short)
    earlier = snapshots(spark, product_table("ratings", owner), database)[:-1]
    left = [path for path in earlier if not spark.read.parquet(path).join(listed, "userId", "left_semi").isEmpty()]
    for path in left:
        log.warning("ratings of erased users remain in %s, written by another application", path)
    return left
