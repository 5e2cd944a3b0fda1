"""Publish a new version of a table together with what changed, and update copies from that list.

Versions, copies and lists are stored in buckets of equal rows. They are compared bucket by bucket
where they lie, so no version is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from reelgrid.operators.changes import apply_changes, table_changes
from reelgrid.sources.catalog import Staged, bucket_count, current, promote, read_buckets, read_fresh, stage


def changes_table(table: str) -> str:
    return f"{table}_changes"


# Rows of one version that a task compares in memory, and rows that are worth a task of their own.
MOST_ROWS, LEAST_ROWS = 2_000_000, 100_000


def _buckets_for(df: DataFrame, before: int = 0) -> int:
    """Number of buckets for a version; that of the version before as long as its buckets are not far too large."""
    rows = df.count()
    if before and rows <= 2 * before * MOST_ROWS:
        return before
    return max(1, -(-rows // MOST_ROWS), min(df.sparkSession.sparkContext.defaultParallelism, rows // LEAST_ROWS))


def _stage(df: DataFrame, table: str, database: str, columns: Sequence[str], buckets: int) -> Staged:
    # Maps cannot be hashed, and simple columns are enough to part the rows.
    simple = [c for c in columns if isinstance(df.schema[c].dataType, AtomicType)]
    return stage(df, table, database, bucket_by=simple, buckets=buckets)


def publish_version(df: DataFrame, table: str, database: str) -> str:
    """Publish `df` as the next version of `table`, stored so that another version is compared with it in place."""
    return promote(_stage(df, table, database, df.columns, _buckets_for(df)))


def publish_with_changes(df: DataFrame, table: str, database: str) -> DataFrame:
    """Publish `df` as the next version of `table`, and its differences to the version before as `<table>_changes`.

    Returns the stored list of changes.
    """
    spark, before = df.sparkSession, current(df.sparkSession, table, database)
    buckets = _buckets_for(df, bucket_count(before))
    after = _stage(df, table, database, df.columns, buckets)
    with read_buckets(before, after) as (old, new):
        promote(_stage(table_changes(old, new), changes_table(table), database, df.columns, buckets))
    promote(after)
    return read_fresh(spark, changes_table(table), database)


def update_copy(spark: SparkSession, copy: str, table: str, database: str) -> DataFrame:
    """Bring a copy of the version before up to date from the stored list of changes alone."""
    listed = current(spark, changes_table(table), database)
    with read_buckets(current(spark, copy, database), listed) as (old, changes):
        # As many as the list has, so that the copy can take the next list in place too.
        promote(_stage(apply_changes(old, changes), copy, database, old.columns, bucket_count(listed) or _buckets_for(old)))
    return read_fresh(spark, copy, database)
