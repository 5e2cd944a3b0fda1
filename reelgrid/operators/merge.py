"""Key-based merges (upserts) into published tables, and routing of unusable rows.

Without a transactional table format, a merge builds the next snapshot (current
rows plus the batch, one row per key) and swaps it in with
`reelgrid.sources.catalog.publish`. So a merge costs one read and one write of
the whole table, and a failed one leaves the table as it was. One row per key is chosen with an
aggregation (`max_by` over a batch priority), which combines map-side, so a
key repeated many times never lands in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.sources.catalog import publish, read_fresh, table_exists

_PRIORITY = "__merge_priority"


def one_row_per_key(df: DataFrame, keys: Sequence[str], priority: str | None = None) -> DataFrame:
    """Collapse `df` to one row per key; with `priority`, a row of the highest priority
    wins, and its non-key columns are taken together."""
    values = [c for c in df.columns if c not in keys and c != priority]
    if not values:
        return df.select(*keys).distinct()
    packed = F.struct(*values)
    picked = F.max_by(packed, F.col(priority)) if priority else F.first(packed)
    return df.groupBy(*keys).agg(picked.alias("__row")).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    database: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert `updates` into `table` by `keys`: new keys are inserted, existing keys
    take the batch's values. Rows with a NULL key are not merged.

    Merging the same rows again, in any split or order, leaves the same keys
    and no duplicates. Rows of the current table without a key, which only another
    writer can have left there, go. Returns the merged table as stored.
    """
    columns = updates.columns
    batch = updates.withColumn(_PRIORITY, F.lit(1))
    if table_exists(spark, table, database):
        batch = read_fresh(spark, table, database).select(*columns).withColumn(_PRIORITY, F.lit(0)).unionByName(batch)
    merged = one_row_per_key(non_null_keys(batch, keys), keys, _PRIORITY).select(*columns)
    if partition_by:
        merged = merged.hint("rebalance", *partition_by)
    publish(merged, table, database, partition_by)
    return read_fresh(spark, table, database).select(*columns)


# Reasons for rejecting a rating row, in the order they are tested.
QUARANTINE_REASONS = ("null_key", "null_rating", "unknown_movie", "duplicate")


# Copies of one row value expanded by a single task; larger groups are cut into
# chunks of this size that are spread over tasks first.
EXPAND_CHUNK = 100_000


def expand_counts(groups: DataFrame, count: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per unit of `count` for every group row (`count` copies of it),
    with `copy` numbering the copies 0, 1, 2, ... within the group.

    Groups up to `chunk` copies expand where they are. Larger groups are first
    cut into chunks, which are spread over tasks by a round-robin repartition,
    so a group holding a large share of the data never expands in one task.
    """
    small = groups.where(F.col(count) <= F.lit(chunk)).withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    )
    big = groups.where(F.col(count) > F.lit(chunk))
    chunks = big.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(count) / F.lit(chunk)).cast("bigint") - 1))
    )
    width = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(width)
    spread = chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(
                F.col("__chunk") * F.lit(chunk),
                F.least(F.col(count), (F.col("__chunk") + 1) * F.lit(chunk)) - 1,
            )
        ),
    ).drop("__chunk")
    return small.unionByName(spread)


def classify_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Give every curated rating row a status ('accepted' or 'rejected') and the
    first reason that applies: 'null_key', 'null_rating', 'unknown_movie' or
    'duplicate' (of k identical rows still usable, k-1 are duplicates).

    Identical rows cannot be told apart, so rows are aggregated into groups of
    identical values with their count (combined map-side, one shuffle); each
    group then yields one accepted row and k-1 duplicates, or k rows with its
    earlier reason. The catalog lookup runs on the groups, not on every row.
    """
    data_cols = list(ratings.columns)
    groups = ratings.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("__k"))
    known = movies.select("movieId").distinct().withColumn("__known", F.lit(True))
    reasons = groups.join(known, "movieId", "left").withColumn(
        "__early",
        F.when(F.col("userId").isNull() | F.col("movieId").isNull() | F.col("timestamp").isNull(), F.lit("null_key"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(F.col("__known").isNull(), F.lit("unknown_movie")),
    )
    rows = expand_counts(reasons, "__k")
    reason = F.coalesce(F.col("__early"), F.when(F.col("copy") > 0, F.lit("duplicate")))
    return rows.select(
        *data_cols,
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )
