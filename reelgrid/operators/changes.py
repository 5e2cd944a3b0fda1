"""Differences between two versions of a table without a key, and how to apply them.

Rows are compared by all their columns, NULL being equal to NULL, and by how often each
version holds them. Equal rows are counted before they are shuffled, and tables in the same
buckets are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.merge import expand_counts


def _net_copies(columns: Sequence[str], *counted: tuple[DataFrame, Column]) -> DataFrame:
    """Distinct rows of all tables with `__n`, the sum of their counts."""
    # Spark keeps the buckets of the tables in their union only when each column is selected under a new name.
    named = [df.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(columns)], n.cast("long").alias("__n")) for df, n in counted]
    return reduce(DataFrame.unionByName, named).toDF(*columns, "__n").groupBy(*columns).agg(F.sum("__n").alias("__n"))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that the versions do not hold equally often, with `change` and `copies`.

    `change` is 'added' when the new version holds the row more often and else 'removed';
    `copies` tells how many more. A changed value shows as a removed and an added row.
    """
    columns = new.columns
    more = F.col("__n")
    return _net_copies(columns, (old, F.lit(-1)), (new, F.lit(1))).where(more != 0).select(
        *columns, F.when(more > 0, "added").otherwise("removed").alias("change"), F.abs(more).alias("copies")
    )


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The version of `table` that `changes` leads to, repeated rows included."""
    columns = table.columns
    more = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    counted = _net_copies(columns, (table, F.lit(1)), (changes, more))
    return expand_counts(counted.where(F.col("__n") > 0), "__n").select(*columns)
