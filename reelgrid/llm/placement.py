"""Place documents in shards by walking a weighted hash tree: region, then rack, then shard.

At each level every child draws -ln(u) / weight, where u comes from the hash of
the document key and the child's name, and the smallest draw wins. So each child
gets a share in proportion to its weight, and a key's choice depends on nothing
but the key and the tree. When a subtree's weight changes, keys move only into
or out of that subtree; a new region takes keys from the others and moves none
between them.

The choice is one expression per row, so placement needs no shuffle, no state
and no look at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.llm.common import cut, uniform

# A tree maps names to subtrees; a leaf is (shard number, weight).
Leaf = tuple[int, float]
Tree = dict[str, "Tree | Leaf"]


def shard_tree(shards: int = 16, region_shards: int = 8, rack_shards: int = 4) -> Tree:
    """A tree of equally weighted shards, filled region by region and rack by rack."""
    tree: Tree = {}
    for shard in range(shards):
        region = tree.setdefault(f"region-{shard // region_shards}", {})
        rack = region.setdefault(f"rack-{shard % region_shards // rack_shards}", {})
        rack[f"shard-{shard}"] = (shard, 1.0)
    return tree


def add_region(tree: Tree, name: str, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more region that holds one shard; keys move only into it."""
    if name in tree:
        raise ValueError(f"the tree already has a region {name}")
    return tree | {name: {"rack-0": {f"shard-{shard}": (shard, weight)}}}


def _weight(node: Tree | Leaf) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def shard_of(keys: list[Column], tree: Tree, path: str = "") -> Column:
    """The shard of a key: the leaf reached by the smallest weighted draw at each level."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    names = [name for name in sorted(tree) if _weight(tree[name]) > 0]
    if not names:
        raise ValueError("a tree needs at least one shard of positive weight")
    if len(names) == 1:
        return shard_of(keys, tree[names[0]], f"{path}/{names[0]}")
    draws = [
        F.struct((-F.ln(uniform(F.lit(f"{path}/{name}"), *keys)) / F.lit(float(_weight(tree[name])))).alias("draw"), F.lit(i).alias("child"))
        for i, name in enumerate(names)
    ]
    winner = F.array_min(F.array(*draws))["child"]
    chosen = F.when(winner == 0, shard_of(keys, tree[names[0]], f"{path}/{names[0]}"))
    for i, name in enumerate(names[1:], 1):
        chosen = chosen.when(winner == i, shard_of(keys, tree[name], f"{path}/{name}"))
    return chosen


def place(docs: DataFrame, tree: Tree, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """`docs` with its shard number in column `shard`, which replaces a column of that name.

    Rows that repeat a key share a shard, and so do all rows whose key is null.
    """
    return docs.withColumn(shard, shard_of([F.col(key)], tree).cast("int"))


def number_rows(placed: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however many rows a group has.

    `placed` should hold few, narrow columns: it is written once. Its partitions
    are the chunks: a chunk's rows of a group are numbered by `order`, after the
    rows of that group in earlier chunks. So no task sorts a whole group.
    """
    rows = cut(placed.withColumn("_chunk", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_chunk")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(F.col(group).alias("_group"), F.col("_chunk").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order)) - 1
    return (
        rows.withColumn("_within", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_of")))
        .withColumn(slot, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_group", "_of", "_start", "_within", "_chunk")
    )
