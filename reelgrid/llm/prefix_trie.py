"""Merge conversations that begin alike into one tree, and add up what sharing their beginnings saves.

A node stands for a distinct sequence of first turns. It is found by a fingerprint of
the whole sequence, so equal beginnings meet by grouping, however long they are.

Sums over subtrees come from an Euler tour: every node has an arc that enters it and one
that leaves it, linked in the order of a walk around the tree. A node's subtree lies
between its two arcs, so its sum is the difference of two running sums along the tour,
whatever the tree's depth or width. The running sums are found by list ranking: each task
follows the links inside its own arcs, and only the runs that lead from task to task
are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgrid.llm.common import cut
from reelgrid.llm.placement import number_rows

# Turns of one conversation, and ids of one list, that a single task holds at a time.
CHUNK_TURNS, CHUNK_IDS = 4_096, 100_000
# Runs of arcs (48 bytes each) that one task can join by itself.
MAX_RUNS = 1_000_000
ARCS = "conv_id long, step long, to_conv long, to_step long, leaves long, saved long"


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes`, one row per distinct beginning, and `ends`, the node where each conversation ends.

    Both name a node by (node_1, node_2), the fingerprint of its turns; the root has (0, 0).
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, depth, role, text): each conversation's turns numbered from 1.

    Turns are ordered by number, null first, those of equal number by role and text. Null
    roles and texts become empty. A long conversation is numbered by several tasks.
    """
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    numbered = number_rows(rows.repartitionByRange("conv_id", "turn"), "conv_id", ["turn", "role", "text"])
    return numbered.select("conv_id", (F.col("slot") + 1).alias("depth"), "role", "text")


def fingerprints(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node_1, node_2, parent_1, parent_2, chars, last) per turn of `number_turns`.

    A beginning's fingerprint is the exclusive or of its turns' hashes, each with its
    place hashed in: a running value, which parts of a conversation pass on to the next.
    """
    own = [F.xxhash64(F.lit(salt), "depth", "role", "text") for salt in (1, 2)]
    hashed = turns.select("conv_id", "depth", own[0].alias("own_1"), own[1].alias("own_2"), F.char_length("text").cast("long").alias("chars"))
    rows = cut(hashed.withColumn("chunk", F.floor((F.col("depth") - 1) / CHUNK_TURNS)))
    whole, before = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("own_1").alias("own_1"), F.bit_xor("own_2").alias("own_2"), F.max("depth").alias("depth"))
    earlier = totals.select(
        "conv_id", "chunk", F.max("depth").over(whole).alias("turns"),
        *[F.coalesce(F.bit_xor(f"own_{i}").over(before), F.lit(0)).alias(f"earlier_{i}") for i in (1, 2)],
    )
    up_to = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select("*", *[F.bit_xor(f"own_{i}").over(up_to).alias(f"here_{i}") for i in (1, 2)]).join(earlier, ["conv_id", "chunk"])
    nodes = [F.col(f"here_{i}").bitwiseXOR(F.col(f"earlier_{i}")) for i in (1, 2)]
    return running.select(
        "conv_id", "depth", nodes[0].alias("node_1"), nodes[1].alias("node_2"),
        nodes[0].bitwiseXOR(F.col("own_1")).alias("parent_1"), nodes[1].bitwiseXOR(F.col("own_2")).alias("parent_2"),
        "chars", (F.col("depth") == F.col("turns")).alias("last"),
    )


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each arc's sums up to the end of its run inside this task, where the run leads, and whether a run starts here."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    arcs = pa.Table.from_batches(held).combine_chunks()
    known = ~arcs["to_conv"].is_null().to_numpy()
    conv, step, to_conv, to_step = (arcs[c].fill_null(0).to_numpy() for c in ("conv_id", "step", "to_conv", "to_step"))
    sums = np.stack([arcs[c].to_numpy() for c in ("leaves", "saved")])
    convs, code = np.unique(conv, return_inverse=True)
    width = int(max(step.max(), to_step.max())) + 1
    order = np.argsort(code * width + step)
    keys = (code * width + step)[order]
    to_code = np.minimum(np.searchsorted(convs, to_conv), len(convs) - 1)
    at = np.minimum(np.searchsorted(keys, to_code * width + to_step), len(keys) - 1)
    here = known & (convs[to_code] == to_conv) & (keys[at] == to_code * width + to_step)
    jump = np.where(here, order[at], -1)
    first = np.ones(len(conv), dtype=bool)
    first[jump[here]] = False
    last = np.arange(len(conv))
    # Every round doubles how far each arc has looked ahead.
    while len(live := np.flatnonzero(jump >= 0)):
        ahead = jump[live]
        sums[:, live] += sums[:, ahead]
        last[live], jump[live] = last[ahead], jump[ahead]
    columns = [arcs["conv_id"], arcs["step"], arcs["to_conv"].take(pa.array(last)), arcs["to_step"].take(pa.array(last)), pa.array(sums[0]), pa.array(sums[1]), pa.array(first)]
    names = ["conv_id", "step", "to_conv", "to_step", "leaves", "saved", "first"]
    yield from pa.table(dict(zip(names, columns, strict=True))).combine_chunks().to_batches(max_chunksize=100_000)


def _jumped(runs: DataFrame) -> DataFrame:
    """Runs with sums up to the tour's end, by pointer jumping: every round joins each run with the one it leads to."""
    while runs.where("to_conv IS NOT NULL").limit(1).count():
        ahead = runs.toDF("to_conv", "to_step", "next_conv", "next_step", "more_leaves", "more_saved")
        moved = runs.join(ahead, ["to_conv", "to_step"]).select(
            "conv_id", "step", F.col("next_conv").alias("to_conv"), F.col("next_step").alias("to_step"),
            (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"),
        )
        runs = cut(runs.where("to_conv IS NULL").union(moved))
    return runs


def sums_to_end(arcs: DataFrame, max_runs: int = MAX_RUNS) -> DataFrame:
    """(conv_id, step, leaves, saved): for each arc of a linked list, the sums from it to the list's end.

    An arc is named by (conv_id, step) and leads to (to_conv, to_step), null at the end.
    How arcs lie in partitions decides how many runs there are, not the result.
    """
    local = cut(arcs.mapInArrow(_follow, ARCS + ", first boolean"))
    runs = cut(local.where("first").drop("first"))
    ended = runs.repartition(1).mapInArrow(_follow, ARCS + ", first boolean").drop("first") if runs.count() <= max_runs else _jumped(runs)
    rest = ended.select(F.col("conv_id").alias("to_conv"), F.col("step").alias("to_step"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    complete = local.where("to_conv IS NULL").select("conv_id", "step", "leaves", "saved")
    return complete.union(
        local.join(rest, ["to_conv", "to_step"]).select("conv_id", "step", F.col("leaves") + F.col("more_leaves"), F.col("saved") + F.col("more_saved"))
    )


def _with_parents(found: DataFrame, root: int) -> DataFrame:
    """Nodes with their parent's `conv_id`. The many nodes right below the root need no join for it."""
    parents = found.select(F.col("node_1").alias("parent_1"), F.col("node_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))
    top = found.where("depth = 1").withColumn("parent_conv_id", F.lit(root).cast("long"))
    return top.unionByName(found.where("depth > 1").join(parents, ["parent_1", "parent_2"])).drop("parent_1", "parent_2")


def _with_family(nodes: DataFrame) -> DataFrame:
    """Nodes with `child` and `n_children`, and `sibling`: the next of the parent's children in order of `conv_id`.

    `nodes` lie in partitions of ascending `conv_id`, numbered by `part`. A parent's children are linked within each
    partition, and from the last one there to the first one in its next partition.
    """
    family = ["parent_conv_id", "depth"]
    children = nodes.where("depth > 0").groupBy(*family).agg(F.min("conv_id").alias("child"), F.count(F.lit(1)).alias("n_children"))
    firsts = nodes.where("depth > 0").groupBy(*family, "part").agg(F.min("conv_id").alias("first"))
    following = firsts.select(*family, "part", F.lead("first").over(Window.partitionBy(*family).orderBy("part")).alias("following")).where("following IS NOT NULL")
    within = nodes.where("depth > 0").withColumn("sibling", F.lead("conv_id").over(Window.partitionBy(*family, "part").orderBy("conv_id")))
    linked = within.join(following, [*family, "part"], "left").withColumn("sibling", F.coalesce("sibling", "following")).drop("following")
    everyone = linked.unionByName(nodes.where("depth = 0").withColumn("sibling", F.lit(None).cast("long")))
    below = children.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "child", "n_children")
    return everyone.join(below, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """The Euler tour: `step` is twice the depth for the arc into a node, and one more for the arc out of it."""
    into, out = 2 * F.col("depth"), 2 * F.col("depth") + 1
    leaf, last = F.col("child").isNull(), F.col("sibling").isNull()
    enter = F.struct(
        into.alias("step"), F.coalesce("child", "conv_id").alias("to_conv"), F.when(leaf, out).otherwise(into + 2).alias("to_step"),
        leaf.cast("long").alias("leaves"), F.col("own_saved").alias("saved"),
    )
    leave = F.struct(
        out.alias("step"), F.coalesce("sibling", "parent_conv_id").alias("to_conv"), F.when(last, out - 2).otherwise(into).alias("to_step"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"),
    )
    return nodes.repartition("part").select("conv_id", F.inline(F.array(enter, leave)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_runs: int = MAX_RUNS) -> PrefixTrie:
    """The tree of all distinct beginnings of conversations.

    `turns` has conv_id, depth (1, 2, 3 without gaps), role and text, as `number_turns` makes
    them, none of them null. `conversations` may name (conv_id) more conversations, which have
    no turns and end at the root. Columns of `nodes`: conv_id, the smallest conversation that
    starts so; depth; parent_conv_id; n_convs; n_children; n_leaves, the childless
    nodes of its subtree, itself included; saved, the characters of the subtree's texts that
    need not be stored or computed again, which is each node's last text times its
    conversations but one. Without conversations there are no nodes.
    """
    rows = cut(fingerprints(turns))
    ends = rows.where("last").select("conv_id", "node_1", "node_2")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).distinct().join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long")))
    ends = cut(ends)
    root, total = ends.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    found = rows.groupBy("depth", "node_1", "node_2").agg(
        F.min("parent_1").alias("parent_1"), F.min("parent_2").alias("parent_2"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
    )
    below = _with_parents(cut(found), root)
    top = ends.sparkSession.range(1 if total else 0).select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("node_1"), F.lit(0).cast("long").alias("node_2"), F.lit(root).cast("long").alias("conv_id"),
        F.lit(total).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("chars"), F.lit(None).cast("long").alias("parent_conv_id"),
    )
    ordered = below.unionByName(top).withColumn("own_saved", (F.col("n_convs") - 1) * F.col("chars")).drop("chars")
    nodes = cut(_with_family(cut(ordered.repartitionByRange("conv_id").withColumn("part", F.spark_partition_id()))))
    sums = sums_to_end(tour_arcs(nodes), max_runs)
    # From the arc into a node to the end, less from the arc out of it to the end.
    sign = F.when(F.col("step") % 2 == 0, 1).otherwise(-1)
    subtrees = sums.groupBy("conv_id", F.floor(F.col("step") / 2).alias("depth")).agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved"))
    columns = ["node_1", "node_2", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return PrefixTrie(nodes.join(subtrees, ["conv_id", "depth"]).select(*columns), ends)


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node_1, node_2, digest): SHA-256 of the ids that end at a node, ascending, with commas between them.

    Ids are gathered in ranges and the ranges hashed one after another, so no task holds a whole list.
    """
    ranges = ends.groupBy("node_1", "node_2", F.floor(F.col("conv_id") / CHUNK_IDS).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(done, pa.schema([("node_1", pa.int64()), ("node_2", pa.int64()), ("digest", pa.string())]))

        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("node_1", "node_2", "ids")), strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append({"node_1": node[0], "node_2": node[1], "digest": state.hexdigest()})
                node, state = key, hashlib.sha256(ids.encode())
            yield rows()
            done = []
        if node:
            done.append({"node_1": node[0], "node_2": node[1], "digest": state.hexdigest()})
            yield rows()

    sorted_ranges = ranges.repartition("node_1", "node_2").sortWithinPartitions("node_1", "node_2", "range")
    return sorted_ranges.select("node_1", "node_2", "ids").mapInArrow(digest, "node_1 long, node_2 long, digest string")
