import hashlib
import random
from collections import Counter, defaultdict

import pytest

from reelgrid.llm.prefix_trie import ARCS, id_list_digests, number_turns, prefix_trie, sums_to_end

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part string"


def turns(spark, rows):
    """Made-up chat turns, with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def expected(rows, silent=()):
    """Every beginning of every conversation, one by one."""
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted({*talks, *silent}):
        said = [turn[2:] for turn in sorted(talks[conv])]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
        ends[tuple(said)].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * (len(node[-1][1]) if node else 0)
            leaves[node[:depth]] += not children[node]
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() if ends.get(node) else None
    return Counter(
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node], digest(node))
        for node, own in members.items()
    )


def found(trie):
    rows = trie.nodes.join(id_list_digests(trie.ends), ["node_1", "node_2"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "digest"]
    return Counter(tuple(row) for row in rows.select(*columns).collect())


def talks(seed, count=150):
    """Made-up turns with shared beginnings, nulls, equal numbers and repeated rows."""
    rng = random.Random(seed)
    say = lambda: rng.choice(["hello", "yes", "nö", "", None, "a longer answer"])
    rows = [(conv, turn, rng.choice(["user", "assistant", None]) if turn == 3 else "user", say()) for conv in range(-5, count) for turn in range(rng.randrange(1, 7))]
    return rows + [(7, None, "user", "first"), (7, 2, "user", "again"), (7, 2, "user", "again"), (8, None, None, None)]


@pytest.mark.parametrize("max_runs", [1_000_000, 0])
def test_tree_equals_one_built_in_memory(spark, max_runs):
    """Also when runs are too many for one task, and are joined by pointer jumping."""
    rows = talks(1)
    silent = spark.createDataFrame([(900,), (901,), (7,)], "conv_id long")
    trie = prefix_trie(number_turns(turns(spark, rows)), silent, max_runs=max_runs)
    assert found(trie) == expected(rows, silent=(900, 901))


def test_long_conversations_and_one_common_beginning(spark):
    """Made-up turns: two conversations of 9,000 turns that part near the end, and 500 that begin alike."""
    long = [(conv, turn, "user", f"{turn}" if turn < 8_990 else f"{conv} {turn}") for conv in (1, 2) for turn in range(9_000)]
    alike = [(conv, turn, "system", "be kind" if turn == 0 else f"{conv % 250}") for conv in range(10, 510) for turn in (0, 1)]
    nodes = {(row.conv_id, row.depth): row for row in prefix_trie(number_turns(turns(spark, long + alike))).nodes.collect()}
    assert len(nodes) == 1 + 8_990 + 20 + 251
    root = nodes[1, 0]
    assert (root.n_convs, root.n_children, root.n_leaves) == (502, 2, 252)
    assert root.saved == sum(len(str(turn)) for turn in range(8_990)) + 499 * 7 + sum(len(str(i)) for i in range(250))
    assert nodes[2, 9_000].parent_conv_id == 2 and nodes[2, 8_991].parent_conv_id == 1


def test_no_conversations(spark):
    trie = prefix_trie(number_turns(turns(spark, [])))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_empty_partitions_and_arcs_in_any_place(spark):
    """A list of 40 arcs dealt over more partitions than it has arcs."""
    arcs = [(i, 0, i + 1 if i < 39 else None, 0 if i < 39 else None, 1, i) for i in range(40)]
    spread = spark.createDataFrame(arcs, ARCS).repartition(90)
    for max_runs in (100, 0):
        found = {row.conv_id: (row.leaves, row.saved) for row in sums_to_end(spread, max_runs).collect()}
        assert found == {i: (40 - i, sum(range(i, 40))) for i in range(40)}
