from collections import Counter

import pytest

from reelgrid.llm.placement import add_region, number_rows, place, shard_tree


def shards(df, tree):
    return {row.doc_id: row.shard for row in place(df, tree).collect()}


def test_shares_follow_weights_and_growth_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = shard_tree(16)
    before, after = shards(docs, tree), shards(docs, add_region(tree, "more", 16, weight=2.0))
    assert set(before.values()) == set(range(16))
    assert all(abs(n - 1250) < 200 for n in Counter(before.values()).values())
    moved = {i for i in before if before[i] != after[i]}
    assert {after[i] for i in moved} == {16}
    assert abs(len(moved) - 20_000 * 2 / 18) < 250


def test_a_changed_weight_moves_rows_only_into_its_rack(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    tree = shard_tree(16)
    heavier = {r: {k: dict(v) for k, v in racks.items()} for r, racks in tree.items()}
    heavier["region-0"]["rack-0"]["shard-1"] = (1, 3.0)
    before, after = shards(docs, tree), shards(docs, heavier)
    assert {after[i] for i in before if before[i] != after[i]} <= {0, 1, 2, 3, 4, 5, 6, 7}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1), (None, 2), (5, 3), (5, 3), (6, None)], "doc_id long, shard int")
    placed = place(docs, shard_tree(16))
    assert placed.columns == ["doc_id", "shard"]
    assert len({r.shard for r in placed.collect() if r.doc_id is None}) == len({r.shard for r in placed.collect() if r.doc_id == 5}) == 1
    assert place(docs.limit(0), shard_tree(3)).collect() == []
    with pytest.raises(ValueError):
        place(docs, {"region": {"rack": {"shard": (0, 0.0)}}})
    with pytest.raises(ValueError):
        add_region(shard_tree(2), "region-0", 2)


def test_slots_have_no_gaps_though_one_group_holds_most_rows(spark):
    rows = spark.range(3000, numPartitions=7).selectExpr("id as doc_id", "cast(if(id % 3 = 0, id % 5, 9) as int) as shard")
    numbered = number_rows(rows, "shard", ["doc_id"]).collect()
    for shard, count in Counter(r.shard for r in numbered).items():
        assert sorted(r.slot for r in numbered if r.shard == shard) == list(range(count))
