import numpy as np
from pyspark.sql import functions as F

from reelgrid.llm import neighbours
from reelgrid.llm.neighbours import cut_graph, nearest, search


def expected(vectors, queries, k):
    ids = np.array(sorted(vectors))
    table = np.stack([vectors[i] for i in ids])
    out = {}
    for query in queries:
        apart = np.sqrt(((table - vectors[query]) ** 2).sum(axis=1))
        out[query] = [(int(ids[j]), apart[j]) for j in np.lexsort((ids, apart)) if ids[j] != query][:k]
    return out


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16)) * 2
    vectors = {i: (centres[i % 12] + rng.normal(size=16)).astype(np.float32).astype(float) for i in range(4000)}
    vectors |= {i: vectors[5] for i in range(4000, 4900)}  # one vector that is very common
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    found = search(table.where("vec_id % 100 = 0"), table, sample=2000, parts=16).collect()
    want = expected(vectors, range(0, 4900, 100), 10)
    assert len(found) == 490
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in found)
    assert hits / 490 >= 0.9
    for r in found:
        assert abs(r.score - np.sqrt(((vectors[r.vec_id] - vectors[r.query_id]) ** 2).sum())) < 1e-12
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 4500] == [5, *range(4000, 4009)]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0]), (8, [-1.0, 0.0]), (None, [1.0, 0.0]), (9, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, part int")
    assert sorted(tuple(r) for r in search(table, table).collect()) == [
        (0, 1, 1, 1.0), (0, 2, 8, 2.0), (1, 1, 0, 1.0), (1, 2, 8, 5**0.5), (8, 1, 0, 2.0), (8, 2, 1, 5**0.5),
    ]
    assert search(table.limit(0), table.limit(0)).collect() == []


def test_queries_follow_the_length_of_the_table(spark):
    """Most queries have another length than the rows."""
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(0, [0.0, 1.0]), (1, [1.0]), (2, [2.0])], table.schema)
    assert [tuple(r) for r in search(queries, table, k=1).collect()] == [(0, 1, 1, 1.0)]


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1200, 2))
    around = nearest(vectors, 8)
    part = cut_graph(around, 8)
    assert np.bincount(part, minlength=8).max() <= 1.1 * 150 + 1
    assert (part[around] == part[:, None]).mean() > 0.75


def test_clustered_vectors_need_few_parts():
    """Made-up vectors around 64 centres: the learned parts keep neighbours together, so most parts are skipped."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(64, 16))[rng.integers(0, 64, 4000)] + 0.1 * rng.normal(size=(4000, 16))
    around = neighbours.nearest(vectors, 10)
    classifier = neighbours.fit_classifier(vectors, neighbours.cut_graph(around, 32), 32)
    assert neighbours._probes(classifier, vectors, around, 0.9) <= 4


def test_sample_has_the_smallest_hashes(spark):
    rows = spark.range(20_000).selectExpr("id AS vec_id")
    expected = [row.vec_id for row in rows.orderBy(F.xxhash64("vec_id")).limit(500).collect()]
    assert neighbours.hashed_sample(rows, 20_000, 500)["vec_id"].tolist() == expected
