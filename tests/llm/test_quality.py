import random

import numpy as np

from reelgrid.llm.quality import STATISTICS, fit_quality, fit_trees, score_quality, text_statistics
from tests.llm.helpers import documents, odd_texts


def test_flat_trees_equal_a_walk_node_by_node():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(800, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = fit_trees(rows, labels, trees=30, depth=3)

    def walk(row):
        total = trees.base
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (row[feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    fresh = rng.normal(size=(300, 5))
    assert np.allclose(trees.score(fresh), [walk(row) for row in fresh])
    assert ((trees.score(fresh) > 0.5) == ((fresh[:, 0] > 0) ^ (fresh[:, 3] > 0.5))).mean() > 0.9


def test_unseen_documents_are_told_apart(spark):
    """Made-up texts: bad ones shout or repeat one word."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(rng.randrange(20, 90))).capitalize() + "."
    bad = lambda: good().upper().replace(" ", "!! ") if rng.random() < 0.5 else " ".join([word()] * rng.randrange(10, 60))
    label = [int(rng.random() < 0.7) for _ in range(600)]
    docs = documents(spark, [good() if y else bad() for y in label]).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(label[:400])] + [(None, 1), (3, None), (4, 7)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).where("doc_id >= 400").collect()
    assert sum(r.predicted == label[r.doc_id] for r in scored) / 200 > 0.95


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    trees = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = {r.score for r in score_quality(docs, trees).collect()}
    assert scores == {0.5}
    assert score_quality(docs.limit(0), trees).collect() == []
    assert text_statistics(None) == text_statistics("") and len(text_statistics("")) == len(STATISTICS)
