import random
import re
from collections import Counter

import numpy as np
import pytest

from reelgrid.llm.near_duplicates import SCREEN_WORDS, Bands, keep_one_per_group, link_documents, screen
from reelgrid.operators.components import components
from tests.llm.helpers import documents, odd_texts, rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(data, n, percent):
    """Every pair compared."""
    sets = [(i, grams(text, n)) for i, text in data]
    group = {i: i for i, _ in data if i is not None}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if a is not None and b is not None and x and y and group[a] > group[b] and 100 * len(x & y) >= percent * len(x | y):
                    group[a], changed = group[b], True
    return Counter((i, len(s), group.get(i)) for i, s in sets)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs_compared(spark, n, percent):
    docs = documents(spark, odd_texts())
    data = [(row.doc_id, row.text) for row in docs.collect()]
    assert Counter(rows(link_documents(docs, n, percent))) == expected(data, n, percent)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert rows(link_documents(docs)) == []
    assert keep_one_per_group(docs).columns == docs.columns


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    data = [(row.doc_id, row.text) for row in docs.collect()]
    groups = {component for _, _, component in expected(data, 5, 80) if component is not None}
    kept = keep_one_per_group(docs.withColumnRenamed("lang", "node"))
    assert "node" in kept.columns
    ids = [row.doc_id for row in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups)
    assert ids.count(None) == 2


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_lane(percent):
    """The largest allowed difference still leaves an equal lane, at any size."""
    rng, bands = np.random.default_rng(3), Bands(percent)
    for size in [2, 5, 9, 10, 19, 20, 31, 64, 150, 333, 1000, 5000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            change = rng.integers(0, size // 2 + 1)
            b = np.unique(np.concatenate([a[change:], rng.integers(0, 2**63, rng.integers(0, size // 2 + 1), dtype=np.uint64)]))
            common = len(np.intersect1d(a, b))
            if 100 * common >= percent * (len(a) + len(b) - common) and len(b):
                assert np.intersect1d(bands.keys(a), bands.keys(b)).size


def test_components_follow_long_paths(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    path = list(zip(order, order[1:], strict=False)) + [(100, 101), (102, 101)]
    found = dict(rows(components(spark.createDataFrame(path, "a long, b long"))))
    assert found == {i: 0 for i in range(1, 60)} | {101: 100, 102: 100}


def test_sketches_bound_the_difference():
    """Also of sets whose sketches have different lengths, after the longer one is folded."""
    rng = np.random.default_rng(5)
    for size, change in [(500, 20), (520, 40), (1_030, 90), (5_000, 300)]:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(a[change:])
        x, y = screen(a), screen(b)
        while len(x) > len(y):
            x = x[: len(x) // 2] ^ x[len(x) // 2 :]
        apart = sum(int(word).bit_count() for word in (x ^ y).view(np.uint64))
        assert len(screen(a)) >= max(SCREEN_WORDS, len(a) // 64) and change * 0.7 <= apart <= change


def test_filled_in_forms_are_told_apart(spark):
    """Made-up forms: 1,500 with one text and different fillings, of which every tenth has a near copy."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    fixed = [word() for _ in range(60)]
    texts = []
    for i in range(1_500):
        filled = [word() for _ in range(40)]
        texts.append(" ".join([*fixed[:30], *filled, *fixed[30:]]))
        if i % 10 == 0:
            texts.append(" ".join([*fixed[:30], *filled, *fixed[30:], word()]))
    groups = Counter(row.component_id for row in link_documents(documents(spark, texts)).collect())
    assert Counter(groups.values()) == {1: 1_350, 2: 150}
