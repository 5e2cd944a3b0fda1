import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from reelgrid.llm.importance import rank_by_importance, resample
from tests.llm.helpers import documents, odd_texts, rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def grams(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    return words, [" ".join(words[i : i + size]) for size in range(1, n + 1) for i in range(len(words) - size + 1)]


def expected(data, target, n, buckets, percent, min_words, seed):
    """Every n-gram counted and weighed by itself."""
    bucket = lambda gram: crc32(gram.encode()) % buckets
    own, wanted = (Counter(bucket(g) for text in texts for g in grams(text, n)[1]) for texts in ([t for _, t in data], target))
    s, t = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t)))
    out = []
    for doc_id, text in data:
        words, found = grams(text, n)
        weight = sum(gain(bucket(g)) for g in found)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= min_words))
    order = sorted((row for row in out if row[4]), key=lambda row: (-row[3], row[0] is not None, row[0]))
    drawn = order[: len(order) * percent // 100]
    ranks = {}
    for rank, row in enumerate(drawn, 1):
        ranks.setdefault(row, []).append(rank)
    return Counter((*row[:4], ranks[row].pop() if ranks.get(row) else None) for row in out)


@pytest.mark.parametrize("n", [1, 3])
def test_ranks_equal_a_plain_count(spark, n):
    docs = documents(spark, odd_texts()).withColumnRenamed("lang", "score")
    target = ["alpha3 BETA7 gamma1 délta2", None, "", "the the the; of--and"]
    benchmark = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id int, text string")
    found = rank_by_importance(docs, benchmark, 30, n=n, buckets=500, min_words=20, seed=7)
    assert Counter(rows(found)) == expected([(row.doc_id, row.text) for row in docs.collect()], target, n, 500, 30, 20, 7)


def test_documents_like_the_target_are_drawn(spark):
    """Made-up texts: every fifth one is about ships, and so is the target."""
    ships = lambda i: f"the captain sailed ship {i} out of the harbour " * 6
    farms = lambda i: f"a farmer took cow {i} to market in the village " * 6
    docs = documents(spark, [ships(i) if i % 5 == 0 else farms(i) for i in range(200)])
    drawn = resample(docs, spark.createDataFrame([(ships(900) * 20,)], "text string"), percent=20)
    assert drawn.columns == docs.columns
    assert sorted(row.doc_id for row in drawn.collect()) == list(range(0, 200, 5))


def test_empty_tables(spark):
    docs, none = documents(spark, ["word " * 30, None]), spark.createDataFrame([], "text string")
    assert [row.rank for row in rank_by_importance(docs, none, 50).collect()] == [None, None]
    assert rows(rank_by_importance(docs.limit(0), docs)) == []
