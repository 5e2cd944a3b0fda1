import math
from collections import Counter

from reelgrid.llm.mixture import mix_sources, repetition_rates, tempered_weights
from tests.llm.helpers import documents, odd_texts


def test_sources_reach_their_target_shares(spark):
    docs = documents(spark, [f"text {i:05}" for i in range(9000)], source=lambda i: "big" if i % 10 else "small")
    targets = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 0.0)], "source string, weight double")
    mixed = mix_sources(docs, targets, epochs=2.0).collect()
    count = Counter(r.source for r in mixed)
    assert abs(count["big"] - 9000) < 400 and abs(count["small"] - 9000) < 400
    copies = Counter(Counter(r.doc_id for r in mixed if r.source == "small").values())
    assert abs(sum(copies.values()) - 900) < 5 and abs(copies[10] / 900 - math.exp(-10) * 10**10 / math.factorial(10)) < 0.05
    assert [r.order_key for r in mixed] != sorted(r.doc_id for r in mixed)
    assert {tuple(r) for r in mixed} == {tuple(r) for r in mix_sources(docs.repartition(5), targets, epochs=2.0).collect()}


def test_distribution_is_poisson(spark):
    docs = documents(spark, ["abcd"] * 4)
    row = repetition_rates(docs, spark.createDataFrame([("s0", 1.0)], "source string, weight double")).where("source = 's0'").first()
    assert row.rate == 2.0 and row.draws == 1
    assert all(abs(row.sums[k] - sum(math.exp(-2) * 2**i / math.factorial(i) for i in range(k + 1))) < 1e-12 for k in range(30))


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(), source=lambda i: None if i % 2 else "s").withColumnRenamed("lang", "copy")
    mixed = mix_sources(docs, tempered_weights(docs), epochs=3.0)
    assert mixed.columns == ["doc_id", "text", "source", "n_chars", "copy", "order_key"]
    assert {r.source for r in mixed.select("source").distinct().collect()} == {None, "s"}
    assert mix_sources(docs.limit(0), tempered_weights(docs)).collect() == []
