from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelgrid.llm.line_dedup import LineRuns, drop_repeated_lines
from tests.llm.helpers import documents, odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(data):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    held = defaultdict(set)
    for i, text in data:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    first = {k: min((i for i in ids if i is not None), default=None) for k, ids in held.items()}
    out = Counter()
    for i, text in data:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        out[i, "\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept)] += 1
    return out


def test_lines_stay_in_the_first_document(spark):
    shared = [f"Line number {i % 7} of many" for i in range(30)]
    texts = ["\n".join(shared[i : i + 4] + [f"own {i}", "ÉCLAIR au chocolat", ""]) for i in range(25)]
    docs = documents(spark, [*texts, *odd_texts()]).withColumnRenamed("lang", "position")
    data = [(row.doc_id, row.text) for row in docs.collect()]
    found = drop_repeated_lines(docs, batches=3)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected(data)


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_runs_hold_each_key_once_and_merge(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(k, -k, batch) for k in range(batch, batch + 3)], "h1 long, h2 long, first_doc long"))
    assert sorted((r.h1, r.first_doc) for r in runs.read().collect()) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)]
    assert [len(level) for level in runs.levels] == [1, 0, 1]


def test_batches_meet_runs_without_shuffling_them(spark):
    runs = LineRuns(spark, fanout=3)
    keys = spark.range(1000).select(F.col("id").alias("h1"), F.col("id").alias("h2"), F.lit(1).alias("first_doc"))
    for part in range(2):
        runs.add(keys.where(F.col("h1") % 3 == part).groupBy("h1", "h2").agg(F.min("first_doc").alias("first_doc")))
    unseen = runs.unseen(keys.groupBy("h1", "h2").agg(F.min("first_doc").alias("first_doc")))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange hashpartitioning") == 1
    assert unseen.count() == 333
    runs.close()
    assert runs.read() is None and not [table for table in spark.catalog.listTables() if table.name.startswith(runs.name)]
