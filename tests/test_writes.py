"""Publishing, refresh, merges and quarantine: the laws of each write."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelgrid.contracts import RATINGS_CONTRACT
from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.operators.merge import classify_ratings, merge_into
from reelgrid.plans import publishing, refresh, seasonal
from reelgrid.sources.catalog import product_table, publish, qualified, read_product, stage, workspace_database
from reelgrid.sources.tables import read_sources
from tests.helpers import multiset


def test_publish_twice_keeps_second_snapshot(spark):
    db = workspace_database(spark, "tests_publish")
    publish(spark.createDataFrame([(1,), (2,)], "x bigint"), "snap", db)
    publish(spark.createDataFrame([(3,)], "x bigint"), "snap", db)
    assert [r[0] for r in spark.read.table(qualified("snap", db)).collect()] == [3]


def test_refresh_twice_converges(spark, sf001):
    db = workspace_database(spark, "tests_refresh")
    first = refresh.refresh(spark, sf001, owner="ada", database=db).picks.collect()
    second = refresh.refresh(spark, sf001, owner="ada", database=db).picks.collect()
    assert first == second == seasonal.seasonal_picks_job(spark, sf001).collect()
    movies = curate_movies(read_sources(spark, sf001).movies)
    assert multiset(read_product(spark, "movies", "ada", db).collect()) == multiset(movies.collect())


def test_fail_fast_publishes_nothing(spark, sf001):
    db = workspace_database(spark, "tests_fail_fast")
    marker = spark.createDataFrame([(42,)], "x bigint")
    publish(marker, product_table("ratings", "bob"), db)
    with pytest.raises(refresh.ContractViolation) as failed:
        refresh.refresh(spark, sf001, owner="bob", database=db, on_failure="raise")
    report = failed.value.report.collect()
    assert len(report) == 12 and any(r["result"] == "Fail" for r in report)
    assert [r[0] for r in read_product(spark, "ratings", "bob", db).collect()] == [42]
    assert not spark.catalog.tableExists(f"{db}.{product_table('movies', 'bob')}")


def test_ratings_by_month_prunes_partitions(spark, sf001):
    db = workspace_database(spark, "tests_months")
    ratings = curate_ratings(read_sources(spark, sf001).ratings)
    back = publishing.publish_ratings_by_month(spark, ratings, "cy", db)
    assert multiset(back.collect()) == multiset(ratings.collect())
    season = back.where((F.col("month") == 12) & (F.col("year") >= 2010))
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    expected = ratings.where((F.col("month") == 12) & (F.col("year") >= 2010))
    assert multiset(season.collect()) == multiset(expected.collect())


def _rows(spark, rows):
    return curate_ratings(spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint"))


def test_merge_is_idempotent_in_any_split(spark):
    db = workspace_database(spark, "tests_merge")
    rows = [(1, 1, 4.0, 10), (1, 1, 3.0, 10), (1, 2, 5.0, 10), (2, 1, 1.0, 20), (2, 1, 1.0, 20), (None, 1, 2.0, 5), (3, None, 2.0, 5)]
    keys = RATINGS_CONTRACT.keys
    merge_into(spark, _rows(spark, rows[:3]), "m", keys, db)
    merge_into(spark, _rows(spark, rows[3:]), "m", keys, db)
    once = spark.read.table(qualified("m", db)).collect()
    merge_into(spark, _rows(spark, rows[::-1]), "m", keys, db)
    again = spark.read.table(qualified("m", db)).collect()
    for state in (once, again):
        key_rows = sorted((r["userId"], r["movieId"], r["timestamp"]) for r in state)
        assert len(key_rows) == len(set(key_rows)) == 3
    ratings = {(r["userId"], r["movieId"]): r["rating"] for r in again}
    assert ratings[(1, 1)] in (3.0, 4.0) and ratings[(1, 2)] == 5.0 and ratings[(2, 1)] == 1.0


def test_merge_ignores_a_snapshot_that_was_never_published(spark):
    db = workspace_database(spark, "tests_swap")
    merge_into(spark, spark.createDataFrame([(1, "a")], "k bigint, v string"), "t", ["k"], db)
    stage(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), "t", db)
    merge_into(spark, spark.createDataFrame([(3, "c")], "k bigint, v string"), "t", ["k"], db)
    assert sorted(tuple(r) for r in spark.read.table(qualified("t", db)).collect()) == [(1, "a"), (3, "c")]


def test_tables_are_found_again_when_the_catalog_forgot_them(spark):
    db = workspace_database(spark, "tests_forgotten")
    publish(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t", db, partition_by=["v"])
    spark.sql(f"DROP VIEW {qualified('t', db)}")
    merge_into(spark, spark.createDataFrame([(2, "b")], "k bigint, v string"), "t", ["k"], db)
    assert sorted(tuple(r) for r in spark.read.table(qualified("t", db)).collect()) == [(1, "a"), (2, "b")]


def test_an_empty_partitioned_table_keeps_its_columns(spark):
    db = workspace_database(spark, "tests_empty")
    publish(spark.createDataFrame([], "k bigint, v string"), "t", db, partition_by=["v"])
    table = spark.read.table(qualified("t", db))
    assert table.columns == ["k", "v"] and table.count() == 0


SECOND_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from reelgrid.plans.publishing import movies_upsert_job
from reelgrid.plans.streams import streaming_curated_ratings_job
from reelgrid.sources.catalog import product_table, qualified, workspace_database
shared, source = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", shared).config("spark.sql.session.timeZone", "UTC").getOrCreate())
db = workspace_database(spark, scope=source)
found = spark.read.table(qualified(product_table("notes", "ann"), db)).count() if spark.catalog.tableExists(f"{db}.ann_processed_notes") else 0
if not found:
    from reelgrid.sources.catalog import publish_product
    publish_product(spark.range(3), "notes", "ann", db)
print("RESULT", found, movies_upsert_job(spark, source).count(), streaming_curated_ratings_job(spark, source).count())
"""


def test_a_second_application_finds_tables_and_resumes_streams(sf0001, tmp_path):
    def run():
        command = [sys.executable, "-c", SECOND_APPLICATION, str(tmp_path), sf0001]
        done = subprocess.run(command, capture_output=True, text=True, timeout=300, cwd=Path(__file__).parents[1])
        assert done.returncode == 0, done.stderr[-3000:]
        return next(line.split()[1:] for line in done.stdout.splitlines() if line.startswith("RESULT"))

    first, second = run(), run()
    assert (first[0], second[0]) == ("0", "3")
    assert first[1:] == second[1:] and int(first[2]) > 0


def test_quarantine_laws(spark):
    rows = [(1, 1, 4.0, 10)] * 3 + [(1, 1, 5.0, 10), (None, 1, 4.0, 10), (1, 1, None, 10), (1, 99, 4.0, 10), (1, 99, 4.0, 10)]
    movies = spark.createDataFrame([(1, "A", "x"), (1, "A", "x")], "movieId bigint, title string, genres string")
    out = classify_ratings(_rows(spark, rows), movies).collect()
    assert len(out) == len(rows)
    reasons = sorted((r["reason"] or "") for r in out)
    assert reasons == ["", "", "duplicate", "duplicate", "null_key", "null_rating", "unknown_movie", "unknown_movie"]
    accepted = [tuple(r)[:6] for r in out if r["status"] == "accepted"]
    assert len(accepted) == len(set(accepted)) and all(None not in a for a in accepted)


def test_quarantine_publishes_both_parts(spark, sf0001):
    from reelgrid.sources.catalog import current_owner

    rows = publishing.ratings_quarantine_job(spark, sf0001).collect()
    db, owner = workspace_database(spark, scope=sf0001), current_owner(spark)
    accepted = read_product(spark, "ratings", owner, db)
    rejected = spark.read.table(qualified(publishing.quarantine_table(owner), db))
    assert multiset(accepted.collect()) == multiset([tuple(r)[:6] for r in rows if r["status"] == "accepted"])
    assert multiset(rejected.select("reason").collect()) == multiset([(r["reason"],) for r in rows if r["status"] == "rejected"])
    plan = accepted.where("month = 12")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(" in plan and "= 12)" in plan.split("PartitionFilters")[1].split("]")[0]


def test_owner_roundtrip_name(spark, sf001):
    back = publishing.owner_product_roundtrip_job(spark, sf001)
    db = workspace_database(spark, scope=sf001)
    assert spark.catalog.tableExists(f"{db}.ann_lee_data_processed_movies")
    assert back.columns == ["movieId", "title", "genres", "year"]


def test_jobs_over_different_folders_stay_apart(spark, sf0001, sf001):
    from reelgrid.plans import streams

    small = publishing.ratings_upsert_job(spark, sf0001).count()
    keys = RATINGS_CONTRACT.keys
    expected = curate_ratings(read_sources(spark, sf001).ratings).dropna(subset=list(keys)).select(*keys).distinct().count()
    assert small > 0
    assert publishing.ratings_upsert_job(spark, sf001).count() == expected
    streamed_small = streams.streaming_curated_ratings_job(spark, sf0001).count()
    streamed = streams.streaming_curated_ratings_job(spark, sf001).count()
    assert streamed_small == read_sources(spark, sf0001).ratings.count()
    assert streamed == read_sources(spark, sf001).ratings.count()


def test_expand_counts_spreads_large_groups(spark):
    from reelgrid.operators.merge import expand_counts

    groups = spark.createDataFrame([("a", 1), ("b", 7), ("c", 23)], "v string, n bigint")
    rows = expand_counts(groups, "n", chunk=5).collect()
    got = {}
    for r in rows:
        got.setdefault(r["v"], []).append(r["copy"])
    assert {k: sorted(v) for k, v in got.items()} == {"a": [0], "b": list(range(7)), "c": list(range(23))}


def test_partitioned_merge_keeps_partitions_and_rows(spark):
    db = workspace_database(spark, "tests_partitioned_merge")
    rows = [(1, 1, 4.0, 1291161600), (1, 2, 3.0, 1293840000), (2, 1, 5.0, 1291161600)]
    keys = RATINGS_CONTRACT.keys
    merge_into(spark, _rows(spark, rows[:2]), "pm", keys, db, partition_by=("year", "month"))
    out = merge_into(spark, _rows(spark, rows[1:] + [(1, 1, 2.0, 1291161600)]), "pm", keys, db, partition_by=("year", "month"))
    got = sorted((r["userId"], r["movieId"], r["rating"]) for r in out.collect())
    assert got == [(1, 1, 2.0), (1, 2, 3.0), (2, 1, 5.0)]
    assert out.columns == list(RATINGS_CONTRACT.schema.fieldNames())
    parts = sorted({"/".join(f.split("/")[-3:-1]) for f in out.inputFiles()})
    assert parts == ["year=2010/month=12", "year=2011/month=1"]


def test_merge_drops_rows_without_a_key_that_another_writer_published(spark):
    db = workspace_database(spark, "tests_merge_after_publish")
    keys, by = RATINGS_CONTRACT.keys, ("year", "month")
    december, march = 1291161600, 1299000000
    publish(_rows(spark, [(1, 1, 4.0, december), (1, 2, 3.0, None), (None, 3, 3.0, march)]), "t", db, partition_by=by)
    for rating in (1.0, 1.5, 2.0):
        out = merge_into(spark, _rows(spark, [(2, 2, rating, march), (5, 5, 5.0, None)]), "t", keys, db, partition_by=by)
    assert sorted((r["userId"], r["movieId"], r["rating"]) for r in out.collect()) == [(1, 1, 4.0), (2, 2, 2.0)]
    plan = spark.read.table(qualified("t", db)).where("month = 12")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_failed_publish_keeps_the_earlier_snapshot(spark):
    db = workspace_database(spark, "tests_failed_publish")
    publish(spark.createDataFrame([(1,), (2,)], "x bigint"), "kept", db)
    broken = spark.range(10).selectExpr("if(id = 9, raise_error('stopped'), id) as x")
    with pytest.raises(Exception, match="stopped"):
        publish(broken, "kept", db)
    assert sorted(r.x for r in spark.read.table(qualified("kept", db)).collect()) == [1, 2]
    publish(spark.read.table(qualified("kept", db)).selectExpr("x + 1 as x"), "kept", db)
    assert sorted(r.x for r in spark.read.table(qualified("kept", db)).collect()) == [2, 3]


def test_stale_staging_table_never_replaces_a_newer_one(spark):
    db = workspace_database(spark, "tests_stale")
    stale, newer = (spark.createDataFrame([(k, v)], "k bigint, v string") for k, v in ((1, "old"), (1, "new")))
    stage(stale, "t", db)
    publish(newer, "t", db)
    merge_into(spark, spark.createDataFrame([(2, "b")], "k bigint, v string"), "t", ["k"], db)
    assert sorted(tuple(r) for r in spark.read.table(qualified("t", db)).collect()) == [(1, "new"), (2, "b")]


def test_strict_refresh_checks_the_relevance_range_first(spark, sf0001, tmp_path):
    for name in ("movies", "ratings", "genome_tags", "genome_scores"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "genome_scores":
            table = table.dropDuplicates(["movieId", "tagId"]).where("relevance is not null").selectExpr("movieId", "tagId", "if(tagId = 57, 1.5D, relevance) as relevance")
        elif name == "ratings":
            table = table.dropna().dropDuplicates(["userId", "movieId", "timestamp"])
        elif name == "movies":
            table = table.dropna().dropDuplicates(["movieId"])
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    db = workspace_database(spark, "tests_range")
    publish(spark.createDataFrame([(1,)], "x bigint"), product_table("movies", "eve"), db)
    with pytest.raises(Exception):
        refresh.refresh(spark, str(tmp_path), owner="eve", database=db, on_failure="raise")
    assert spark.read.table(qualified(product_table("movies", "eve"), db)).columns == ["x"]


def test_refresh_stores_its_report(spark, sf0001):
    db = workspace_database(spark, "tests_report")
    result = refresh.refresh(spark, sf0001, owner="dan", database=db)
    assert spark.read.table(result.tables["report"]).count() == result.report.count() > 0


def test_published_files_are_small(spark, tmp_path):
    """Times take 8 bytes and files are compressed well, whatever the session writes otherwise."""
    import glob

    import pyarrow.parquet as pq

    from reelgrid.sources.catalog import publish, snapshots, workspace_database

    database = workspace_database(spark, "storage", scope=str(tmp_path))
    before = spark.conf.get("spark.sql.parquet.compression.codec")
    publish(spark.range(9).selectExpr("id", "timestamp_seconds(id) AS at"), "times", database)
    folder = snapshots(spark, "times", database)[-1].removeprefix("file:")
    column = pq.ParquetFile(sorted(glob.glob(f"{folder}/*.parquet"))[-1]).metadata.row_group(0).column(1)
    assert (column.physical_type, column.compression) == ("INT64", "ZSTD")
    assert spark.conf.get("spark.sql.parquet.compression.codec") == before
