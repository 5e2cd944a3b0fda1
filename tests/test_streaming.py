"""Streaming jobs fed by several files in micro-batches, stopped and restarted."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.operators.seasonal import seasonal_summary
from reelgrid.sources.catalog import workspace_database
from reelgrid.sources.tables import read_sources
from reelgrid.streaming.incremental import IncrementalSeasonalSummary
from reelgrid.streaming.pipelines import (
    flag_late_arrivals,
    stream_curated_ratings,
    stream_dq_monitor,
    stream_seasonal_summary,
)
from reelgrid.streaming.source import checkpoint_location, rating_stream, run_available
from tests.helpers import multiset


def _split_feed(spark, source_dir, parts):
    """Write the raw ratings as `parts` files of consecutive rows in a new folder."""
    raw = read_sources(spark, source_dir).ratings.withColumn("__pos", F.monotonically_increasing_id())
    ordered = raw.orderBy("__pos").drop("__pos").collect()
    folder = tempfile.mkdtemp(prefix="feed-")
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        df = spark.createDataFrame(chunk, raw.drop("__pos").schema).coalesce(1)
        df.write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def _add_files(folder, names):
    """Move written part files into the watched folder, one file per name."""
    for name in names:
        src = os.path.join(folder, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f), os.path.join(folder, f"{name}.parquet"))


def test_stream_equals_batch_and_survives_restart(spark, sf001):
    feed = _split_feed(spark, sf001, 4)
    db = workspace_database(spark, "tests_stream")
    movies = curate_movies(read_sources(spark, sf001).movies)
    expected_summary = seasonal_summary(curate_ratings(read_sources(spark, sf001).ratings), movies).collect()
    expected_rows = curate_ratings(read_sources(spark, sf001).ratings).collect()

    _add_files(feed, ["part000", "part001"])
    stream_curated_ratings(spark, rating_stream(spark, feed, 1), "live_ratings", db)
    stream_seasonal_summary(spark, rating_stream(spark, feed, 1), movies, "live_summary", db)
    inc = IncrementalSeasonalSummary(spark, "inc_state", db)
    run_available(rating_stream(spark, feed, 1).writeStream.foreachBatch(inc.apply), checkpoint_location(spark, db, "inc"))
    first = inc.applied_batches()

    # Restart: two more files arrive, and the same jobs resume from their checkpoints.
    _add_files(feed, ["part002", "part003"])
    table = stream_curated_ratings(spark, rating_stream(spark, feed, 1), "live_ratings", db)
    summary = stream_seasonal_summary(spark, rating_stream(spark, feed, 1), movies, "live_summary", db)
    run_available(rating_stream(spark, feed, 1).writeStream.foreachBatch(inc.apply), checkpoint_location(spark, db, "inc"))

    assert multiset(table.collect()) == multiset(expected_rows)
    assert summary.collect() == expected_summary
    assert inc.summary(movies).collect() == expected_summary
    assert len(first) == 2 and len(inc.applied_batches()) == 4


def test_incremental_replay_does_not_double_count(spark, sf001):
    db = workspace_database(spark, "tests_replay")
    raw = read_sources(spark, sf001).ratings
    movies = curate_movies(read_sources(spark, sf001).movies)
    inc = IncrementalSeasonalSummary(spark, "replay_state", db)
    inc.apply(raw, 0)
    inc.apply(raw, 0)
    assert inc.summary(movies).collect() == seasonal_summary(curate_ratings(raw), movies).collect()


def test_dq_monitor_matches_batch_checks(spark, sf001):
    from reelgrid.contracts import RATINGS_CONTRACT
    from reelgrid.operators.quality import validate

    feed = _split_feed(spark, sf001, 3)
    _add_files(feed, ["part000", "part001", "part002"])
    db = workspace_database(spark, "tests_monitor")
    got = {(r["check_name"], r["subject"]): r["violations"] for r in stream_dq_monitor(spark, rating_stream(spark, feed, 1), "mon", db).collect()}
    batch = validate(curate_ratings(read_sources(spark, sf001).ratings), RATINGS_CONTRACT).collect()
    expected = {(r["check_name"], r["subject"]): r["violations"] for r in batch if r["check_name"] != "schema"}
    assert got == expected


def test_late_arrivals_brute_force(spark):
    # Made-up events: arrival order is list order.
    events = [(1, 1, 4.0, 1000), (1, 2, 4.0, 5000), (1, 3, 4.0, 1500), (1, 4, 4.0, 9000), (1, 5, 4.0, 8990), (1, 6, 4.0, 100)]
    df = curate_ratings(spark.createDataFrame(events, "userId bigint, movieId bigint, rating double, timestamp bigint")).coalesce(1)
    got = {r["movieId"]: r["lag_seconds"] for r in flag_late_arrivals(df, F.lit(None).cast("bigint"), 1000).collect()}
    newest, expected = None, {}
    for _, movie, _, ts in events:
        if newest is not None and ts < newest - 1000:
            expected[movie] = newest - ts
        newest = ts if newest is None else max(newest, ts)
    assert got == expected


def test_daily_counts_emit_closed_days(spark, sf001, duck_views):
    from reelgrid.streaming.pipelines import stream_daily_rating_counts

    db = workspace_database(spark, "tests_daily")
    out = stream_daily_rating_counts(spark, rating_stream(spark, f"{sf001}/ratings.parquet"), "daily", db)
    got = {(r["movieId"], r["day"]): (r["row_count"], r["rating_count"]) for r in out.collect()}
    # One micro-batch: nothing is late within it, and a day is emitted once it ends
    # at or before the watermark, the newest event time minus seven days.
    rows = duck_views(sf001).execute(
        """
        WITH r AS (SELECT movieId, rating, "timestamp" AS ts FROM ratings WHERE movieId IS NOT NULL AND "timestamp" IS NOT NULL),
        w AS (SELECT max(ts) - 7 * 86400 AS mark FROM r)
        SELECT movieId, CAST(to_timestamp((ts // 86400) * 86400) AS DATE) AS day, count(*), count(rating)
        FROM r, w WHERE (ts // 86400 + 1) * 86400 <= mark GROUP BY 1, 2
        """
    ).fetchall()
    expected = {(m, d): (n, c) for m, d, n, c in rows}
    assert got == expected


def test_dq_monitor_counts_null_keys_like_the_key_check(spark):
    from reelgrid.operators.quality import key_check

    folder = tempfile.mkdtemp(prefix="feed-")
    # Made-up events: repeated keys with NULL movie or time count as one group each.
    rows = [(1, None, 4.0, 10), (1, None, 3.0, 10), (2, 5, 4.0, None), (2, 5, 4.0, None), (None, 1, 1.0, 1), (None, 1, 1.0, 1), (3, 3, 3.0, 3)]
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "part0"))
    _add_files(folder, ["part0"])
    db = workspace_database(spark, "tests_null_keys")
    got = {(r["check_name"], r["subject"]): r["violations"] for r in stream_dq_monitor(spark, rating_stream(spark, folder), "mon", db).collect()}
    expected = key_check(curate_ratings(spark.createDataFrame(rows, schema)), ["userId", "movieId", "timestamp"]).first()["failed_rows"]
    assert got[("primary_key", "userId,movieId,timestamp")] == expected == 4


def test_late_arrivals_follow_file_arrival_order(spark):
    from reelgrid.streaming.pipelines import stream_late_arrivals

    folder = tempfile.mkdtemp(prefix="feed-")
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    # Made-up files: the first to arrive is the smallest, so size order differs from arrival order.
    files = [
        [(1, 1, 4.0, 100_000), (1, 2, 4.0, 500_000)],
        [(2, i, 3.0, 200_000 + i) for i in range(40)] + [(2, 99, 3.0, 900_000), (2, 98, 3.0, 10)],
        [(3, 7, 5.0, 300_000), (3, 8, 5.0, 899_000)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        _add_files(folder, [f"part{i}"])
        os.utime(os.path.join(folder, f"part{i}.parquet"), (1_000_000 + i * 100, 1_000_000 + i * 100))
    db = workspace_database(spark, "tests_arrival")
    got = {(r["userId"], r["movieId"]): r["lag_seconds"] for r in stream_late_arrivals(spark, rating_stream(spark, folder, with_arrival=True), "feed", db, threshold_seconds=1000).collect()}
    newest, expected = None, {}
    for rows in files:
        for u, m, _, ts in rows:
            if newest is not None and ts < newest - 1000:
                expected[(u, m)] = newest - ts
            newest = ts if newest is None else max(newest, ts)
    assert got == expected


def test_incremental_keeps_two_newest_snapshots(spark, sf001):
    db = workspace_database(spark, "tests_retention")
    raw = read_sources(spark, sf001).ratings
    movies = curate_movies(read_sources(spark, sf001).movies)
    inc = IncrementalSeasonalSummary(spark, "kept_state", db)
    years = [(1990, 2005), (2005, 2012), (2012, 2016), (2016, 2030)]
    for i, (lo, hi) in enumerate(years):
        # Consecutive slices of event time stand in for batches here.
        lo_s, hi_s = (int(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc).timestamp()) for y in (lo, hi))
        inc.apply(raw.where((F.col("timestamp") >= lo_s) & (F.col("timestamp") < hi_s)), i)
    parts = sorted({f.split("/")[-2] for f in spark.read.table(f"{db}.kept_state").inputFiles()})
    assert parts == ["batch_id=2", "batch_id=3"]
    assert inc.applied_batches() == [0, 1, 2, 3]
    dated = raw.where(F.col("timestamp").isNotNull())
    assert inc.summary(movies).collect() == seasonal_summary(curate_ratings(dated), movies).collect()


def test_daily_counts_drop_rows_that_are_too_late(spark):
    from reelgrid.streaming.pipelines import stream_daily_rating_counts

    folder = tempfile.mkdtemp(prefix="feed-")
    day = 86400
    # Made-up files, one micro-batch each: the third brings a row 39 days behind the newest event.
    files = [[(1, 1, 4.0, 10), (1, 2, 4.0, 30 * day)], [(1, 3, 4.0, 40 * day)], [(2, 1, 4.0, 20), (2, 2, 4.0, 35 * day)], [(1, 9, 4.0, 60 * day)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        _add_files(folder, [f"part{i}"])
        os.utime(os.path.join(folder, f"part{i}.parquet"), (1_000_000 + i * 100, 1_000_000 + i * 100))
    db = workspace_database(spark, "tests_too_late")
    out = stream_daily_rating_counts(spark, rating_stream(spark, folder, 1), "daily", db).collect()
    start = dt.date(1970, 1, 1)
    got = {(r["movieId"], (r["day"] - start).days): r["row_count"] for r in out}
    assert got == {(1, 0): 1, (2, 30): 1, (2, 35): 1, (3, 40): 1}


def test_state_lies_on_disk_whatever_the_session_says_by_default(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.createDataFrame([(1, 2, 3.0, 4)], "userId long, movieId long, rating double, timestamp long").write.parquet(str(tmp_path / "feed"))
    before = spark.conf.get(provider, None)
    counts = rating_stream(spark, str(tmp_path / "feed")).groupBy("movieId").count()
    run_available(counts.writeStream.outputMode("complete").foreachBatch(lambda batch, _: batch.count()), str(tmp_path / "checkpoint"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(provider, None) == before


def test_key_monitor_keeps_one_entry_per_user(spark, tmp_path):
    """Repeated keys are found over batches, with NULL equal to NULL, and the state grows with users instead of rows."""
    from reelgrid.sources.catalog import workspace_database
    from reelgrid.streaming.pipelines import stream_dq_monitor
    from reelgrid.streaming.source import checkpoint_location, rating_stream

    schema = "userId long, movieId long, rating double, timestamp long"
    first = [(user, movie, 3.0, 5) for user in (1, 2) for movie in range(40)] + [(1, None, 3.0, 5), (None, 1, 3.0, 5), (None, 1, 3.0, 5)]
    second = [(1, None, 4.0, 5), (2, 7, 1.0, 5), (2, 7, 1.0, 5), (2, 8, 1.0, None), (2, 8, 2.0, 6)]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    database = workspace_database(spark, "monitor_state", scope=str(tmp_path))
    found = stream_dq_monitor(spark, rating_stream(spark, str(tmp_path / "feed"), 1), "m", database)
    assert {row.subject: row.violations for row in found.collect()}["userId,movieId,timestamp"] == 2 + 3
    folder = checkpoint_location(spark, database, "m_failing_keys_by_user")
    assert spark.read.format("statestore").load(folder).count() == 2


def test_rows_move_without_the_path_of_their_file(spark):
    from pyspark.sql import functions as F

    from reelgrid.streaming.pipelines import flag_late_arrivals

    rows = spark.createDataFrame([("a", i, 1_000_000 - 90_000 * (i % 3)) for i in range(9)], "__file string, __row long, t long")
    batch = rows.select("__file", "__row", F.timestamp_seconds("t").alias("timestamp"))
    late = flag_late_arrivals(batch, F.lit(None).cast("bigint"), 86400, [F.col("__file")], F.col("__row"))
    assert late.count() == 6
    assert "hashpartitioning(__segment" in late._jdf.queryExecution().executedPlan().toString()
