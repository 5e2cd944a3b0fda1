import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelgrid.functions.binning import bucket_index, relevance_bucket
from reelgrid.functions.events import event_time
from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.sources.catalog import owner_prefix

TITLE_CASES = [
    ("Home Alone (1990)", "Home Alone ", 1990),
    ("Twelve Monkeys (a.k.a. 12 Monkeys) (1995)", "Twelve Monkeys ", 1995),
    ("North (Redux) Star (2001)", "North  Star ", 2001),
    ("North (New Cut) Star (2001)", "North ", 2001),
    ("(40) Winters (2009)", "", 2009),
    ("Frost (1995) ", "Frost  ", None),
    ("Frost (1999) (TV)", "Frost  ", None),
    ("Frost (1999)(TV)", "Frost ", 1999),
    ("Frost (2007-2009)", "Frost ", None),
    ("Frost", "Frost", None),
    ("Frost (2001)\n", "Frost \n", 2001),
    ("Frost （2001）", "Frost （2001）", None),
    ("", "", None),
    (None, None, None),
]


def test_curate_movies_titles(spark):
    rows = [(i, t, "Drama") for i, (t, _, _) in enumerate(TITLE_CASES)]
    df = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    out = {r["movieId"]: (r["title"], r["year"]) for r in curate_movies(df).collect()}
    for i, (_, title, year) in enumerate(TITLE_CASES):
        assert out[i] == (title, year), TITLE_CASES[i]


def test_curate_movies_schema_and_rows(spark):
    df = spark.createDataFrame([(1, "A (2000)", "x"), (1, "A (2000)", "x")], "movieId bigint, title string, genres string")
    out = curate_movies(df)
    assert out.columns == ["movieId", "title", "genres", "year"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "string", "int"]
    assert out.count() == 2


@pytest.mark.parametrize(
    "value,label",
    [(0.0, "Low"), (0.19, "Low"), (0.2, "Moderate"), (0.39, "Moderate"), (0.4, "High"), (0.59, "High"),
     (0.59999, "High"), (0.6, "Very High"), (0.79, "Very High"), (0.8, "Excellent"), (1.0, "Excellent"), (None, "Unknown")],
)
def test_relevance_labels(spark, value, label):
    df = spark.createDataFrame([(value,)], "r double")
    assert df.select(relevance_bucket("r")).first()[0] == label


@pytest.mark.parametrize("value", [float("nan"), -0.01, 1.01])
def test_relevance_outside_range_fails(spark, value):
    df = spark.createDataFrame([(value,)], "r double")
    with pytest.raises(Exception):
        df.select(relevance_bucket("r")).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=30))
def test_bucket_index_agrees_with_bucketizer(spark, values):
    from pyspark.ml.feature import Bucketizer

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, r double")
    ours = {r["id"]: r["b"] for r in df.select("id", bucket_index("r").alias("b")).collect()}
    bz = Bucketizer(splits=[0.0, 0.2, 0.4, 0.6, 0.8, 1.0], inputCol="r", outputCol="b").transform(df)
    for r in bz.collect():
        assert ours[r["id"]] == int(r["b"])


EPOCH_CASES = [
    (1262303999, dt.datetime(2009, 12, 31, 23, 59, 59), 12, 2009),
    (1291161599, dt.datetime(2010, 11, 30, 23, 59, 59), 11, 2010),
    (1291161600, dt.datetime(2010, 12, 1, 0, 0, 0), 12, 2010),
    (1293839999, dt.datetime(2010, 12, 31, 23, 59, 59), 12, 2010),
    (1293840000, dt.datetime(2011, 1, 1, 0, 0, 0), 1, 2011),
]


def test_curate_ratings_event_time(spark):
    rows = [(1, 2, 4.0, ts) for ts, _, _, _ in EPOCH_CASES] + [(1, 2, None, None)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    out = curate_ratings(df)
    assert out.columns == ["userId", "movieId", "timestamp", "rating", "month", "year"]
    got = out.select(F.unix_seconds("timestamp").alias("s"), "month", "year").collect()
    expected = [(ts, m, y) for ts, _, m, y in EPOCH_CASES] + [(None, None, None)]
    assert [tuple(r) for r in got] == expected


def test_calendar_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1, 2, 4.0, 1291161600)], "userId bigint, movieId bigint, rating double, timestamp bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = curate_ratings(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["month"], r["year"]) == (12, 2010)


# Made-up user names.
@pytest.mark.parametrize(
    "user,prefix",
    [("ada.b.king@example.org", "ada_b_king"), ("root", "root"), ("ada-king@example.org", "ada_king"),
     ("ann.lee-data@example.org", "ann_lee_data"), ("a@b@c", "a")],
)
def test_owner_prefix(user, prefix):
    assert owner_prefix(user) == prefix


def test_no_python_udf_in_curation(spark, sf001):
    from reelgrid.plans.seasonal import seasonal_picks_job

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = seasonal_picks_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # December 2010 as a range of raw epoch seconds reaches the Parquet scan.
    assert "GreaterThanOrEqual(timestamp,1291161600)" in plan and "LessThan(timestamp,1293840000)" in plan


def test_event_time_accepts_strings_and_timestamps(spark):
    strings = spark.createDataFrame([("2010-12-01 00:00:00",), ("not a time",), (None,)], "timestamp string")
    got = curate_ratings(
        strings.selectExpr("1L AS userId", "2L AS movieId", "4.0D AS rating", "timestamp")
    ).select(F.unix_seconds("timestamp").alias("s"), "month", "year").collect()
    assert [tuple(r) for r in got] == [(1291161600, 12, 2010), (None, None, None), (None, None, None)]
    stamps = spark.createDataFrame([(dt.datetime(2010, 12, 1, 0, 0, 0),)], "timestamp timestamp")
    r = curate_ratings(stamps.selectExpr("1L AS userId", "2L AS movieId", "4.0D AS rating", "timestamp")).first()
    assert (r["month"], r["year"]) == (12, 2010)


def test_trimmed_titles(spark):
    from reelgrid.functions.titles import strip_parenthetical

    df = spark.createDataFrame([("Home Alone (1990)",), ("  Frost (TV) ",)], "title string")
    assert [r[0] for r in df.select(strip_parenthetical("title", trim=True)).collect()] == ["Home Alone", "Frost"]


def _python_curation(title):
    """The title rules written with Python's re, whose semantics match Java's for these patterns."""
    import re

    if title is None:
        return None, None
    stripped = re.sub(r"\([a-zA-Z]+\)", "", title)
    m = re.search(r"\(([0-9]{4})\)$", stripped)
    year = int(m.group(1)) if m else None
    return re.sub(r"\(.*\)", "", stripped), year


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="()19a bTV-.\n", max_size=24), min_size=1, max_size=25))
def test_title_rules_match_python_regex(spark, titles):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)], "movieId bigint, title string, genres string")
    got = {r["movieId"]: (r["title"], r["year"]) for r in curate_movies(df).collect()}
    for i, t in enumerate(titles):
        assert got[i] == _python_curation(t), repr(t)


def test_wall_clock_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("SELECT TIMESTAMP_NTZ'2010-12-01 00:00:00' AS t")
        assert row.select(F.unix_seconds(event_time("t", row.schema["t"].dataType))).first()[0] == 1291161600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
