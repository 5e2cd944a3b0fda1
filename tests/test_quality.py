import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from reelgrid.contracts import RATINGS_CONTRACT
from reelgrid.operators.quality import duplicate_rows, key_check, null_counts, schema_diff, validate

KEY_CASES = [
    ([], ("Pass", 0, 0)),
    ([(1, 1), (1, 2)], ("Pass", 0, 0)),
    ([(1, 1), (1, 1), (1, 1), (2, 1)], ("Fail", 3, 0)),
    ([(1, None), (1, None)], ("Fail", 2, 2)),
    ([(None, 1), (None, 1)], ("Pass", 0, 2)),
]


@pytest.mark.parametrize("rows,expected", KEY_CASES)
def test_key_check(spark, rows, expected):
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    assert tuple(key_check(df, ["a", "b"]).first()) == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 2))), max_size=40))
def test_failed_rows_equal_duplicate_rows(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    failed = key_check(df, ["a", "b"]).first()["failed_rows"]
    dups = duplicate_rows(df, ["a", "b"]).collect()
    assert failed == len(dups)
    # Brute force: group sizes counted by the first key column.
    sizes = {}
    for a, b in rows:
        sizes[(a, b)] = sizes.get((a, b), 0) + (a is not None)
    assert failed == sum(n for n in sizes.values() if n > 1)
    for r in dups:
        assert r["key_count"] == sizes[(r["a"], r["b"])]


def test_duplicate_rows_rejects_clashing_column(spark):
    df = spark.createDataFrame([(1, 2)], "key_count bigint, b bigint")
    with pytest.raises(ValueError):
        duplicate_rows(df, ["b"])


EXPECTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


@pytest.mark.parametrize(
    "ddl,findings",
    [
        ("name string, id bigint", []),
        ("id int, name string", [("id", "type_mismatch", "bigint", "int")]),
        ("id bigint", [("name", "missing", "string", None)]),
        ("id bigint, name string, x int", [("x", "additional", None, "int")]),
        ("ID bigint, name string", [("id", "missing", "bigint", None), ("ID", "additional", None, "bigint")]),
    ],
)
def test_schema_diff(spark, ddl, findings):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.createDataFrame([], ddl)
        assert [tuple(r) for r in schema_diff(df, EXPECTED).collect()] == findings
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_schema_diff_ignores_top_level_nullability(spark):
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType())])
    df = spark.createDataFrame([(1, "a")], schema)
    assert schema_diff(df, EXPECTED).count() == 0


def test_null_counts_ignore_nan_and_empty(spark):
    df = spark.createDataFrame([(None, "", float("nan")), (1, None, 1.0), (None, "x", None)], "a bigint, s string, d double")
    got = {r["column_name"]: r["null_count"] for r in null_counts(df, ["a", "s", "d"]).collect()}
    assert got == {"a": 2, "s": 1, "d": 1}


def test_validate_report(spark):
    rows = [(1, 2, None, 3.0, 1, 2000), (1, 2, None, 3.0, 1, 2000), (None, 3, None, None, None, None)]
    df = spark.createDataFrame(rows, RATINGS_CONTRACT.schema)
    got = {(r["check_name"], r["subject"]): (r["violations"], r["result"]) for r in validate(df, RATINGS_CONTRACT).collect()}
    assert got == {
        ("null_count", "userId"): (1, "Fail"),
        ("null_count", "movieId"): (0, "Pass"),
        ("null_count", "rating"): (1, "Fail"),
        ("schema", "*"): (0, "Pass"),
        ("primary_key", "userId,movieId,timestamp"): (2, "Fail"),
    }


def test_schema_drift_is_that_of_the_files(spark, sf0001, tmp_path):
    from reelgrid.plans.quality import dq_schema_diff_job

    for name in ("movies", "ratings", "genome_scores"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet").limit(5)
        if name == "movies":
            table = table.selectExpr("cast(movieId as string) as movieId", "title", "2000 as year", "'x' as extra")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {(r.column_name, r.issue) for r in dq_schema_diff_job(spark, str(tmp_path)).where("dataset = 'movies'").collect()}
    assert found == {("movieId", "type_mismatch"), ("genres", "missing"), ("extra", "additional")}
