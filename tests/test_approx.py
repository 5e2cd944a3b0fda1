"""Approximate aggregates against exact answers computed by DuckDB."""

import os

import pytest

from reelgrid.plans import analytics
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_distinct_raters_error_bounds(spark, folder, duck_views):
    sf001 = folder
    got = {r["movieId"]: (r["rating_count"], r["approx_user_count"]) for r in analytics.approx_distinct_raters_job(spark, sf001).collect()}
    exact = duck_views(sf001).execute(
        "SELECT movieId, count(rating), count(DISTINCT userId) FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    within5 = 0
    for m, n, users in exact:
        count, approx = got[m]
        assert count == n
        if users <= 1:
            assert approx == users
        err = abs(approx - users) / max(users, 1)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_approx_monthly_distinct_users(spark, sf001, duck_views):
    got = {(r["year"], r["month"]): (r["row_count"], r["approx_user_count"]) for r in analytics.approx_monthly_distinct_users_job(spark, sf001).collect()}
    exact = duck_views(sf001).execute(
        "SELECT CAST(year(make_timestamp(timestamp * 1000000)) AS INT), CAST(month(make_timestamp(timestamp * 1000000)) AS INT), "
        "count(*), count(DISTINCT userId) FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for y, m, rows, users in exact:
        n, approx = got[(y, m)]
        assert n == rows
        assert abs(approx - users) <= max(0.15 * users, 0) or users <= 1 and approx == users


def test_approx_rating_quantiles_ranks(spark, folder, duck_views):
    sf001 = folder
    got = {r["movieId"]: r for r in analytics.approx_rating_quantiles_job(spark, sf001).collect()}
    con = duck_views(sf001)
    values = {}
    for m, r in con.execute("SELECT movieId, rating FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL").fetchall():
        values.setdefault(m, []).append(r)
    expected = {m for m, v in values.items() if len(v) >= 100}
    assert set(got) == expected
    for m in expected:
        v = sorted(values[m])
        n = len(v)
        row = got[m]
        assert row["rating_count"] == n
        for q, name in ((0.1, "p10"), (0.5, "median"), (0.9, "p90")):
            x = row[name]
            lo = v.index(x) + 1
            hi = n - v[::-1].index(x)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (m, name, x)
        assert row["p10"] <= row["median"] <= row["p90"]


def test_approx_most_rated_bounds(spark, folder, duck_views):
    sf001 = folder
    got = {r["movieId"]: r["approx_count"] for r in analytics.approx_most_rated_job(spark, sf001).collect()}
    con = duck_views(sf001)
    n = con.execute("SELECT count(*) FROM ratings WHERE movieId IS NOT NULL").fetchall()[0][0]
    counts = dict(con.execute("SELECT movieId, count(*) FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId").fetchall())
    assert 1721 in got
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.005 * n


def test_tag_near_duplicates(spark, sf001):
    rows = {r["normalized_tag"]: list(r["tag_ids"]) for r in analytics.tag_near_duplicates_job(spark, sf001).collect()}
    assert rows["christmas"] == [57, 58, 60, 69, 70]
    assert all(len(v) >= 2 for v in rows.values())


def test_tag_normalization_rules(spark):
    from reelgrid.operators.tags import tag_near_duplicates

    # Made-up tag texts: case, spacing and Unicode forms of two words.
    tags = [(1, "Noël"), (2, "noël"), (3, " NOËL "), (4, "xmas"), (5, "x  mas"), (6, "x mas"), (7, "ｘｍａｓ")]
    df = spark.createDataFrame(tags, "tagId bigint, tag string")
    got = {r["normalized_tag"]: (list(r["tag_ids"]), r["tag_count"]) for r in tag_near_duplicates(df).collect()}
    assert got == {"noël": ([1, 2, 3], 3), "x mas": ([5, 6], 2), "xmas": ([4, 7], 2)}
