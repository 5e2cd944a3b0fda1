"""Jobs whose result has no SQL statement, checked against brute force in numpy or Python."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelgrid.operators.curate import curate_movies
from reelgrid.plans import publishing, quality, streams
from reelgrid.sources.tables import read_sources
from tests.conftest import data_root


def _folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def test_schema_drift_of_raw_tables(spark, sf001):
    got = sorted(tuple(r) for r in quality.dq_schema_diff_job(spark, sf001).collect())
    assert got == sorted([
        ("movies", "year", "missing", "int", None),
        ("ratings", "timestamp", "type_mismatch", "timestamp", "bigint"),
        ("ratings", "month", "missing", "int", None),
        ("ratings", "year", "missing", "int", None),
        ("genomes", "tag_names", "missing", "string", None),
        ("genomes", "relevance_bucket", "missing", "string", None),
    ])


def test_movies_upsert_laws(spark, sf001):
    merged = {r["movieId"]: tuple(r) for r in publishing.movies_upsert_job(spark, sf001).collect()}
    versions = {}
    for r in curate_movies(read_sources(spark, sf001).movies).collect():
        versions.setdefault(r["movieId"], set()).add(tuple(r))
    assert set(merged) == set(versions)
    for movie, options in versions.items():
        assert merged[movie] in options
    again = publishing.movies_upsert_job(spark, sf001).collect()
    assert len(again) == len(merged)


def _unit_vectors(folder):
    tags = sorted(pq.read_table(f"{folder}/genome_tags.parquet").column("tagId").to_pylist())
    pos = {t: i for i, t in enumerate(tags)}
    scores = pq.read_table(f"{folder}/genome_scores.parquet").to_pylist()
    rows = {}
    for r in scores:
        if r["relevance"] is not None and r["tagId"] in pos:
            rows.setdefault(r["movieId"], {})[pos[r["tagId"]]] = r["relevance"]
    ids = sorted(rows)
    x = np.zeros((len(ids), len(tags)))
    for i, m in enumerate(ids):
        for j, v in rows[m].items():
            x[i, j] = v
    keep = np.linalg.norm(x, axis=1) > 0
    ids, x = np.array(ids)[keep], x[keep]
    return ids, x / np.linalg.norm(x, axis=1)[:, None]


def _exact_neighbours(ids, x, k=10):
    sims = x @ x.T
    out = {}
    for i, m in enumerate(ids):
        order = sorted((-sims[i, j], ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[int(m)] = [(int(o), -s) for s, o in order]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_running_maximum(spark, folder):
    folder = _folder(folder)
    table = pq.read_table(f"{folder}/ratings.parquet").to_pylist()
    newest, expected = None, 0
    for r in table:
        ts = r["timestamp"]
        if ts is None:
            continue
        if newest is not None and ts < newest - 86400:
            expected += 1
        newest = ts if newest is None else max(newest, ts)
    assert streams.streaming_late_arrivals_job(spark, folder).count() == expected
