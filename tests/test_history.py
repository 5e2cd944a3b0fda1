"""Fair ratings, a program for a season, versions of tables and imported files, against plain computations."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelgrid.contracts import RAW_MOVIES
from reelgrid.operators.adjusted import rater_adjusted_ratings
from reelgrid.operators.changes import apply_changes, table_changes
from reelgrid.operators.curate import curate_movies, curate_ratings
from reelgrid.operators.program import season_program
from reelgrid.operators.theme_model import theme_probability
from reelgrid.plans import changes
from reelgrid.plans.changes import publish_with_changes, update_copy
from reelgrid.sources.catalog import publish, read_fresh, stage, workspace_database
from reelgrid.sources.exports import import_export
from tests.test_tastes import RATINGS, TAGS, skewed_ratings


def test_adjusted_ratings_solve_the_equations(spark):
    rows = skewed_ratings(4)
    usable = [row for row in set(rows) if None not in row]
    users, movies = sorted({r[0] for r in usable}), sorted({r[1] for r in usable})
    known = np.zeros((len(usable), len(users) + len(movies)))
    for i, (user, movie, _, _) in enumerate(usable):
        known[i, users.index(user)] = known[i, len(users) + movies.index(movie)] = 1
    rating = np.array([r[2] for r in usable])
    offsets = np.linalg.solve(known.T @ known + 10 * np.eye(known.shape[1]), known.T @ (rating - rating.mean()))
    expected = dict(zip(movies, rating.mean() + offsets[len(users) :]))
    found = rater_adjusted_ratings(spark.createDataFrame(rows, RATINGS)).collect()
    assert {r.movieId: r.adjusted_rating for r in found} == pytest.approx(expected, abs=1e-5)
    assert {r.movieId: r.rating_count for r in found} == Counter(r[1] for r in usable)
    assert rater_adjusted_ratings(spark.createDataFrame([], RATINGS)).collect() == []


def test_program_takes_the_most_new_viewers(spark):
    rng = random.Random(6)
    december, june = 1_450_000_000, 1_435_000_000
    rows = [(rng.randrange(200), int(rng.random() ** 2 * 25), rng.choice([None, 3.0]), rng.choice([december, december, june])) for _ in range(900)] + [(None, 3, 4.0, december)]
    catalog = [(i, f"Film {i} (2001)", "x") for i in range(22)] + [(3, "A film (2001)", "x")]
    tags = [(i, 1, "christmas", 0.7, "Very High") for i in range(24) if i != 5] + [(5, 1, "christmas", 0.5, "High"), (5, 2, "Christmas", 0.9, "Excellent")]
    viewers = defaultdict(set)
    for user, movie, _, time in rows:
        if user is not None and time == december and movie < 22 and movie != 5:
            viewers[movie].add(user)
    expected, reached = [], set()
    while len(expected) < 10 and (best := min(viewers, key=lambda m: (-len(viewers[m] - reached), m))) is not None and viewers[best] - reached:
        gain = len(viewers[best] - reached)
        reached |= viewers[best]
        expected.append((len(expected) + 1, best, "A film " if best == 3 else f"Film {best} ", gain, len(reached)))
    movies, scored = curate_movies(spark.createDataFrame(catalog + catalog[:4], RAW_MOVIES)), spark.createDataFrame(tags * 2, TAGS)
    found = season_program(curate_ratings(spark.createDataFrame(rows, RATINGS)), movies, scored)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == expected and len(expected) > 3
    assert season_program(curate_ratings(spark.createDataFrame([], RATINGS)), movies, scored).collect() == []


def test_changes_lead_from_one_version_to_the_next(spark):
    old = [(1, "a")] * 3 + [(2, None)] * 2 + [(None, None), (4, "d")]
    new = [(1, "a")] + [(2, None)] * 5 + [(None, None), (4, "e")]
    schema = "id long, name string"
    database = workspace_database(spark, "changes_test")
    for table in ("versions", "copy"):
        publish(spark.createDataFrame(old, schema), table, database)
    changes = publish_with_changes(spark.createDataFrame(new, schema), "versions", database)
    assert {tuple(r) for r in changes.collect()} == {(1, "a", "removed", 2), (2, None, "added", 3), (4, "d", "removed", 1), (4, "e", "added", 1)}
    count = lambda df: Counter(tuple(r) for r in df.collect())
    assert count(update_copy(spark, "copy", "versions", database)) == Counter(new) == count(read_fresh(spark, "versions", database))
    same = spark.createDataFrame(old, schema)
    assert table_changes(same, same).collect() == [] and count(apply_changes(same, table_changes(same, same))) == Counter(old)


def test_versions_are_compared_without_a_shuffle(spark, monkeypatch):
    """Zeros of both signs are equal, and so are NaN and NULL to themselves, wherever the rows lie."""
    nan = float("nan")
    old = [(i % 40, i / 4, "a" if i % 3 else None) for i in range(200)] + [(1, -0.0, "z"), (None, nan, None), (None, None, None), (7, 7.0, "gone")]
    new = old[3:200] + [(1, 0.0, "z"), (None, nan, None), (None, None, None), (7, 7.5, "come"), (7, 7.5, "come")]
    schema, database = "id long, value double, name string", workspace_database(spark, "buckets_test")
    plans = []
    monkeypatch.setattr(changes, "MOST_ROWS", 50)
    monkeypatch.setattr(changes, "stage", lambda df, *a, **b: (plans.append(df._jdf.queryExecution().executedPlan().toString()), stage(df, *a, **b))[1])
    for table in ("versions", "copy"):
        changes.publish_version(spark.createDataFrame(old, schema).repartition(3), table, database)
    listed = changes.publish_with_changes(spark.createDataFrame(new, schema).repartition(5), "versions", database)
    gone = [*old[:3], old[-1]]
    assert Counter(map(tuple, listed.collect())) == Counter([(*row, "removed", 1) for row in gone] + [(7, 7.5, "come", "added", 2)])
    text = lambda df: Counter(str((r[0], r[1] if r[1] is None else r[1] + 0.0, r[2])) for r in df)
    assert text(changes.update_copy(spark, "copy", "versions", database).collect()) == text(new)
    compared = plans[3:]
    assert len(compared) == 2 and all("HashAggregate" in plan and "Exchange hashpartitioning" not in plan for plan in compared)
    assert not [t.name for t in spark.catalog.listTables(database) if t.name.startswith("buckets_")]


def test_import_keeps_texts_and_sets_damaged_records_aside(spark, tmp_path):
    """The files are made up, with texts that a careless reader would change."""
    texts = ["", " spaced ", 'a "quoted" word', "a,b", "back\\slash \\", "two\nlines", "carriage\r\nreturn\r", "é \U0001f384", "#", '"', '\\"', "null", "\n"]
    quoted = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    rows = [(i, text, texts[-i]) for i, text in enumerate(texts)] + [(50, None, ""), (51, "", None), (52, None, None), (52, None, None)]
    damaged = [f'{60 + i},{quoted(text)}' for i, text in enumerate([*texts, None])] + ['x7,"a","b"']
    lines = [f"{i},{quoted(title)},{quoted(genres)}" for i, title, genres in rows]
    for name, part in (("a.csv", lines + damaged[::2]), ("b.csv", damaged[1::2]), ("c.csv", [])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            file.write("\n".join(["movieId,title,genres", *part]) + "\n")
    database = workspace_database(spark, "imports_test")
    found = [tuple(r) for r in import_export(spark, os.fspath(tmp_path), RAW_MOVIES, "films", database).collect()]
    assert Counter(found) == Counter([(*row, None) for row in rows] + [(None, None, None, record) for record in damaged])
    assert Counter(map(tuple, read_fresh(spark, "films", database).collect())) == Counter(rows)
    assert Counter(r.bad_record for r in read_fresh(spark, "films_damaged", database).collect()) == Counter(damaged)


def test_theme_movies_are_found_without_their_own_scores(spark):
    """Made-up movies: each third one belongs to the theme and is mostly rated in December."""
    december, june = 1_450_000_000, 1_435_000_000
    rows = [(user, movie, 3.0, december if user % 20 < (9 if movie % 3 == 0 else 2) else june) for movie in range(60) for user in range(100)] + [(1, 77, 3.0, june)]
    ratings, movies = curate_ratings(spark.createDataFrame(rows, RATINGS)), spark.range(80).withColumnRenamed("id", "movieId")
    tags = [(movie, 1, "christmas", 0.8 if movie % 3 == 0 else 0.1, "") for movie in range(40)]
    chances = lambda scored: {r.movieId: (r.relevance, r.probability) for r in theme_probability(ratings, movies, spark.createDataFrame(scored, TAGS)).collect()}
    found = chances(tags)
    assert set(found) == set(range(60)) and all((chance > 0.5) == (movie % 3 == 0) for movie, (_, chance) in found.items())
    assert found[3][0] == 0.8 and found[50][0] is None
    again = chances([(m, t, name, 0.1 if m == 3 else value, b) for m, t, name, value, b in tags if m != 4])
    assert again[3] == (0.1, pytest.approx(found[3][1])) and again[4] == (None, pytest.approx(found[4][1]))
    assert {chance for _, chance in chances([(1, 1, "other", 0.5, "")]).values()} == {0.0}
