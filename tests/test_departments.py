"""Departments that publish and one that reads share only the storage folder and names."""

import subprocess
import sys
from pathlib import Path

import pytest

from reelgrid.plans import seasonal, teams
from reelgrid.sources.catalog import ProductNotFound

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from reelgrid.plans.teams import PUBLISHERS, picks_from_departments, publish_department
shared, task, *more = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", shared).config("spark.sql.session.timeZone", "UTC").getOrCreate())
if task == "read":
    print("RESULT", [tuple(row) for row in picks_from_departments(spark).collect()])
else:
    for product in more[1:]:
        publish_department(spark, more[0], product, PUBLISHERS[product])
"""


def run(*arguments):
    return subprocess.run([sys.executable, "-c", APPLICATION, *map(str, arguments)], capture_output=True, text=True, timeout=300, cwd=Path(__file__).parents[1])


def test_a_later_application_reads_what_departments_published(spark, sf0001, sf001, tmp_path):
    assert run(tmp_path, "publish", sf0001, "movies", "ratings").returncode == 0
    missing = run(tmp_path, "read")
    assert missing.returncode != 0 and "'analytics' has not published 'genomes'" in missing.stderr
    # The ratings and the movies are published again, by another application.
    assert run(tmp_path, "publish", sf001, "movies", "ratings", "genomes").returncode == 0
    found = run(tmp_path, "read")
    picks = [tuple(row) for row in seasonal.seasonal_picks_job(spark, sf001).collect()]
    assert found.stdout.strip().splitlines()[-1] == f"RESULT {picks}" and picks


def test_a_product_nobody_published_is_named(spark):
    with pytest.raises(ProductNotFound, match="'nobody' has not published 'movies'"):
        teams.picks_from_departments(spark, {"movies": "nobody@example.org"})
