import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("movies", "ratings", "genome_scores", "genome_tags")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelgrid-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str | None:
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else None


@pytest.fixture(scope="session")
def duck_views():
    """DuckDB connections with the raw tables of a folder registered as views."""
    import duckdb

    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in RAW_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect
