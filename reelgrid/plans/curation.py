"""Curation jobs: build a curated table, check it against its contract, publish it.

Checks run on the published table, read back from storage, so each check
scans only the columns it needs instead of recomputing the curation. A failed
check is logged and kept as report rows; it stops nothing unless the strict
refresh in `reelgrid.plans.refresh` is used.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelgrid.contracts import GENOMES_CONTRACT, MOVIES_CONTRACT, RATINGS_CONTRACT, Contract
from reelgrid.operators.curate import curate_movies, curate_ratings, curate_tags
from reelgrid.operators.quality import validate
from reelgrid.sources.catalog import current_owner, publish_product, read_product, workspace_database
from reelgrid.sources.tables import Sources, read_sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Published:
    """A published curated table and its contract report."""

    table: DataFrame
    report: DataFrame
    name: str


def product_name(contract: Contract) -> str:
    return contract.table.removeprefix("processed_")


def log_report(report: DataFrame) -> list:
    """Collect a (small) contract report and log every failing row."""
    rows = report.collect()
    for r in rows:
        level = logging.WARNING if r["result"] != "Pass" else logging.INFO
        log.log(level, "%s %s %s: %s violations (%s)", r["dataset"], r["check_name"], r["subject"], r["violations"], r["result"])
    return rows


def publish_checked(
    spark: SparkSession,
    curated: DataFrame,
    contract: Contract,
    owner: str | None = None,
    database: str | None = None,
    partition_by: tuple[str, ...] = (),
    scope: str | None = None,
) -> Published:
    """Publish `curated` as `<owner>_processed_<name>`, then check the stored table."""
    owner = owner if owner is not None else current_owner(spark)
    database = database if database is not None else workspace_database(spark, scope=scope)
    name = product_name(contract)
    if partition_by:
        # Rebalance by the partition columns: hot partitions are split over several
        # tasks and small ones merged, so each gets a few well-sized files.
        curated = curated.hint("rebalance", *partition_by)
    publish_product(curated, name, owner, database, partition_by)
    table = read_product(spark, name, owner, database).select(*contract.schema.fieldNames())
    report = validate(table, contract)
    log_report(report)
    return Published(table=table, report=report, name=name)


def curated_sources(sources: Sources) -> dict[str, DataFrame]:
    """The three curated tables of a set of raw sources, keyed by dataset name."""
    return {
        "movies": curate_movies(sources.movies),
        "ratings": curate_ratings(sources.ratings),
        "genomes": curate_tags(sources.genome_scores, sources.genome_tags),
    }


def curated_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the catalog, publish `<owner>_processed_movies`, check it, return it."""
    sources = read_sources(spark, source_dir)
    return publish_checked(spark, curate_movies(sources.movies), MOVIES_CONTRACT, scope=source_dir).table


# The published ratings table is partitioned by event year and month, so seasonal
# questions read only the partitions of their months.
RATINGS_PARTITIONS = ("year", "month")


def curated_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate rating events, publish `<owner>_processed_ratings` partitioned by event
    year and month, check it, return it."""
    sources = read_sources(spark, source_dir)
    curated = curate_ratings(sources.ratings)
    return publish_checked(spark, curated, RATINGS_CONTRACT, partition_by=RATINGS_PARTITIONS, scope=source_dir).table


def curated_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate tag relevance, publish `<owner>_processed_genomes`, check it, return it."""
    sources = read_sources(spark, source_dir)
    curated = curate_tags(sources.genome_scores, sources.genome_tags)
    return publish_checked(spark, curated, GENOMES_CONTRACT, scope=source_dir).table


# DuckDB SQL of the three curations over the raw tables, used to test the jobs.
CURATED_MOVIES_SQL = r"""
SELECT movieId,
       regexp_replace(stripped, '\(.*\)', '', 'g') AS title,
       genres,
       TRY_CAST(NULLIF(regexp_extract(stripped, '\((\d{4})\)\n?$', 1), '') AS INTEGER) AS year
FROM (SELECT movieId, regexp_replace(title, '\([a-zA-Z]+\)', '', 'g') AS stripped, genres FROM movies)
"""

CURATED_RATINGS_SQL = r"""
SELECT userId, movieId, make_timestamp("timestamp" * 1000000) AS "timestamp", rating,
       CAST(month(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS month,
       CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year
FROM ratings
"""

CURATED_TAGS_SQL = r"""
SELECT s.movieId, s.tagId, t.tag AS tag_names, s.relevance,
       CASE WHEN s.relevance IS NULL THEN 'Unknown'
            WHEN s.relevance < 0.2 THEN 'Low'
            WHEN s.relevance < 0.4 THEN 'Moderate'
            WHEN s.relevance < 0.6 THEN 'High'
            WHEN s.relevance < 0.8 THEN 'Very High'
            ELSE 'Excellent' END AS relevance_bucket
FROM genome_scores s JOIN genome_tags t ON s.tagId = t.tagId
"""
