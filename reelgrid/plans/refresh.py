"""The full refresh: build, check and publish the three curated tables, then
answer the seasonal question from the published tables.

With `on_failure="report"` failed checks are logged and kept as rows and the
run goes on. With `on_failure="raise"` every check runs on the unpublished
tables first, and if any fails nothing is written and `ContractViolation`
carries the report to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.contracts import CONTRACTS
from reelgrid.operators.quality import PASS, union_all, validate
from reelgrid.operators.seasonal import seasonal_picks
from reelgrid.plans.curation import RATINGS_PARTITIONS, curated_sources, log_report, product_name
from reelgrid.sources.catalog import (
    current_owner,
    product_table,
    promote,
    publish,
    read_product,
    shared_dir,
    stage,
    workspace_database,
)
from reelgrid.sources.tables import read_sources


def report_table(owner: str) -> str:
    """Table with the contract report of the owner's last refresh."""
    return f"{owner}_contract_report"


class ContractViolation(RuntimeError):
    """A strict refresh found failing checks; nothing was published."""

    def __init__(self, report: DataFrame, failures: int):
        super().__init__(f"{failures} contract checks failed; nothing was published")
        self.report = report
        self.failures = failures


@dataclass(frozen=True)
class RefreshResult:
    picks: DataFrame
    report: DataFrame
    tables: dict[str, str]



def _publish_together(curated: dict[str, DataFrame], owner: str, database: str, ratings_partition_by) -> dict[str, str]:
    """Write all three tables, and only then let readers see them."""
    staged = {}
    for c in CONTRACTS:
        df, parts = curated[c.dataset], tuple(ratings_partition_by) if c.dataset == "ratings" else ()
        if parts:
            # Hot months are split into several tasks and small ones merged, so each month gets a few well-sized files.
            df = df.hint("rebalance", *parts)
        staged[c.dataset] = stage(df, product_table(product_name(c), owner), database, parts)
    return {dataset: promote(snapshot) for dataset, snapshot in staged.items()}


def refresh(
    spark: SparkSession,
    source_dir: str,
    owner: str | None = None,
    database: str | None = None,
    on_failure: str = "report",
    ratings_partition_by: tuple[str, ...] = RATINGS_PARTITIONS,
    **picks_params,
) -> RefreshResult:
    """Curate, check and publish movies, ratings and tag relevance, then compute
    the seasonal picks from the published tables.

    Each run replaces the three snapshots, so a rerun (also after a stop part-way)
    converges to one current snapshot per table and returns the same picks.
    """
    if on_failure not in ("report", "raise"):
        raise ValueError("on_failure must be 'report' or 'raise'")
    owner = owner if owner is not None else current_owner(spark)
    database = database if database is not None else workspace_database(spark, scope=source_dir)
    shared_dir(spark)
    curated = curated_sources(read_sources(spark, source_dir))

    if on_failure == "raise":
        report = union_all([validate(curated[c.dataset], c) for c in CONTRACTS]).checkpoint()
        rows = log_report(report)
        failures = sum(1 for r in rows if r["result"] != PASS)
        if failures:
            raise ContractViolation(report, failures)
        # A relevance outside its range fails here, before anything is replaced.
        curated["genomes"].agg(F.max("relevance_bucket")).collect()
        names = _publish_together(curated, owner, database, ratings_partition_by)
    else:
        names = _publish_together(curated, owner, database, ratings_partition_by)
        published = {c.dataset: read_product(spark, product_name(c), owner, database) for c in CONTRACTS}
        report = union_all([validate(published[c.dataset], c) for c in CONTRACTS]).checkpoint()
        log_report(report)
    names["report"] = publish(report, report_table(owner), database)

    tables = {
        c.dataset: read_product(spark, product_name(c), owner, database).select(*c.schema.fieldNames()) for c in CONTRACTS
    }
    picks = seasonal_picks(tables["ratings"], tables["movies"], tables["genomes"], **picks_params)
    return RefreshResult(picks=picks, report=report, tables=names)


def refresh_and_recommend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the curated tables (failed checks reported) and return the seasonal picks."""
    return refresh(spark, source_dir).picks


def strict_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict refresh that raises `ContractViolation` when a check fails."""
    return refresh(spark, source_dir, on_failure="raise").picks


def refresh_fail_fast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict refresh: when any check fails, return the contract report and publish
    nothing; when all pass, return the seasonal picks."""
    try:
        return strict_refresh(spark, source_dir)
    except ContractViolation as failed:
        return failed.report
