"""Departments publish their tables under their own names; others find them by owner and product.

Publishers and readers share nothing but the storage folder, the users' names and the
products' names, so they can be separate applications.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelgrid.operators.seasonal import seasonal_picks
from reelgrid.plans.curation import RATINGS_PARTITIONS, curated_sources
from reelgrid.sources.catalog import owner_prefix, publish_product, read_product, workspace_database
from reelgrid.sources.tables import read_sources

# Which user publishes each product.
PUBLISHERS = {"movies": "commercial@example.org", "ratings": "ratings@example.org", "genomes": "analytics@example.org"}


def products_database(spark: SparkSession) -> str:
    """The database of products that departments share, the same for every application on one shared folder."""
    return workspace_database(spark, "products")


def publish_department(spark: SparkSession, source_dir: str, product: str, user: str) -> str:
    """Curate one product from the raw tables and publish it under the user's name, replacing any earlier version."""
    curated = curated_sources(read_sources(spark, source_dir))[product]
    parts = RATINGS_PARTITIONS if product == "ratings" else ()
    if parts:
        curated = curated.hint("rebalance", *parts)
    return publish_product(curated, product, owner_prefix(user), products_database(spark), parts)


def picks_from_departments(spark: SparkSession, publishers: Mapping[str, str] = PUBLISHERS, **parameters) -> DataFrame:
    """The seasonal picks, from the newest complete version of each department's product.

    Raises `ProductNotFound`, which names owner and product, when one was never published.
    """
    database = products_database(spark)
    tables = {product: read_product(spark, product, owner_prefix(user), database) for product, user in publishers.items()}
    return seasonal_picks(tables["ratings"], tables["movies"], tables["genomes"], **parameters)


def cross_team_picks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three products, each by its own department, and answer the seasonal question from what is published."""
    for product, user in PUBLISHERS.items():
        publish_department(spark, source_dir, product, user)
    return picks_from_departments(spark)
