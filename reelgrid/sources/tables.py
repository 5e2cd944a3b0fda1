"""Raw source tables, read from Parquet with their declared schemas.

Declaring the schema keeps the scan from inferring types and makes a drifted
source fail at read time. Only the columns a query uses are read: Catalyst prunes
the declared schema down to them and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelgrid.contracts import RAW_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, `<source_dir>/<name>.parquet`, with its declared schema."""
    path = os.path.join(source_dir, f"{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class Sources:
    """The four raw tables of the catalog."""

    movies: DataFrame
    ratings: DataFrame
    genome_scores: DataFrame
    genome_tags: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """All four raw tables of a source folder. Nothing is scanned until an action runs."""
    return Sources(
        movies=read_source(spark, source_dir, "movies"),
        ratings=read_source(spark, source_dir, "ratings"),
        genome_scores=read_source(spark, source_dir, "genome_scores"),
        genome_tags=read_source(spark, source_dir, "genome_tags"),
    )
