"""Schemas of the raw sources and contracts of the curated tables.

A contract is the expected schema of a curated table, its key columns and the
columns whose NULLs are counted before it is published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs, read with declared schemas so that a drifted source fails at the scan.
RAW_MOVIES = _schema(("movieId", T.LongType()), ("title", T.StringType()), ("genres", T.StringType()))
RAW_RATINGS = _schema(
    ("userId", T.LongType()),
    ("movieId", T.LongType()),
    ("rating", T.DoubleType()),
    ("timestamp", T.LongType()),
)
RAW_GENOME_SCORES = _schema(("movieId", T.LongType()), ("tagId", T.LongType()), ("relevance", T.DoubleType()))
RAW_GENOME_TAGS = _schema(("tagId", T.LongType()), ("tag", T.StringType()))

RAW_SCHEMAS = {
    "movies": RAW_MOVIES,
    "ratings": RAW_RATINGS,
    "genome_scores": RAW_GENOME_SCORES,
    "genome_tags": RAW_GENOME_TAGS,
}


@dataclass(frozen=True)
class Contract:
    """What a curated table promises: its schema, its key and its null-counted columns."""

    dataset: str
    table: str
    schema: T.StructType
    keys: tuple[str, ...]
    null_columns: tuple[str, ...] = ()


MOVIES_CONTRACT = Contract(
    dataset="movies",
    table="processed_movies",
    schema=_schema(
        ("movieId", T.LongType()),
        ("title", T.StringType()),
        ("genres", T.StringType()),
        ("year", T.IntegerType()),
    ),
    keys=("movieId",),
)

RATINGS_CONTRACT = Contract(
    dataset="ratings",
    table="processed_ratings",
    schema=_schema(
        ("userId", T.LongType()),
        ("movieId", T.LongType()),
        ("timestamp", T.TimestampType()),
        ("rating", T.DoubleType()),
        ("month", T.IntegerType()),
        ("year", T.IntegerType()),
    ),
    keys=("userId", "movieId", "timestamp"),
    null_columns=("userId", "movieId", "rating"),
)

GENOMES_CONTRACT = Contract(
    dataset="genomes",
    table="processed_genomes",
    schema=_schema(
        ("movieId", T.LongType()),
        ("tagId", T.LongType()),
        ("tag_names", T.StringType()),
        ("relevance", T.DoubleType()),
        ("relevance_bucket", T.StringType()),
    ),
    keys=("movieId", "tagId"),
    null_columns=("movieId", "tag_names", "relevance"),
)

CONTRACTS = (MOVIES_CONTRACT, RATINGS_CONTRACT, GENOMES_CONTRACT)
