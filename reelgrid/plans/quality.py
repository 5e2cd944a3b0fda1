"""Data-quality jobs over the curated tables, with findings returned as rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.contracts import CONTRACTS, GENOMES_CONTRACT, MOVIES_CONTRACT, RATINGS_CONTRACT
from reelgrid.operators.quality import duplicate_rows, key_check, null_counts, null_rows, schema_diff, union_all, validate
from reelgrid.plans.curation import CURATED_MOVIES_SQL, CURATED_RATINGS_SQL, CURATED_TAGS_SQL, curated_sources
from reelgrid.sources.tables import read_sources


def dq_null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the contract columns of curated ratings and curated tag relevance."""
    curated = curated_sources(read_sources(spark, source_dir))
    parts = [
        null_counts(curated[c.dataset], c.null_columns).select(F.lit(c.dataset).alias("dataset"), "*")
        for c in (RATINGS_CONTRACT, GENOMES_CONTRACT)
    ]
    return union_all(parts)


def dq_schema_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema drift of each raw table against the contract of the curated table it feeds."""
    files = {"movies": "movies", "ratings": "ratings", "genomes": "genome_scores"}
    # The schema that the files have, not the one declared for them.
    raw = {name: spark.read.parquet(os.path.join(source_dir, f"{file}.parquet")) for name, file in files.items()}
    parts = [schema_diff(raw[c.dataset], c.schema).select(F.lit(c.dataset).alias("dataset"), "*") for c in CONTRACTS]
    return union_all(parts)


def dq_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key check of each curated table: result, failed rows, rows with a NULL key."""
    curated = curated_sources(read_sources(spark, source_dir))
    parts = [key_check(curated[c.dataset], c.keys).select(F.lit(c.dataset).alias("dataset"), "*") for c in CONTRACTS]
    return union_all(parts)


def dq_contract_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, schema and key checks of the three curated tables as one report."""
    curated = curated_sources(read_sources(spark, source_dir))
    return union_all([validate(curated[c.dataset], c) for c in CONTRACTS])


def duplicate_key_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rating rows that break the key (userId, movieId, timestamp), with group size."""
    curated = curated_sources(read_sources(spark, source_dir))
    return duplicate_rows(curated["ratings"], RATINGS_CONTRACT.keys)


def ratings_with_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rating rows with a NULL user, movie or rating."""
    curated = curated_sources(read_sources(spark, source_dir))
    return null_rows(curated["ratings"], RATINGS_CONTRACT.null_columns)


# DuckDB SQL of the null counts of curated ratings and curated tag relevance.
DQ_NULL_COUNTS_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL}), ct AS ({CURATED_TAGS_SQL})
SELECT 'ratings' AS dataset, 'userId' AS column_name, CAST(count(*) FILTER (WHERE userId IS NULL) AS BIGINT) AS null_count FROM cr
UNION ALL SELECT 'ratings', 'movieId', CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) FROM cr
UNION ALL SELECT 'ratings', 'rating', CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) FROM cr
UNION ALL SELECT 'genomes', 'movieId', CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) FROM ct
UNION ALL SELECT 'genomes', 'tag_names', CAST(count(*) FILTER (WHERE tag_names IS NULL) AS BIGINT) FROM ct
UNION ALL SELECT 'genomes', 'relevance', CAST(count(*) FILTER (WHERE relevance IS NULL) AS BIGINT) FROM ct
"""


def _key_check_sql(dataset: str, source: str, keys: tuple[str, ...]) -> str:
    cols = ", ".join(f'"{k}"' for k in keys)
    any_null = " OR ".join(f'"{k}" IS NULL' for k in keys)
    return f"""
SELECT '{dataset}' AS dataset,
       CASE WHEN coalesce(sum(CASE WHEN n > 1 THEN n END), 0) = 0 THEN 'Pass' ELSE 'Fail' END AS result,
       CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS failed_rows,
       CAST(coalesce(sum(CASE WHEN has_null THEN rows_ END), 0) AS BIGINT) AS null_key_rows
FROM (SELECT count("{keys[0]}") AS n, count(*) AS rows_, bool_or({any_null}) AS has_null
      FROM {source} GROUP BY {cols})
"""


# DuckDB SQL of the key checks of the three curated tables.
DQ_PRIMARY_KEY_SQL = f"""
WITH cm AS ({CURATED_MOVIES_SQL}), cr AS ({CURATED_RATINGS_SQL}), ct AS ({CURATED_TAGS_SQL})
{_key_check_sql('movies', 'cm', MOVIES_CONTRACT.keys)}
UNION ALL {_key_check_sql('ratings', 'cr', RATINGS_CONTRACT.keys)}
UNION ALL {_key_check_sql('genomes', 'ct', GENOMES_CONTRACT.keys)}
"""

# DuckDB SQL of the curated rating rows that break the rating key.
DUPLICATE_KEY_ROWS_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL})
SELECT * FROM (
  SELECT *, count(userId) OVER (PARTITION BY userId, movieId, "timestamp") AS key_count FROM cr)
WHERE key_count > 1
"""

# DuckDB SQL of the curated rating rows with a NULL user, movie or rating.
RATINGS_WITH_NULLS_SQL = f"""
WITH cr AS ({CURATED_RATINGS_SQL})
SELECT * FROM cr WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL
"""


def _report_sql(dataset: str, check: str, subject: str, violations: str) -> str:
    return (
        f"SELECT '{dataset}' AS dataset, '{check}' AS check_name, '{subject}' AS subject, "
        f"CAST({violations} AS BIGINT) AS violations, "
        f"CASE WHEN {violations} = 0 THEN 'Pass' ELSE 'Fail' END AS result"
    )


# DuckDB SQL of the whole-contract report; correct curation has no schema findings.
DQ_CONTRACT_REPORT_SQL = f"""
WITH nc AS ({DQ_NULL_COUNTS_SQL}), pk AS ({DQ_PRIMARY_KEY_SQL})
SELECT dataset, 'null_count' AS check_name, column_name AS subject, null_count AS violations,
       CASE WHEN null_count = 0 THEN 'Pass' ELSE 'Fail' END AS result FROM nc
UNION ALL {_report_sql('movies', 'schema', '*', '0')}
UNION ALL {_report_sql('ratings', 'schema', '*', '0')}
UNION ALL {_report_sql('genomes', 'schema', '*', '0')}
UNION ALL SELECT dataset, 'primary_key',
       CASE dataset WHEN 'movies' THEN 'movieId' WHEN 'ratings' THEN 'userId,movieId,timestamp' ELSE 'movieId,tagId' END,
       failed_rows, result FROM pk
"""
