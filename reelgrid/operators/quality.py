"""Data-quality checks that return their findings as DataFrames.

Null counts take one aggregation pass; the key check aggregates by key with
map-side partial aggregation before any shuffle and returns one row; the schema
check reads no data at all. Reports are small DataFrames that can be stored,
joined and tested like any table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.contracts import Contract

SCHEMA_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)
PASS, FAIL = "Pass", "Fail"


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of DataFrames by column name."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def null_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is NULL; NaN and empty strings are values, not NULLs."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of each chosen column, as rows (column_name, null_count), in one pass."""
    if not columns:
        raise ValueError("null_counts needs at least one column")
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint")
    )


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of the chosen columns, once per input row."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_findings(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Missing, mistyped and additional columns of `actual` against `expected`.

    Names match exactly and case-sensitively; order is ignored; only data types
    are compared, so top-level nullability does not count. When a name repeats,
    its first occurrence is used. Missing and mistyped columns come in contract
    order, then additional ones in table order.
    """
    actual_types: dict[str, T.DataType] = {}
    for f in actual.fields:
        actual_types.setdefault(f.name, f.dataType)
    expected_names = {f.name for f in expected.fields}
    out: list[tuple[str, str, str | None, str | None]] = []
    for f in expected.fields:
        if f.name not in actual_types:
            out.append((f.name, "missing", _type_name(f.dataType), None))
        elif actual_types[f.name] != f.dataType:
            out.append((f.name, "type_mismatch", _type_name(f.dataType), _type_name(actual_types[f.name])))
    for f in actual.fields:
        if f.name not in expected_names:
            out.append((f.name, "additional", None, _type_name(f.dataType)))
    return out


def schema_diff(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Schema drift of `df` against `expected` as rows (column_name, issue,
    expected_type, actual_type). Compares metadata only and scans no data."""
    rows = schema_findings(df.schema, expected)
    return _session(df).createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key group (NULL equal to NULL): its size as counted by the
    first key column, its row count, and whether any key column is NULL."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.groupBy(*keys).agg(
        F.count(keys[0]).alias("key_count"),
        F.count(F.lit(1)).alias("group_rows"),
        F.max(any_null.cast("int")).alias("has_null"),
    )


def key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary-key check as one row (result, failed_rows, null_key_rows).

    failed_rows counts all rows in groups whose first-key count is above 1, so
    groups with a NULL first key never fail; null_key_rows counts rows with a
    NULL in any key column. Partial aggregation collapses repeated keys before
    the shuffle, so the check moves one row per distinct key and task.
    """
    if not keys:
        raise ValueError("key_check needs at least one key column")
    groups = key_groups(df, keys)
    totals = groups.agg(
        F.coalesce(F.sum(F.when(F.col("key_count") > 1, F.col("key_count"))), F.lit(0)).cast("bigint").alias("failed_rows"),
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("group_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    )
    return totals.select(
        F.when(F.col("failed_rows") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("result"),
        "failed_rows",
        "null_key_rows",
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_column: str = "key_count") -> DataFrame:
    """Every row of a key group whose first-key count is above 1, with that count.

    Key groups are counted with an aggregation (partial, map-side), then joined
    back to the rows with NULL-safe equality. Unlike a window over the key, a
    key that holds a large share of the rows is never sorted into one task: the
    join's skewed partitions are split by adaptive execution, or the small set
    of failing keys is broadcast when its runtime size allows.
    """
    if count_column in df.columns:
        raise ValueError(f"column {count_column!r} already exists")
    failing = (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_column))
        .where(F.col(count_column) > 1)
    )
    renamed = failing.select(*[F.col(k).alias(f"__k_{k}") for k in keys], count_column)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
    joined = df.where(F.col(keys[0]).isNotNull()).join(renamed, cond, "inner")
    return joined.select(*df.columns, F.col(count_column).cast("bigint").alias(count_column))


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Whole-contract report of a curated table: one row per check with
    (dataset, check_name, subject, violations, result).

    Null counts per contract column, one schema row (subject '*', violations =
    number of findings) and one key row (subject = key columns joined by ',').
    The null counts ride along in the key check's aggregation, so the whole
    report costs one scan of the table and one shuffle of its distinct keys.
    """
    keys = list(contract.keys)
    nulls = list(contract.null_columns)
    groups = df.groupBy(*keys).agg(
        F.count(keys[0]).alias("__key_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(nulls)],
    )
    totals = groups.agg(
        F.coalesce(F.sum(F.when(F.col("__key_count") > 1, F.col("__key_count"))), F.lit(0)).cast("bigint").alias("__failed"),
        *[F.coalesce(F.sum(f"__null_{i}"), F.lit(0)).cast("bigint").alias(f"__null_{i}") for i in range(len(nulls))],
    )
    n_schema = len(schema_findings(df.schema, contract.schema))
    checks = [F.struct(F.lit("null_count").alias("check_name"), F.lit(c).alias("subject"), F.col(f"__null_{i}").alias("violations"))
              for i, c in enumerate(nulls)]
    checks.append(F.struct(F.lit("schema").alias("check_name"), F.lit("*").alias("subject"), F.lit(n_schema).cast("bigint").alias("violations")))
    checks.append(
        F.struct(F.lit("primary_key").alias("check_name"), F.lit(",".join(keys)).alias("subject"), F.col("__failed").alias("violations"))
    )
    report = totals.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    return report.select(
        F.lit(contract.dataset).alias("dataset"),
        "check_name",
        "subject",
        "violations",
        F.when(F.col("violations") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("result"),
    )


def failed_checks(report: DataFrame) -> int:
    """Number of failing rows of a contract report (an action on a small table)."""
    return report.where(F.col("result") == F.lit(FAIL)).count()
