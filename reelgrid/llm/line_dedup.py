"""Drop repeated lines with levelled sorted runs of line hashes.

Documents arrive in batches. A batch's line keys are merge-anti-joined with the
runs of earlier batches; keys not seen before become a new run, sorted by hash.
When a level holds `fanout` runs they are merged into one run of the next level,
so a batch meets a number of runs that grows with the logarithm of the batches.
Together the runs hold every key once, with the document that brought it first.

Only hashes are shuffled to decide what goes. Texts move once, to be rewritten.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm.common import lower_ascii
from reelgrid.sources.catalog import shared_dir

BLANKS = " \t\n\x0b\f\r"
HASH = ["h1", "h2"]


class LineRuns:
    """Runs of (h1, h2, first_doc) in a new folder under the shared folder, level by level.

    Each run is a table with one bucket per shuffle partition, sorted by hash, so a batch is
    shuffled once and meets every earlier run where that run lies.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark, self.fanout = spark, fanout
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.folder = os.path.join(shared_dir(spark), self.name)
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, keys: DataFrame) -> str:
        table = f"{self.name}_{self._written}"
        self._written += 1
        keys.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", os.path.join(self.folder, table)).saveAsTable(table)
        return table

    def _delete(self, table: str) -> None:
        """Remove a run that this object wrote."""
        self.spark.sql(f"DROP TABLE {table}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, table))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _union(self, tables: list[str]) -> DataFrame:
        return reduce(DataFrame.unionAll, map(self.spark.table, tables))

    def tables(self) -> list[str]:
        return [table for level in self.levels for table in level]

    def read(self) -> DataFrame | None:
        """All keys seen so far, each once; None before the first batch."""
        return self._union(self.tables()) if self.tables() else None

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of `keys` that no run holds."""
        for table in self.tables():
            keys = keys.join(self.spark.table(table).hint("merge"), HASH, "left_anti")
        return keys

    def add(self, keys: DataFrame) -> None:
        """Add a batch's keys (h1, h2, first_doc), each once; keys that an earlier batch brought are left out."""
        self.levels[0].append(self._write(self.unseen(keys)))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.levels[level]
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._union(merged).repartition(self.buckets, *HASH)))
            self.levels[level] = []
            for table in merged:
                self._delete(table)
            level += 1

    def close(self) -> None:
        """Remove all runs, once nothing reads them any more."""
        for table in self.tables():
            self._delete(table)
        self.levels = [[]]


def line_key(line: Column) -> Column:
    """A line without blanks at both ends and with A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def hashed_lines(docs: DataFrame, min_chars: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, version, position, h1, h2) of each line whose key has at least `min_chars` code points.

    `version` is the hash of the text, which tells rows apart that repeat an id. Two
    64-bit hashes make collisions between different lines negligible at any corpus size.
    """
    lines = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("version"),
        F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).alias("position", "line"),
    )
    keyed = lines.select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "doc_id", "version", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), F.col("key")).alias("h2")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with each repeated line kept only in the document with the smallest id that holds it.

    A line is repeated when its key has at least `min_chars` code points and occurs in
    two or more documents; within the document that keeps it, all its occurrences stay.
    Batches are ranges of ids in ascending order. Returns the columns of `docs`, with
    `text` rewritten, plus `n_lines` (before dropping) and `n_dropped`; columns of these
    names are replaced. A null or empty text is one empty line and stays as it is. Rows
    that repeat an id are one document. Documents without an id come last, as one.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark)
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx(F.col(doc_id), shares or [0.5], 1000).alias("bounds")).first()["bounds"] or []
    batch = F.lit(0)
    for bound in bounds if batches > 1 else []:
        batch = batch + F.when(F.col("doc_id") > F.lit(bound), 1).otherwise(0)
    batch = F.when(F.col("doc_id").isNull(), F.lit(batches)).otherwise(batch)
    stored = os.path.join(runs.folder, "lines")
    hashed_lines(docs, min_chars, doc_id, text).withColumn("batch", batch).write.partitionBy("batch").parquet(stored)
    lines = spark.read.schema(f"doc_id {docs.schema[doc_id].dataType.simpleString()}, version long, position int, h1 long, h2 long, batch int").parquet(stored)
    for number in range(batches + 1):
        runs.add(lines.where(F.col("batch") == number).groupBy(*HASH).agg(F.min("doc_id").alias("first_doc")))
    dropped = (
        lines.join(runs.read(), HASH)
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_set("position").alias("_dropped"))
        .checkpoint()
    )
    runs.close()
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The lines travel as an array made before the join, so that picking one by its position costs no new split.
    stay = F.array_except(F.sequence(F.lit(0), F.array_size("_lines") - 1), F.col("_dropped"))
    lines_left = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(F.transform(stay, lambda i: F.get(F.col("_lines"), i)))
    rewritten = F.array_join(lines_left, "\n")
    return (
        docs.select(*[c for c in kept if c != text], F.xxhash64(F.col(text)).alias("_hash"), F.split(F.col(text), "\n", -1).alias("_lines"))
        .join(dropped, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_version")), "left")
        .select(
            *[rewritten.alias(text) if c == text else F.col(c) for c in kept],
            F.coalesce(F.array_size("_lines"), F.lit(1)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
